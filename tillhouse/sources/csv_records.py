"""Parse CSV exports stored as a table of records: ``file_id``, ``dataset``, ``ds``, ``record_no`` and ``raw_text``.

Record 0 is a file's header. A file is *valid* if its header lists the dataset's columns in order,
ignoring case. Records are parsed within their partitions and are never grouped by file.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.datasets import TEXT, Dataset
from tillhouse.functions import csv_text
from tillhouse.functions.sql_text import quoted, string_literal
from tillhouse.functions.values import from_text
from tillhouse.operators.frames import optimizer_barrier
from tillhouse.session import map_concurrently
from tillhouse.sources.feed import Feed
from tillhouse.storage.scratch import materialize, materialize_with_metrics

FILE = ["dataset", "ds", "file_id"]

# A data record is neither a header nor blank.
IS_DATA_RECORD = "record_no > 0 AND ltrim(raw_text) != ''"


def with_column_names(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Add the lowercase ``found_names`` and ``declared_names`` arrays to rows with ``dataset`` and ``header``."""
    headers = {
        dataset.name: string_literal(",".join(map(_double_quote, dataset.columns)))
        for dataset in datasets
    }
    exprs = {"found_names": "header", "declared_names": _dataset_case_sql(headers)}
    alphabets = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    lowercased = files.selectExpr(
        "*",
        *(f"translate({expr}, {alphabets}) AS {name}" for name, expr in exprs.items()),
    )
    return lowercased.withColumns({name: csv_text.parse_fields(name) for name in exprs})


def with_header_validation(files: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Validate each ``header`` against its ``dataset`` and add ``verdict``, which is ``ok`` for a valid file."""
    verdict = """CASE
        WHEN declared_names IS NULL THEN 'unknown_dataset'
        WHEN found_names IS NULL THEN 'no_header'
        WHEN found_names = declared_names THEN 'ok'
        WHEN size(found_names) != size(declared_names) THEN 'column_count'
        WHEN sort_array(found_names) = sort_array(declared_names) THEN 'reordered'
        ELSE 'wrong_names'
    END AS verdict"""
    return (
        with_column_names(files, datasets)
        .selectExpr("*", verdict)
        .select(*files.columns, optimizer_barrier("verdict"))
    )


def get_headers(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row per file of ``datasets`` that has a ``header``."""
    headers = records.filter(
        f"record_no = 0 AND {_dataset_in_sql(dataset.name for dataset in datasets)}"
    )
    return headers.selectExpr(*FILE, "raw_text AS header")


def get_valid_files(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row per file of ``datasets`` that passes header validation."""
    return (
        with_header_validation(get_headers(records, datasets), datasets)
        .filter("verdict = 'ok'")
        .select(*FILE)
    )


@dataclass(frozen=True)
class _SharedColumn:
    """A typed column of parsed records. ``columns`` maps each dataset that uses it to that dataset's column name."""

    name: str
    position: int
    data_type: DataType
    columns: Mapping[str, str]

    @property
    def text(self) -> str:
        return f"_text_{self.position}"


class RecordParser:
    """Parses the records of several datasets into typed columns in one pass.

    Datasets that have the same type at the same position share an output column, so parsing many
    costs little more than parsing the widest. ``columns_of`` restores each dataset's column names.
    """

    def __init__(self, datasets: Sequence[Dataset]):
        self._datasets = datasets
        columns: dict[tuple[int, DataType], dict[str, str]] = {}
        for dataset in datasets:
            for position, field in enumerate(dataset.schema):
                columns.setdefault((position, field.dataType), {})[
                    dataset.name
                ] = field.name
        sorted_keys = sorted(columns, key=lambda key: key[0])
        self._slots = [
            _SharedColumn(f"_value_{index}", *key, columns[key])
            for index, key in enumerate(sorted_keys)
        ]
        self.value_columns = [slot.name for slot in self._slots]

    def parse(self, records: DataFrame, valid_files: DataFrame) -> DataFrame:
        """Return data records with ``value_columns``, ``_is_row`` and, if malformed, ``reason`` and ``bad_column``.

        Fields are matched by position: missing and unparsable fields are null, and extra fields are dropped.
        Records from files outside ``valid_files`` have null values and ``_is_row`` set to false.
        """
        return self._with_faults(
            self._with_values(_get_data_records(records, valid_files))
        )

    def rejects(self, records: DataFrame, valid_files: DataFrame) -> DataFrame:
        """Return the rejected data records, parsing only those that fail the fast-path check."""
        patterns = {
            dataset.name: csv_text.build_fast_path_pattern(dataset.schema)
            for dataset in self._datasets
        }
        fast_path_sql = _dataset_case_sql(
            {
                name: f"raw_text RLIKE {string_literal(regex)}"
                for name, regex in patterns.items()
            }
        )
        candidates = _get_data_records(records, valid_files).filter(
            f"NOT (_is_row AND {fast_path_sql})"
        )
        return get_rejected_records(self._with_faults(self._with_values(candidates)))

    def columns_of(self, dataset: Dataset) -> list[str]:
        """Return the expressions that select the dataset's typed columns from the output of ``parse``."""
        dataset_slots = (slot for slot in self._slots if dataset.name in slot.columns)
        return [
            f"{slot.name} AS {quoted(slot.columns[dataset.name])}"
            for slot in dataset_slots
        ]

    def _with_values(self, records: DataFrame) -> DataFrame:
        text_columns = {slot.text: slot.position for slot in self._slots}
        field_exprs = (
            f"get(_fields, {position}) AS {name}"
            for name, position in text_columns.items()
        )
        return (
            records.withColumn(
                "_fields", F.when(F.col("_is_row"), csv_text.split_record("raw_text"))
            )
            .selectExpr("*", "array_size(_fields) AS _field_count", *field_exprs)
            .withColumns({name: csv_text.unquote_field(name) for name in text_columns})
            .withColumns({slot.name: self._value(slot) for slot in self._slots})
            .select(
                *records.columns,
                optimizer_barrier("_field_count", *text_columns, *self.value_columns),
            )
        )

    def _value(self, slot: _SharedColumn) -> Column:
        value = from_text(slot.text, slot.data_type)
        return (
            value
            if len(slot.columns) == len(self._datasets)
            else F.when(F.expr(_dataset_in_sql(slot.columns)), value)
        )

    def _with_faults(self, typed_df: DataFrame) -> DataFrame:
        bad_column_exprs = ["CAST(NULL AS STRING)"]
        for slot in self._slots:
            if slot.data_type != TEXT:
                column = _dataset_case_sql(
                    {
                        name: string_literal(column)
                        for name, column in slot.columns.items()
                    }
                )
                bad_column_exprs.append(
                    f"CASE WHEN {slot.name} IS NULL AND {slot.text} IS NOT NULL THEN {column} END"
                )
        expected_count = _dataset_case_sql(
            {dataset.name: str(len(dataset.columns)) for dataset in self._datasets}
        )
        reason = f"""CASE
            WHEN NOT _is_row THEN 'bad_header'
            WHEN _field_count < {expected_count} THEN 'too_few_fields'
            WHEN _field_count > {expected_count} THEN 'too_many_fields'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
        END AS reason"""
        return (
            typed_df.selectExpr(
                "*", f"coalesce({', '.join(bad_column_exprs)}) AS bad_column"
            )
            .selectExpr("*", reason)
            .drop("_field_count", *(slot.text for slot in self._slots))
        )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records from the output of ``RecordParser.parse``."""
    bad_column = "CASE WHEN reason = 'bad_value' THEN bad_column END AS bad_column"
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.selectExpr(
        "file_id", "record_no", "dataset", "ds", "reason", bad_column, "raw_text"
    )


class LandedRecords:
    """A table of records whose file headers have been validated.

    The list of valid files is materialized first, so Spark knows its size and can broadcast it instead of
    shuffling the records. If it is too large to broadcast, Spark splits the skewed partitions of large files.
    """

    def __init__(self, records: DataFrame, datasets: Sequence[Dataset]):
        self._records = records
        self.datasets = datasets
        self._sound, metrics = materialize_with_metrics(
            get_valid_files(records, datasets),
            exports="collect_set(struct(dataset, ds))",
        )
        self._exports = metrics["exports"]

    def dates(self, dataset: Dataset) -> frozenset[date]:
        """Return the run dates on which the dataset has a valid file."""
        return frozenset(day for name, day in self._exports if name == dataset.name)

    def feed(self, dataset: Dataset) -> Feed:
        """Return the dataset's records for all run dates as input to silver."""
        return self._feed(dataset, self._records)

    def feeds(self) -> list[Feed]:
        """Return a feed for each dataset. Small datasets are materialized together to avoid a table scan for each."""
        small_datasets = [
            dataset.name for dataset in self.datasets if not dataset.split_column
        ]
        small_df = (
            materialize(self._records.filter(_dataset_in_sql(small_datasets)))
            if small_datasets
            else None
        )

        def build_feed(dataset: Dataset) -> Feed:
            return self._feed(
                dataset, small_df if dataset.name in small_datasets else self._records
            )

        return map_concurrently(self._records.sparkSession, build_feed, self.datasets)

    def rejects(self) -> DataFrame:
        """Return all rejected data records, including those of unknown datasets."""
        return RecordParser(self.datasets).rejects(self._records, self._sound)

    def copies(self) -> DataFrame:
        """Count the occurrences of each distinct typed row per ``dataset`` and ``ds``, as ``copies``.

        Records from invalid files are counted together, with ``_is_row`` set to false.
        """
        parser = RecordParser(self.datasets)
        grouped = parser.parse(self._records, self._sound).groupBy(
            "dataset", "ds", "_is_row", *parser.value_columns
        )
        return grouped.agg(F.count("*").alias("copies")).drop(*parser.value_columns)

    def _feed(self, dataset: Dataset, records: DataFrame) -> Feed:
        dataset_records = records.filter(_dataset_in_sql([dataset.name]))
        parser = RecordParser([dataset])
        entries = parser.parse(dataset_records, self._sound).selectExpr(
            "ds",
            *parser.columns_of(dataset),
            "_is_row",
            "reason IS NOT NULL AS _is_faulty",
        )
        return Feed(
            dataset,
            self.dates(dataset),
            entries,
            lambda: parser.rejects(dataset_records, self._sound),
        )


def _get_data_records(records: DataFrame, valid_files: DataFrame) -> DataFrame:
    joined_df = records.filter(IS_DATA_RECORD).join(
        valid_files.selectExpr("*", "true AS _is_sound"), FILE, "left"
    )
    return joined_df.selectExpr(*records.columns, "_is_sound IS NOT NULL AS _is_row")


def _dataset_in_sql(dataset_names: Iterable[str]) -> str:
    return f"dataset IN ({', '.join(map(string_literal, dataset_names))})"


def _dataset_case_sql(expressions: Mapping[str, str]) -> str:
    """Build a SQL ``CASE`` that selects the expression for the row's dataset, or null for unlisted datasets."""
    branches = (
        f"WHEN {string_literal(name)} THEN {expression}"
        for name, expression in expressions.items()
    )
    return f"CASE dataset {' '.join(branches)} END"


def _double_quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
