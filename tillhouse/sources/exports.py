"""Write lossless CSV exports to the lake and read them back in a single pass."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.datasets import DAY, LONG, TEXT, TIME, Dataset, build_schema
from tillhouse.functions.values import from_text, to_text
from tillhouse.operators.frames import observe_metrics
from tillhouse.sources.csv_files import read_csv_feed
from tillhouse.sources.feed import Feed
from tillhouse.storage.lake import Lake

# Spark's CSV reader parses these types losslessly, and three times as fast as column expressions do.
_DIRECT_READ_TYPES = (IntegralType, StringType, TimestampNTZType)


def cast_to_string(df: DataFrame, *excluded_columns: str) -> DataFrame:
    """Cast all columns except ``excluded_columns`` to strings, preserving column names and order."""
    fields = (field for field in df.schema if field.name not in excluded_columns)
    return df.withColumns(
        {field.name: to_text(field.name, field.dataType) for field in fields}
    )


def write_export(
    lake: Lake, name: str, df: DataFrame, run_date: date, attempt: int = 0
) -> int:
    """Overwrite the dataset's export for one run date with ``df``, mark it complete, and return the row count.

    Rows are counted during the write because a second scan of a live table could return a different count.
    """
    # The CSV writer formats integers the same way as a cast, but faster.
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    text_df, observation = observe_metrics(
        cast_to_string(df, *integer_columns), rows="count(*)"
    )
    exports = lake.exports(name, text_df.schema)
    exports.replace_date(run_date, text_df)
    exports.seal(
        [run_date],
        attempt=attempt,
        rows=observation.get["rows"],
        schema=df.schema.jsonValue(),
    )
    return observation.get["rows"]


def write_exports(lake: Lake, name: str, snapshots_df: DataFrame) -> None:
    """Overwrite the export partition of every run date (``ds``) in ``snapshots_df`` in a single pass."""
    text_df = cast_to_string(snapshots_df, "ds")
    lake.exports(name, text_df.drop("ds").schema).replace_dates_in(text_df)


def read_exports(
    lake: Lake, name: str, schema: StructType, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Read exported rows with their ``ds``. The job fails if a header or record doesn't match ``schema``."""
    cast_types = {
        field.name: field.dataType
        for field in schema
        if not isinstance(field.dataType, _DIRECT_READ_TYPES)
    }
    read_schema = build_schema(
        **{
            field.name: TEXT if field.name in cast_types else field.dataType
            for field in schema
        }
    )
    df = lake.exports(name, read_schema).read(run_dates)
    return df.withColumns(
        {
            column: from_text(column, data_type)
            for column, data_type in cast_types.items()
        }
    )


def read_export(lake: Lake, name: str, run_date: date, typed: bool = True) -> DataFrame:
    """Read a completed export using its recorded source schema, or with string columns if ``typed`` is false."""
    manifest = lake.exports(name).receipt(run_date)
    if manifest is None:
        raise FileNotFoundError(f"there is no finished export of {name} for {run_date}")
    exported_schema = StructType.fromJson(manifest["schema"])
    schema = (
        exported_schema
        if typed
        else build_schema(**dict.fromkeys(exported_schema.fieldNames(), TEXT))
    )
    return read_exports(lake, name, schema, [run_date]).drop("ds")


def read_export_feed(lake: Lake, dataset: Dataset, run_date: date) -> Feed:
    """Read one run date's export as a feed for the silver layer. A missing or incomplete export has no usable date.

    If the exported schema is compatible with the declared one, no record can be invalid. Otherwise,
    headers and records are validated individually, as for any delivered file.
    """
    exports = lake.exports(dataset.name)
    manifest = exports.receipt(run_date)
    if manifest and not _is_schema_compatible(
        StructType.fromJson(manifest["schema"]), dataset.schema
    ):
        return read_csv_feed(exports.folder_of(run_date), dataset, run_date)
    dates = frozenset([run_date] if manifest else [])
    df = read_exports(lake, dataset.name, dataset.schema, dates)
    return Feed(
        dataset,
        dates,
        entries=df.selectExpr("*", "true AS _is_row", "false AS _is_faulty"),
        rejects=lambda: lake.rejects(dataset).read([]),
        exported_rows=manifest and manifest["rows"],
    )


def _is_schema_compatible(exported: StructType, declared: StructType) -> bool:
    return len(exported) == len(declared) and all(
        expected.name.lower() == actual.name.lower()
        and _is_type_compatible(expected.dataType, actual.dataType)
        for expected, actual in zip(declared, exported)
    )


def _is_type_compatible(declared: DataType, exported: DataType) -> bool:
    if declared == LONG:
        return isinstance(exported, IntegralType)
    if declared == TIME:
        return exported in (TIME, DAY)
    return declared in (TEXT, exported)
