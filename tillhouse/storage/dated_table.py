"""Date-partitioned tables whose partitions can be read and overwritten individually."""

from __future__ import annotations

import secrets
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.types import DateType, StructField, StructType

from tillhouse.functions.sql_text import quoted
from tillhouse.operators.frames import no_rows, observe_metrics
from tillhouse.operators.rows import find_new_rows
from tillhouse.session import map_concurrently
from tillhouse.storage.folders import Folder

# The value Spark uses in partition folder names for a null or empty value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table stored in ``<column>=<date>`` partitions, with data files matching ``schema``.

    Rows with a null date go to their own partition. A partition is committed once ``seal`` writes its
    commit marker. Overwriting the partition deletes the marker, and ``reopen`` revokes it before rows
    are appended, so a committed partition is always complete.
    """

    folder: Folder
    schema: StructType
    column: str = "ds"
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def folder_of(self, day: date | None) -> Folder:
        return (
            self.folder
            / f"{self.column}={day.isoformat() if day else NULL_PARTITION_VALUE}"
        )

    def dates(self) -> list[date | None]:
        """Return the dates of the existing partitions in sorted order."""
        return [
            _parse_partition_date(name)
            for name in self.folder.names()
            if name.startswith(f"{self.column}=")
        ]

    def file_counts(self, dates: Collection[date | None]) -> dict[date | None, int]:
        """Count the data files for each of ``dates``, omitting partitions that have none."""
        partition_names = ",".join(self.folder_of(day).name for day in dates)
        paths = self.folder.matches(f"{{{partition_names}}}/part-*") if dates else []
        return Counter(_parse_partition_date(path.split("/")[-2]) for path in paths)

    def dates_in(self, rows: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in ``rows``. Dates have low cardinality, so collecting is safe."""
        return [day for (day,) in rows.select(self.column).distinct().collect()]

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (all by default), with the partition column last.

        Files in other partitions are not listed.
        """
        schema = StructType([*self.schema, StructField(self.column, DateType())])
        paths = [
            self.folder_of(day).path
            for day in self.dates()
            if dates is None or day in dates
        ]
        if not paths:
            return no_rows(self.folder.spark, schema)
        return self._reader(schema).option("basePath", self.folder.path).load(paths)

    def read_date(self, day: date | None) -> DataFrame:
        """Read a single partition, which must exist, without the partition column."""
        return self._reader(self.schema).load(self.folder_of(day).path)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by date to avoid small files. Large partitions are still split across tasks."""
        return rows.hint("rebalance", self.column)

    def replace_date(self, day: date | None, rows: DataFrame) -> None:
        """Overwrite a single partition. ``rows`` may be empty and doesn't need the partition column."""
        self._writer(rows).mode("overwrite").save(self.folder_of(day).path)

    def replace_dates_in(self, rows: DataFrame) -> set[date]:
        """Overwrite only the partitions present in ``rows`` and return the non-null dates written."""
        rows, observation = observe_metrics(rows, dates=f"collect_set({self.column})")
        writer = self._writer(rows, self.column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.folder.path)
        return set(observation.get["dates"])

    def replace(
        self, dates: Collection[date], rows: DataFrame, *, keep_empty: bool = False
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``, truncating any that receive no rows.

        With ``keep_empty``, empty partitions are created if they don't exist yet.
        """
        if len(dates) == 1 and keep_empty:
            self.replace_date(next(iter(dates)), rows)
        else:
            self.empty(set(dates) - self.replace_dates_in(rows), create=keep_empty)

    def empty(self, dates: Collection[date], *, create: bool = False) -> None:
        """Truncate the partitions for ``dates``. Missing partitions are created only if ``create`` is set."""
        if dates and not create:
            dates = set(dates) & set(self.dates())
        spark = self.folder.spark
        map_concurrently(
            spark,
            lambda day: self.replace_date(day, no_rows(spark, self.schema)),
            dates,
        )

    def append(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Append ``rows`` to their partitions, sorting each file by ``order`` for data skipping on those columns."""
        rows = self.gathered(rows).sortWithinPartitions(self.column, *order)
        # Use a unique staging folder; with a shared one, the next append would commit files left by a killed job.
        staging_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(rows, self.column).options(**staging_options).mode("append").save(
            self.folder.path
        )

    def append_new(self, rows: DataFrame, dates: Collection[date | None]) -> None:
        """Deduplicate ``rows`` and append those not already in the table.

        Only the partitions for ``dates`` are checked, so it must cover every date in ``rows``.
        Idempotent: rerunning never creates duplicates, even after a partial write.
        """
        self.append(find_new_rows(rows, self.read(dates)))

    def seal(self, dates: Collection[date], **facts: object) -> None:
        """Mark the partitions for ``dates`` as complete by writing commit markers with ``facts`` as metadata."""
        folders = map(self.folder_of, dates)
        map_concurrently(
            self.folder.spark,
            lambda folder: folder.write_note(_get_commit_marker_name(folder), facts),
            folders,
        )

    def reopen(self, dates: Collection[date]) -> None:
        """Revoke the commit markers of any committed partitions in ``dates``."""
        for folder in map(
            self.folder_of,
            filter(self.is_sealed, set(dates).intersection(self.dates())),
        ):
            folder.write_note(f"_withdrawn{_get_commit_marker_name(folder)}", {})

    def receipt(self, day: date | None) -> dict | None:
        """Return the partition's commit metadata, or None if the partition is missing or uncommitted."""
        folder = self.folder_of(day)
        return folder.read_note(_get_commit_marker_name(folder))

    def is_sealed(self, day: date | None) -> bool:
        folder = self.folder_of(day)
        return (folder / _get_commit_marker_name(folder)).exists()

    @property
    def _file_columns(self) -> list[str]:
        return [quoted(name) for name in self.schema.fieldNames()]

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.folder.spark.read.format(self.file_format)
            .options(**self.read_options)
            .schema(schema)
        )

    def _writer(self, rows: DataFrame, *partition_columns: str) -> DataFrameWriter:
        writer = rows.selectExpr(*self._file_columns, *partition_columns).write
        return (
            writer.format(self.file_format)
            .options(**self.write_options)
            .partitionBy(*partition_columns)
        )


def _parse_partition_date(folder_name: str) -> date | None:
    value = folder_name.partition("=")[2]
    return None if value == NULL_PARTITION_VALUE else date.fromisoformat(value)


def _get_commit_marker_name(folder: Folder) -> str:
    """Return the first commit marker name that hasn't been revoked. Revoked markers are tombstoned, not deleted."""
    names = (
        f"_receipt-{version}.json" if version else "_receipt.json"
        for version in count()
    )
    return next(name for name in names if not (folder / f"_withdrawn{name}").exists())
