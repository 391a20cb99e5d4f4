"""Read the shop's source tables from its database or from Parquet copies."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import validate_table_name
from tillhouse.functions.sql_text import quoted
from tillhouse.sources.database import Database
from tillhouse.sources.key_ranges import (
    Key,
    KeyRange,
    compute_boundaries_from_counts,
    compute_quantile_boundaries,
    jdbc_range_index,
    build_range_predicates,
    range_index,
)

BYTES_PER_BATCH = 256 * 2**30


class TableSource(ABC):
    """Base class for reading full tables with the schema reported by the source."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with the source's default partitioning."""

    @abstractmethod
    def read_in_parallel(
        self,
        table: str,
        key: str,
        num_partitions: int,
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned by ``key`` unless the source has a better strategy.

        ``previous_df`` is an earlier snapshot, used to estimate the key distribution without querying the source.
        """

    @abstractmethod
    def count_ranges(
        self, table: str, key: str, boundaries: Sequence[Key]
    ) -> list[KeyRange]:
        """Return statistics for each non-empty range, aggregated at the source without transferring rows."""

    @abstractmethod
    def _read_ranges(
        self, table: str, key: str, boundaries: Sequence[Key]
    ) -> DataFrame:
        """Read every row exactly once, including keys outside the bounds used to compute ``boundaries``."""

    def even_cuts(self, table: str, key: str, num_partitions: int) -> list[Key]:
        """Compute boundaries for at most ``num_partitions`` ranges with similar row counts."""
        return compute_boundaries_from_counts(
            lambda boundaries: self.count_ranges(table, key, boundaries), num_partitions
        )

    def read_slices(self, table: str, key: str, num_partitions: int) -> DataFrame:
        """Read a table using the boundaries from ``even_cuts``, adding each row's range index as ``slice_no``."""
        boundaries = self.even_cuts(table, key, num_partitions)
        return self._read_ranges(table, key, boundaries).withColumn(
            "slice_no", range_index(key, boundaries)
        )


class ParquetTables(TableSource):
    """Tables stored in one folder as ``<table>.parquet``, each a single file or a folder of files.

    Spark splits files by size, so one scan covers all key ranges regardless of skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(f"{self._folder}/{validate_table_name(table)}.parquet")

    def stream(
        self, table: str, schema: StructType, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream a table's files as they arrive, in micro-batches of bounded size."""
        # By default, Spark skips files over a week older than the newest. Raise maxFileAge to keep late-arriving data.
        reader = self._spark.readStream.schema(schema).options(
            maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
        )
        # A file stream requires a folder or a glob; the braces form a glob that also matches a single file.
        return reader.parquet(
            f"{self._folder}/{{{validate_table_name(table)}.parquet}}"
        )

    def read_in_parallel(
        self,
        table: str,
        key: str,
        num_partitions: int,
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        return self.read(table)

    def count_ranges(
        self, table: str, key: str, boundaries: Sequence[Key]
    ) -> list[KeyRange]:
        agg_exprs = [aggregate(quoted(key)) for aggregate in (F.min, F.max, F.count)]
        stats_df = (
            self.read(table)
            .groupBy(range_index(key, boundaries).alias("slice_no"))
            .agg(*agg_exprs, F.count("*"))
        )
        return [KeyRange(*row[1:]) for row in stats_df.collect()]

    def _read_ranges(
        self, table: str, key: str, boundaries: Sequence[Key]
    ) -> DataFrame:
        return self.read(table)


class DatabaseTables(TableSource):
    """Database tables, read using one JDBC connection per key range.

    Each connection uses its own transaction. For a consistent point-in-time snapshot, read from a paused replica.
    """

    def __init__(self, database: Database):
        self._database = database

    def read(self, table: str) -> DataFrame:
        return self._database.read(table)

    def read_in_parallel(
        self,
        table: str,
        key: str,
        num_partitions: int,
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        boundaries = (
            []
            if previous_df is None
            else compute_quantile_boundaries(previous_df, key, num_partitions)
        )
        return self._read_ranges(
            table, key, boundaries or self.even_cuts(table, key, num_partitions)
        )

    def count_ranges(
        self, table: str, key: str, boundaries: Sequence[Key]
    ) -> list[KeyRange]:
        key = self._database.quote(key)
        table = validate_table_name(table)
        stats_df = self._database.query(f"""
            SELECT MIN(split_key) AS low, MAX(split_key) AS high, COUNT(split_key) AS keyed, COUNT(*) AS counted
            FROM (SELECT {key} AS split_key, {jdbc_range_index(key, boundaries)} AS slice_no FROM {table}) placed
            GROUP BY slice_no""")
        return [KeyRange(*row) for row in stats_df.collect()]

    def _read_ranges(
        self, table: str, key: str, boundaries: Sequence[Key]
    ) -> DataFrame:
        return self._database.read(
            table, build_range_predicates(self._database.quote(key), boundaries)
        )
