"""Repartitioning helpers that keep shuffle partitions small as the input grows.

Map-side partial aggregation keeps all groups of a file split in memory. With nearly unique keys it barely reduces
the data, and a split of well-compressed ids expands to over ten times its size. These helpers shuffle such rows
before aggregating, with a partition count that scales with the input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql_text import quoted

# About half a million order lines in Parquet.
BYTES_PER_TASK = 4 * 2**20
# Sorted ids and dates compress to under a byte per row, but still take their full size in memory.
MIN_BYTES_PER_ROW = 8
# Small inputs are split further to use all cores, down to this partition size.
MIN_BYTES_PER_TASK = 256 * 2**10
# Above this many partitions, Spark by default sorts each split in memory instead of streaming it into the shuffle.
# The partition count is therefore capped here until each task needs about as much memory as that sort.
STREAMED_TASKS = 200
MAX_BYTES_PER_TASK = 24 * 2**20
# Hard cap on the partition count. Beyond it, partitions grow and spill whatever doesn't fit in memory.
MAX_TASKS = 2**15

# The size Spark reports for a source without size statistics, such as a database.
_UNKNOWN_BYTES = 2**63 - 1


def distinct_rows(rows: DataFrame, fan_out: int = 1) -> DataFrame:
    """Deduplicate like ``rows.distinct()``, optimized for input with few duplicates."""
    return repartition_by_all_columns(rows, fan_out).distinct()


def repartition_by_all_columns(rows: DataFrame, fan_out: int = 1) -> DataFrame:
    """Repartition ``rows`` by all columns, so that grouping by them needs no further shuffle.

    Hot keys do not cause skew. Only exact duplicates must share a partition, where they take the memory of a
    single row.
    """
    return repartition_by_keys(rows, rows.columns, fan_out)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """Repartition ``rows`` for a high-cardinality aggregation by ``keys``. Each group is read by a single task.

    ``fan_out`` is the number of ``rows`` produced per source row. If the input size is unknown, the
    session configuration determines the partition count.
    """
    columns = map(quoted, keys)
    size_bytes = _estimate_input_bytes(rows)
    if size_bytes >= _UNKNOWN_BYTES:
        return rows.repartition(*columns)
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK + 1,
    )
    target_partitions = min(
        math.ceil(fan_out * size_bytes / BYTES_PER_TASK), STREAMED_TASKS
    )
    num_partitions = max(
        min_partitions, target_partitions, math.ceil(size_bytes / MAX_BYTES_PER_TASK)
    )
    return rows.repartition(min(num_partitions, MAX_TASKS), *columns)


def estimate_num_partitions(spark: SparkSession, rows: float) -> int:
    """Estimate the partition count that keeps tasks small for a known number of narrow ``rows``."""
    size_bytes = int(MIN_BYTES_PER_ROW * rows)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK + 1
    )
    return min(max(min_partitions, math.ceil(size_bytes / BYTES_PER_TASK)), MAX_TASKS)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the source tables of ``rows``, since Spark's own output estimate multiplies at every join."""
    tables = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_table_bytes(rows.sparkSession, tables.apply(i))
        for i in range(tables.size())
    )


def _estimate_table_bytes(spark: SparkSession, table: JavaObject) -> int:
    """Estimate the table's size. For Parquet, whose footers hold row counts, use at least ``MIN_BYTES_PER_ROW`` per row."""
    size_bytes = table.stats().sizeInBytes()
    if (
        table.nodeName() != "LogicalRelation"
        or table.relation().toString() != "parquet"
    ):
        return size_bytes
    return max(
        size_bytes,
        MIN_BYTES_PER_ROW
        * spark._jsparkSession.baseRelationToDataFrame(table.relation()).count(),
    )
