"""Assign consecutive row numbers to a table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.scratch import materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, ordered by ``order_by`` and starting at ``first``.

    A global window would run in a single task. Here each task numbers one range partition, and only
    per-partition statistics are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_task": F.spark_partition_id(), "_no": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_task").agg(F.min("_no"), F.count("*")).collect()
    )
    starts = accumulate((size for *_, size in partition_stats), initial=first)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    joined = indexed_df.join(
        create_literal_df(df.sparkSession, offsets, "_task int, _shift long"), "_task"
    )
    return joined.select(
        *df.columns, (F.col("_no") + F.col("_shift")).alias(output_col)
    )
