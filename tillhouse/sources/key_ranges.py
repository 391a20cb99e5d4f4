"""Range-partition a table by an integer, date or timestamp key.

*Boundaries* are the inclusive lower bounds of every range after the first. The first and last ranges are
open-ended and null keys go to the first, so every row falls in exactly one range for any set of boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from tillhouse.functions.sql_text import quoted

Key = int | date | datetime

# Ranges are subdivided until none exceeds this fraction of the target partition size.
_RANGE_GRANULARITY = 0.25


class KeyRange(NamedTuple):
    """Range statistics: min key (``least``), max key (``greatest``), non-null count (``keys``) and total ``rows``."""

    least: Key | None
    greatest: Key | None
    keys: int
    rows: int


def infer_id_column(schema: StructType) -> str | None:
    """Return the first column's name if it is an integer column, and therefore likely the primary key."""
    return schema[0].name if isinstance(schema[0].dataType, IntegralType) else None


def infer_split_column(schema: StructType) -> str | None:
    """Return the name of the first column whose type supports range partitioning."""
    supported_types = (IntegralType, DateType, TimestampNTZType)
    return next(
        (field.name for field in schema if isinstance(field.dataType, supported_types)),
        None,
    )


def compute_boundaries_from_counts(
    count_ranges: Callable[[Sequence[Key]], Sequence[KeyRange]], num_partitions: int
) -> list[Key]:
    """Compute boundaries for at most ``num_partitions`` ranges with similar row counts, even if keys are skewed.

    ``count_ranges`` returns range statistics for given boundaries, using one aggregation pushed down to the source.
    An oversized range is split between its own min and max keys, so a distant outlier costs one extra query.
    """
    boundaries: list[Key] = []
    while True:
        range_stats = count_ranges(boundaries)
        ranges, total_rows = sorted(stats for stats in range_stats if stats.keys), sum(
            stats.rows for stats in range_stats
        )
        max_rows = _RANGE_GRANULARITY * total_rows / num_partitions
        oversized = [stats for stats in ranges if stats.keys > max_rows]
        new_boundaries = {
            boundary
            for stats in oversized
            for boundary in compute_equal_width_boundaries(
                *stats[:2], math.ceil(2 * stats.keys / max_rows)
            )
        }
        if not new_boundaries:
            return _compute_balanced_boundaries(ranges, total_rows, num_partitions)
        boundaries = sorted(new_boundaries | {stats.least for stats in ranges[1:]})


def _compute_balanced_boundaries(
    ranges: Sequence[KeyRange], total_rows: int, num_partitions: int
) -> list[Key]:
    boundaries, remaining_rows = [], total_rows
    partition_rows = total_rows - sum(stats.keys for stats in ranges[1:])
    for stats in ranges[1:]:
        if partition_rows + stats.keys / 2 > remaining_rows / (
            num_partitions - len(boundaries)
        ):
            boundaries.append(stats.least)
            remaining_rows = remaining_rows - partition_rows
            partition_rows = 0
        partition_rows += stats.keys
    return boundaries


def compute_equal_width_boundaries(
    min_key: Key | None, max_key: Key | None, num_partitions: int
) -> list[Key]:
    """Compute boundaries for at most ``num_partitions`` equal-width ranges between ``min_key`` and ``max_key``.

    Both bounds are None if there are no non-null keys. Timestamp boundaries fall on midnight.
    """
    if min_key is None:
        return []
    if isinstance(min_key, date):
        return [
            min_key.fromordinal(day)
            for day in compute_equal_width_boundaries(
                min_key.toordinal(), max_key.toordinal(), num_partitions
            )
        ]
    span = max_key - min_key + 1
    return sorted(
        {min_key + span * i // num_partitions for i in range(num_partitions)}
        - {min_key}
    )


def compute_quantile_boundaries(
    df: DataFrame, key: str, num_partitions: int
) -> list[int]:
    """Compute approximate quantile boundaries for at most ``num_partitions`` ranges, or none for a non-integer key."""
    keys_df = df.select(quoted(key))
    if not infer_id_column(keys_df.schema):
        return []
    quantiles = keys_df.approxQuantile(
        quoted(key),
        [i / num_partitions for i in range(1, num_partitions)],
        0.02 / num_partitions,
    )
    return sorted({int(quantile) + 1 for quantile in quantiles})


def build_range_predicates(key: str, boundaries: Sequence[Key]) -> list[str]:
    """Build one JDBC predicate per range. ``key`` must already be quoted for the target database."""
    if not boundaries:
        return ["1 = 1"]
    literals = [_jdbc_literal(boundary) for boundary in boundaries]
    inner_predicates = [
        f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(literals)
    ]
    return [
        f"{key} < {literals[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {literals[-1]}",
    ]


def range_index(key: str, boundaries: Sequence[Key]) -> Column:
    """Return the zero-based index of the range that each row falls in."""
    return F.expr(
        _binary_search_sql(
            quoted(key),
            [
                f"'{boundary}'" if isinstance(boundary, date) else str(boundary)
                for boundary in boundaries
            ],
        )
    )


def jdbc_range_index(key: str, boundaries: Sequence[Key]) -> str:
    """Return the JDBC SQL equivalent of ``range_index``. ``key`` must already be quoted for the target database."""
    return _binary_search_sql(key, [_jdbc_literal(boundary) for boundary in boundaries])


def _binary_search_sql(key: str, boundaries: Sequence[str], offset: int = 0) -> str:
    """Build a nested CASE expression that binary-searches the boundaries. Null keys go to the first range."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower_sql = _binary_search_sql(key, boundaries[:mid], offset)
    upper_sql = _binary_search_sql(key, boundaries[mid + 1 :], offset + mid + 1)
    return f"CASE WHEN {key} >= {boundaries[mid]} THEN {upper_sql} ELSE {lower_sql} END"


def _jdbc_literal(value: Key) -> str:
    if isinstance(value, datetime):
        return f"{{ts '{value}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)
