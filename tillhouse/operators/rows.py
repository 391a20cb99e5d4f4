"""Deduplicate and compare whole rows. All comparisons are null-safe, and strings are compared by code point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted
from tillhouse.operators.partitions import distinct_rows


def nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``columns`` in order with nulls last, preserving their names as fields."""
    fields = (
        f"{quoted(name)} IS NULL AS _null_{i}, {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return F.expr(f"struct({', '.join(fields)})")


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key, ordered by the other columns with nulls last. Rows with a null in any key are dropped.

    Uses an aggregate instead of a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    min_rows = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(nulls_last_sort_key(value_cols)).alias("_least"))
    )
    return min_rows.select(
        *(name if name in keys else f"_least.{quoted(name)}" for name in df.columns)
    )


def anti_join_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df``, joining on all columns of ``right_df``."""
    return _null_safe_join(left_df, right_df, "left_anti")


def semi_join_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows of ``left_df`` with a match in ``right_df``, joining on all columns of ``right_df``."""
    return _null_safe_join(left_df, right_df, "left_semi")


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` missing from ``existing_df``, using the columns of ``existing_df``.

    Existing rows are first semi-joined to the incoming rows, so they are scanned but not shuffled when ``df`` is small.
    """
    incoming_df = distinct_rows(df.selectExpr(*map(quoted, existing_df.columns)))
    return anti_join_rows(incoming_df, semi_join_rows(existing_df, incoming_df))


def compare_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row from either input with ``in_old`` and ``in_new`` flags, using a single shuffle."""
    combined = old_df.selectExpr("*", "false AS _is_new").unionByName(
        new_df.selectExpr("*", "true AS _is_new")
    )
    grouped = combined.groupBy(*map(quoted, new_df.columns))
    return grouped.agg(
        F.expr("bool_or(NOT _is_new) AS in_old"), F.expr("bool_or(_is_new) AS in_new")
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash. Spark's hash functions skip nulls, so each column's null flag is hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'{quoted(name)}, {quoted(name)} IS NULL' for name in columns)})"
    )


def _null_safe_join(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(
        f"ours.{quoted(name)} <=> others.{quoted(name)}" for name in right_df.columns
    )
    return left_df.alias("ours").join(right_df.alias("others"), F.expr(condition), how)
