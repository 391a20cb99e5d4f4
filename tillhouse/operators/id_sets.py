"""Exact sets of integer ids, encoded as bitmaps that are cheap to shuffle and merge.

Each ``word`` covers 64 consecutive ids, and its ``bits`` mark those present. Sequential ids are dense, so many
share a row. Sparse ids take one row each, whereas Spark's built-in bitmaps would take four kilobytes each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(column: str) -> Column:
    """Return an id's ``word`` index for use as a grouping key, or null for a null id."""
    return F.expr(f"{column} >> 6 AS word")


def bitmap_agg(column: str) -> Column:
    """Aggregate ids with the same ``word`` into a ``bits`` bitmask."""
    return F.expr(f"bit_or(1L << int({column} & 63)) AS bits")


def bitmap_distinct_count() -> Column:
    """Count the distinct ids across the ``bits`` of rows with the same ``word``."""
    return F.bit_count(F.bit_or("bits"))
