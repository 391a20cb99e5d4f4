"""Aggregates that return zero instead of null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Apply ``total`` to each column, aliasing the result to the column's name."""
    return [total(column).alias(column) for column in columns]
