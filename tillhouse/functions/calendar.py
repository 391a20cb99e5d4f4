"""Date and truncation helpers for UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(truncate_to_day(timestamp_col), "week")


def truncate_to_month(timestamp_col: str) -> Column:
    return F.trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which is affected by the session time zone and its DST gaps."""
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp_col),
        truncate_to_day(timestamp_col).cast("timestamp_ntz"),
    )


def date_literal(value: date | None) -> Column:
    """Build a typed date literal. Plain ``lit`` leaves None untyped and fails on dates before the year 1000."""
    return F.lit(value and value.isoformat()).cast("date")


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` through ``end_date``, or an empty list if ``end_date`` is earlier."""
    return [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]
