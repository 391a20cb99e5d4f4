"""Serialize typed values to strings for the bronze layer, and parse them back.

Parsing is stricter than Spark's casts, which accept `` 6 `` as a number and ``2021`` as a timestamp.
All conversions are independent of the session time zone and ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.sql_text import quoted

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"
_BINARY_PATTERN = r"\\x(?:\p{XDigit}{2})*+"

_NESTED_TYPES = (ArrayType, MapType, StructType)
_NESTED_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_text(column: str, data_type: DataType) -> Column:
    """Serialize a column to a string that round-trips through ``from_text``. Nulls are preserved."""
    quoted_col = quoted(column)
    if isinstance(data_type, TimestampType):
        return F.expr(f"concat(CAST({_to_utc_ntz_sql(quoted_col)} AS STRING), '+00')")
    if isinstance(data_type, BinaryType):
        return F.concat(F.lit("\\x"), F.hex(quoted_col))
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(quoted_col, _NESTED_JSON_OPTIONS)
    return F.expr(f"CAST({quoted_col} AS STRING)")


def from_text(column: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values.

    An integer is an optional sign and ASCII digits within the type's range. A timestamp is a date,
    optionally followed by a time, fractional seconds and an offset; the offset defaults to UTC.
    """
    quoted_col = quoted(column)
    if isinstance(data_type, StringType):
        return F.col(quoted_col)
    if isinstance(data_type, IntegralType):
        return F.expr(
            f"CASE WHEN {_full_match_sql(quoted_col, _INTEGER_PATTERN)} THEN try_cast({quoted_col} AS {data_type.simpleString()}) END"
        )
    if isinstance(data_type, TimestampNTZType):
        return F.expr(_parse_utc_timestamp_sql(quoted_col))
    if isinstance(data_type, TimestampType):
        return F.expr(
            f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {_parse_utc_timestamp_sql(quoted_col)}))"
        )
    if isinstance(data_type, BinaryType):
        return F.expr(
            f"CASE WHEN {_full_match_sql(quoted_col, _BINARY_PATTERN)} THEN unhex(substring({quoted_col}, 3)) END"
        )
    if isinstance(data_type, _NESTED_TYPES):
        return F.from_json(quoted_col, data_type, _NESTED_JSON_OPTIONS)
    return F.col(quoted_col).try_cast(data_type)


def _full_match_sql(text_sql: str, pattern: str) -> str:
    return rf"{text_sql} RLIKE r'\A{pattern}\z'"


def _parse_utc_timestamp_sql(text_sql: str) -> str:
    without_offset = f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"
    with_offset = _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN
    timestamp_sql = f"try_cast({text_sql} AS TIMESTAMP_LTZ)"
    return f"""CASE
        WHEN {_full_match_sql(text_sql, without_offset)} THEN try_cast({text_sql} AS TIMESTAMP_NTZ)
        WHEN {_full_match_sql(text_sql, with_offset)} THEN {_to_utc_ntz_sql(timestamp_sql)}
    END"""


def _to_utc_ntz_sql(timestamp_sql: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_sql}), TIMESTAMP_NTZ'1970-01-01')"
