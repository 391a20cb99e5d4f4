"""Parse CSV records in a string column using the shop database's dialect.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and doubled quotes.
Backslash is not an escape character, and whitespace is not trimmed. An unquoted empty field is null,
while ``""`` is the empty string.

``from_csv`` does not report a record's field count, so records are split here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import quoted

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"

# Conservative patterns by data type: a match is always valid, but a non-match may be valid too.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "int": r"-?[0-9]{1,9}+",
    "string": rf'[^",]++|{_QUOTED_FIELD_PATTERN}',
    "timestamp_ntz": rf"[12][0-9]{{3}}-(?:{_MONTH_DAY_PATTERN})(?: {_TIME_PATTERN})?",
}


def split_record(record_col: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.expr(_split_sql(quoted(record_col)))


def unquote_field(field_col: str) -> Column:
    """Unquote and unescape a raw field returned by ``split_record``."""
    return F.expr(_unquote_sql(quoted(field_col)))


def parse_fields(record_col: str) -> Column:
    """Split a record and unquote each field. Runs without codegen, so use it for headers rather than data rows."""
    return F.expr(
        f"transform({_split_sql(quoted(record_col))}, field -> {_unquote_sql('field')})"
    )


def build_fast_path_pattern(schema: StructType) -> str:
    """Build a regex that matches most well-formed records of ``schema`` and no malformed ones."""
    field_patterns = (
        _FAST_PATH_PATTERNS.get(field.dataType.simpleString(), "") for field in schema
    )
    return r"\A" + ",".join(f"(?:{pattern})?" for pattern in field_patterns) + r"\z"


def _split_sql(record: str) -> str:
    return rf"""CASE
        WHEN contains({record}, '"') THEN regexp_extract_all(concat({record}, ','), r'\G({_QUOTED_FIELD_PATTERN}|[^,]*+),', 1)
        ELSE split({record}, ',')
    END"""


def _unquote_sql(field: str) -> str:
    return f"""CASE
        WHEN startswith({field}, '"') AND endswith({field}, '"')
        THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} != '' THEN {field}
    END"""
