"""Strict element-wise parsing of JSON arrays with Spark's built-in JSON parser.

``from_json`` can return any JSON value as a string, but that makes ``"2"`` and ``2`` indistinguishable,
and it ignores trailing content after the first value. ``parse_json`` preserves types, but rejects the
whole document on a duplicate key. To work around this, every string in a document is first *tagged*
with a leading space, so the first character of a tagged value identifies its type. An untagged sentinel
string appended to the document verifies that the parser consumed all input. JSON null maps to SQL null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted, string_literal

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Once escaped backslashes and quotes are rewritten as Unicode escapes, every quote is a string delimiter.
# A space after an opening quote is the tag; after a closing quote it is insignificant whitespace.
_TAG_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" '))
_TAGGED_STRING_PATTERN = r'" ?([^"\\]*+(?:\\.[^"\\]*+)*+")'


def parse_json_array(json_col: str) -> Column:
    """Return the tagged elements if the document is exactly one well-formed array, otherwise null."""
    wrapped = F.expr(f"""concat('[', {_tag_strings_sql(json_col)}, ',["end"]]')""")
    # ``transform`` binds the result to a lambda variable, so the document is parsed once instead of three times.
    return F.transform(
        F.array(F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)),
        lambda parsed: F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1) == F.lit(["end"])),
            F.get(parsed, 0),
        ),
    )[0]


def is_single_json_value(json_col: str) -> Column:
    """Check whether the document is exactly one well-formed JSON value of any type."""
    wrapped = F.expr(f"""concat('[', {_tag_strings_sql(json_col)}, ',"end"]')""")
    return F.slice(
        F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.lit(["end"]))


def is_blank_json(json_col: str) -> Column:
    """Check whether the document is null, empty or only JSON whitespace."""
    return F.expr(rf"coalesce({quoted(json_col)} RLIKE r'\A[ \t\r\n]*+\z', true)")


def json_type(value_col: str) -> Column:
    """Return the JSON type of a tagged value: null, string, object, array, boolean or number."""
    value_col = quoted(value_col)
    return F.expr(f"""CASE
        WHEN {value_col} IS NULL THEN 'null'
        WHEN startswith({value_col}, ' ') THEN 'string'
        WHEN startswith({value_col}, '{{') THEN 'object'
        WHEN startswith({value_col}, '[') THEN 'array'
        WHEN {value_col} IN ('true', 'false') THEN 'boolean'
        ELSE 'number'
    END""")


def extract_string(value_col: str) -> Column:
    """Return the content of a tagged string, or null for other JSON types."""
    return F.expr(
        f"CASE WHEN startswith({quoted(value_col)}, ' ') THEN substring({quoted(value_col)}, 2) END"
    )


def extract_named_members(value_col: str, keys: Sequence[str]) -> Column:
    """Extract ``keys`` (case-sensitive) from an object as a struct of tagged values, or null for other JSON types."""
    tagged_ddl = ", ".join(f"{quoted(' ' + key)}: string" for key in keys)
    untagged_ddl = ", ".join(f"{quoted(key)}: string" for key in keys)
    return F.from_json(
        _object_or_null(value_col), f"struct<{tagged_ddl}>", STRICT_JSON_OPTIONS
    ).cast(f"struct<{untagged_ddl}>")


def members(value_col: str) -> Column:
    """Parse an object into a map of tagged keys to tagged values, or null for other JSON types."""
    return F.from_json(
        _object_or_null(value_col), "map<string, string>", STRICT_JSON_OPTIONS
    )


def deduplicate_entries(map_col: str) -> Column:
    """Return the entries of a ``members`` map, keeping the first occurrence of each key."""
    keys = f"map_keys({quoted(map_col)})"
    entries = f"map_entries({quoted(map_col)})"
    return F.expr(f"""CASE
        WHEN size(array_distinct({keys})) = size({keys}) THEN {entries}
        ELSE filter({entries}, (entry, i) -> array_position({keys}, entry.key) = i + 1)
    END""")


def untag_json(value_col: str) -> Column:
    """Convert a tagged value back to plain JSON text."""
    content = extract_string(value_col)
    return (
        F.when(F.isnull(quoted(value_col)), "null")
        .when(F.isnotnull(content), F.btrim(F.to_json(F.array(content)), F.lit("[]")))
        .otherwise(F.regexp_replace(quoted(value_col), _TAGGED_STRING_PATTERN, '"$1'))
    )


def _tag_strings_sql(json_col: str) -> str:
    sql = quoted(json_col)
    for old, new in _TAG_REPLACEMENTS:
        sql = f"replace({sql}, {string_literal(old)}, {string_literal(new)})"
    return sql


def _object_or_null(value_col: str) -> Column:
    return F.expr(
        f"CASE WHEN startswith({quoted(value_col)}, '{{') THEN {quoted(value_col)} END"
    )
