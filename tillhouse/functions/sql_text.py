"""Quote identifiers and string literals for Spark SQL expressions."""

from __future__ import annotations


def quoted(column: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + column.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
