"""The document model shared by all operators, and helpers for joining results back to the input rows.

A documents DataFrame has an integer ``doc_id``, a string ``text`` and any number of other columns.

- Null text is treated as an empty string.
- A document is identified by its id and text. Rows that match on both are one document and get the same result.
- Documents are ordered by id, nulls last, with ties broken by the text hash.
- Operators pass other columns through, except that output columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted
from tillhouse.operators.frames import lookup_join

DOC_KEY_COLUMNS = ["doc_no", "text_hash"]
DOC_KEY_SCHEMA = "doc_no bigint, text_hash bigint"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> list[Column]:
    """Return the non-null ``DOC_KEY_COLUMNS`` expressions used to identify and sort documents."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("doc_no"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, plus ``text`` as UTF-8 bytes."""
    return documents_df.select(*document_key(), text_bytes().alias("text"))


def count_text_bytes(documents_df: DataFrame) -> int:
    return documents_df.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as columns, evaluating it once regardless of how they are used."""
    return _append_result_columns(
        df, {name: F.col(quoted(name)) for name in df.columns}, result
    )


def join_document_results(
    documents_df: DataFrame, lookup_df: DataFrame, result: Column
) -> DataFrame:
    """Left join ``lookup_df`` on the document key, then add the fields of ``result`` as in ``with_struct_fields``.

    ``result`` may reference ``text`` and the columns of ``lookup_df``, which are null for unmatched documents.
    ``lookup_df`` must be unique on ``DOC_KEY_COLUMNS``.
    """
    keyed_df, input_columns = _with_document_key(documents_df)
    return _append_result_columns(
        lookup_join(keyed_df, lookup_df, DOC_KEY_COLUMNS), input_columns, result
    )


def filter_by_document_keys(
    documents_df: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Keep the rows whose document key is in ``keys_df``. With ``once``, deduplicate to one arbitrary row per key."""
    keyed_df, input_columns = _with_document_key(documents_df)
    matched_df = (
        keyed_df.dropDuplicates(DOC_KEY_COLUMNS).join(keys_df, DOC_KEY_COLUMNS)
        if once
        else lookup_join(keyed_df, keys_df, DOC_KEY_COLUMNS, "left_semi")
    )
    return matched_df.select(
        *(column.alias(name) for name, column in input_columns.items())
    )


def _with_document_key(documents_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame with its document key added, and a mapping from original names to aliased columns.

    Every input column except ``text`` gets a positional alias to avoid name collisions.
    """
    aliases = {
        name: "text" if name.lower() == "text" else f"column_{i}"
        for i, name in enumerate(documents_df.columns)
    }
    keyed_df = documents_df.select(
        *document_key(),
        *(F.col(quoted(old)).alias(new) for old, new in aliases.items()),
    )
    return keyed_df, {old: F.col(new) for old, new in aliases.items()}


def _append_result_columns(
    df: DataFrame, input_columns: dict[str, Column], result: Column
) -> DataFrame:
    fields = F.inline(F.array(result))
    result_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(
            column.alias(name)
            for name, column in input_columns.items()
            if name.lower() not in result_names
        ),
        fields,
    )
