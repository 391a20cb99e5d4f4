"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import create_df, session_settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  they'll 'll\n\n  x  y  z　\u0085 \x1c\x1f end  ",
    "nul\0byte \0\0 and ▁ marks▁  ▁x <s> </s> <unk>",
    "<|endoftext|> a  <|endoftext|>b<|endoftext|><|endoftext|> <|endoftext",
    "ÉCOLE İstanbul ß 中文字符。 👩‍👩‍👧 é ١٢٣ 12345 \U0001e5d0\U00010d4a",
]

# Column names that could collide with an operator's internal columns.
CONFLICTING_COLUMNS = [
    "doc_no",
    "text_hash",
    "row",
    "col",
    "count",
    "starts",
    "spans",
    "leaf",
    "point",
    "column_0",
    "a.b`c",
]


def generate_text(seed, words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(words))


def generate_sentences(seed, num_sentences):
    """Generate random sentences that the quality rules treat as prose."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))

    return " ".join(
        " ".join(generate_word() for _ in range(rng.randint(8, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text`` with the rows in pseudorandom order."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    return create_df(spark, rows, "doc_id bigint, text string").coalesce(num_partitions)


def with_conflicting_columns(df, *output_cols):
    """Add ``CONFLICTING_COLUMNS`` and the uppercased ``output_cols`` to ``df``, each with its own name as its value."""
    names = [*CONFLICTING_COLUMNS, *(name.upper() for name in output_cols)]
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name.replace('`', '``')}`" for name in names)
    )


def assert_columns_preserved(rows):
    """Assert that the ``CONFLICTING_COLUMNS`` from ``with_conflicting_columns`` are intact and names are unique."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert len({name.lower() for name in rows[0].asDict()}) == len(rows[0])


def override_arrow_batch_size(spark, batch_size=7):
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    )
