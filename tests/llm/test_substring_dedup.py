"""Tests for word-window deduplication, checked against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    override_arrow_batch_size,
    with_conflicting_columns,
)
from tillhouse.llm import occurrences
from tillhouse.llm.substring_dedup import remove_repeated_windows


@pytest.mark.parametrize(("window", "passes"), [(20, 2), (3, 1)])
def test_handles_edge_cases_and_threshold_boundary(spark, window, passes):
    words = generate_text(1, 60).split()
    boundary_texts = [
        " ".join(words),
        " ".join(words[:19]),
        "\t\n".join(words[5:25]),
        " ".join(words).upper(),
        "so " * 100_000,
    ]
    long_word_texts = [
        " ".join(["a", "b", "c" * length + suffix])
        for length in (7, 8, 63, 64, 5000)
        for suffix in "xy\0x"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *long_word_texts,
        *(generate_text(seed, 300, 2) for seed in range(30)),
        f"last {boundary_texts[0]} words",
    ]
    rows = [
        *enumerate(texts[:-1]),
        (None, texts[-1]),
        *list(enumerate(texts))[len(EDGE_CASE_TEXTS) :: 9][:4],
    ]
    with override_arrow_batch_size(spark):
        corpus_df = with_conflicting_columns(documents(spark, rows), "kept_text")
        actual = remove_repeated_windows(corpus_df, window, passes).collect()

    expected = brute_force.remove_repeated_word_windows(texts, window)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.removed, brute_force.split_words(row.kept_text)) == expected[
            -1 if row.doc_id is None else row.doc_id
        ]
    assert_columns_preserved(actual)


def test_preserves_surrounding_whitespace_and_breaks_ties_on_duplicate_ids(spark):
    rows = [(7, "A\n\nx y z\tend"), (7, "B\n\nx y z\tEND")]
    actual = remove_repeated_windows(documents(spark, rows), window=3).collect()
    assert sorted(row.kept_text[1:].lower() for row in actual) == [
        "\n\nend",
        "\n\nx y z\tend",
    ]


def test_empty_input(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_hot_key_is_spread_across_all_shards_and_counted_in_chunks(monkeypatch):
    monkeypatch.setattr(occurrences, "_PORTION_BYTES", 1)
    occurrence_spec = occurrences.Occurrences(
        [("hash", "<u8"), ("start", "<i4")], lambda records: [records["hash"]]
    )
    shards = [[] for _ in range(8)]
    for doc_ids in np.arange(8000)[::-1].reshape(10, -1):
        batch = pa.record_batch(
            {"doc_no": doc_ids, "text_hash": np.zeros_like(doc_ids)}
        )
        shard_ids, pages = occurrence_spec.dealt(
            occurrence_spec.records(batch, np.arange(len(doc_ids)), hash=5),
            np.zeros(len(doc_ids)),
            len(shards),
        )
        for i, shard_id in enumerate(shard_ids):
            shards[shard_id].append(pages[i : i + 1])
    records_by_shard = [
        np.concatenate(list(occurrence_spec.counted(pages))) for pages in shards
    ]
    assert max(map(len, records_by_shard)) <= 1100
    all_records = np.concatenate(records_by_shard)
    assert (
        len(all_records),
        all_records["doc_no"][all_records["state"] != occurrences.LATER].tolist(),
    ) == (8000, [0])
