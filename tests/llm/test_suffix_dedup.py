"""Tests for byte-level substring deduplication, checked against a brute-force reference."""

import random
from pathlib import Path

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
from tests.support import session_settings
from tillhouse.llm import suffix_dedup
from tillhouse.llm.suffix_dedup import (
    remove_repeated_strings_incremental,
    remove_repeated_strings,
)
from tillhouse.llm.suffix_index import SuffixIndex
from tillhouse.storage.folders import Folder


def generate_overlapping_texts(num_texts):
    """Generate texts by concatenating overlapping substrings of a few source strings, some of them periodic."""
    rng = random.Random(1)
    sources = [
        generate_text(1, 80),
        "é中\0" * 70,
        "ab" * 150,
        "".join(rng.choices("x\0", k=400)),
    ]

    def sample_substring():
        source = rng.choice(sources)
        return source[
            (start := rng.randrange(len(source))) : start + rng.randint(1, 160)
        ]

    return [
        "".join(sample_substring() for _ in range(rng.randint(1, 5)))
        for _ in range(num_texts)
    ]


def assert_matches_brute_force(rows, texts, min_length=100):
    """Assert that ``rows`` match the reference. ``texts`` is indexed by ``doc_id``, with the null ID's text last."""
    expected = brute_force.remove_repeated_substrings(texts, min_length)
    for row in rows:
        spans, kept_bytes = expected[-1 if row.doc_id is None else row.doc_id]
        assert (row.removed, row.kept_bytes) == (spans, kept_bytes)
        assert row.n_removed == sum(end - start for start, end in spans)


def test_handles_edge_cases_and_threshold_boundary(spark):
    passage = generate_text(2, 60)
    boundary_texts = [
        passage,
        f"<{passage[:99]}>",
        f"({passage[50:150]})",
        "é" * 60 + "!",
        "©" + "é" * 50 + "è",
        "a" * 300_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(3, 60_000) + passage,
        *generate_overlapping_texts(60),
        passage,
    ]
    rows = [
        *enumerate(texts[:-1]),
        (None, passage),
        *list(enumerate(texts))[len(EDGE_CASE_TEXTS) :: 9][:4],
    ]
    with override_arrow_batch_size(spark):
        actual = remove_repeated_strings(
            with_conflicting_columns(documents(spark, rows), "removed")
        ).collect()
    assert len(actual) == len(rows)
    assert_matches_brute_force(actual, texts)
    assert_columns_preserved(actual)
    assert [row.kept_text for row in actual if row.text == boundary_texts[4]] == [""]


def test_skewed_anchors_are_split_down_to_individual_substrings(spark, monkeypatch):
    widths, original_parts = [], suffix_dedup._parts
    monkeypatch.setattr(suffix_dedup, "_SMALLEST_CROWD", 1)
    monkeypatch.setattr(suffix_dedup, "shard_count", lambda *_: 24)
    monkeypatch.setattr(
        suffix_dedup,
        "_parts",
        lambda *args: widths.append(args[-1]) or original_parts(*args),
    )
    texts = [
        f"{generate_text(i, i % 2, 9)}{generate_text(4, 9)}{generate_text(-i, i % 3, 9)}"
        for i in range(150)
    ]
    with override_arrow_batch_size(spark, 2):
        assert_matches_brute_force(
            remove_repeated_strings(
                documents(spark, enumerate(texts)), 48, batches=1
            ).collect(),
            texts,
            48,
        )
    assert widths == [8, 1]


def test_incremental_index_merges_equal_sized_levels_and_can_be_reopened(
    spark, tmp_path
):
    texts = generate_overlapping_texts(40)
    index_dir = Folder(spark, tmp_path)
    level_size_history = []
    corpus_df = documents(spark, enumerate(texts))
    index = SuffixIndex(index_dir)
    for batch_id, num_shards in enumerate([2, 2, 3]):
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_shards)}):
            index.add(corpus_df.filter(f"doc_id DIV 10 = {batch_id}"))
        level_size_history.append(index.level_sizes)
    assert level_size_history == [[1], [2], [2, 1]]
    assert len(list(Path(tmp_path).glob("level-*"))) == 2

    index = SuffixIndex(index_dir)
    actual = remove_repeated_strings_incremental(
        corpus_df.filter("doc_id >= 30"), index, corpus_df.filter("doc_id < 30")
    ).collect()
    assert (len(actual), index.level_sizes) == (10, [4])
    assert_matches_brute_force(actual, texts)
    with pytest.raises(ValueError, match="strings of 100 bytes"):
        SuffixIndex(index_dir, 50)


def test_shared_passage_is_kept_exactly_once_for_duplicate_ids(spark):
    passage = generate_text(5, 40)
    actual_df = remove_repeated_strings(
        documents(spark, [(7, f"a{passage}b"), (7, f"c{passage}d")])
    )
    assert sorted(row.n_removed for row in actual_df.collect()) == [0, len(passage)]


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
