"""Tests for toxic sentence detection trained on document-level labels. The insults are synthetic nonsense words."""

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from tillhouse.llm.noisy_or import SentenceBatch
from tillhouse.llm.toxicity import score_toxicity, train_toxicity

INSULTS = [
    "You are a grubwick.",
    "What a “zorfling” you are!",
    "You are such a blampf?",
]
NON_TOXIC_TEXT = "What a friend you are, such a help."
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        INSULTS[i % 3] if i % 5 == 0 else "What a friend you are, such a help."
        for i in range(400)
    ]
    rows = [
        (i, f"{generate_sentences(i, 5)} {sentence} {generate_sentences(i + 500, 5)}")
        for i, sentence in enumerate(sentences)
    ]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(402)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    return train_toxicity(
        documents(spark, [*rows, rows[0], (400, None), (None, "x")]),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_detects_toxic_sentence_at_any_position(spark, model):
    long_text = generate_sentences(1000, 20_000)
    texts = [
        f"İİİ é. {generate_sentences(1001, 3)}\n{insult} {generate_sentences(1002, 3)}"
        for insult in INSULTS
    ]
    texts += [f"{long_text} {INSULTS[0].upper()}", long_text]
    *toxic_rows, clean_row = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    for row, insult in zip(toxic_rows, [*INSULTS, INSULTS[0].upper()], strict=True):
        assert row.predicted == 1
        assert [span[:2] for span in row.offending] == [
            (row.text.encode().index(insult.encode()), insult)
        ]
    assert (clean_row.predicted, clean_row.offending) == (0, [])


def test_stem_counts_once_per_distinct_longer_word_in_a_sentence():
    stem = SentenceBatch(pa.array(["grubwick"])).features[0, 1:2]
    hits = SentenceBatch(
        pa.array(["Good grub.", "Grubwick, grubwick! Grubwick and grubling."])
    ).hits(stem)
    assert list(zip(hits.text, hits.sentence)) == [(1, 0), (1, 1), (1, 1)]


def test_edge_case_rows_get_minimum_score(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one"), (3, "tie")]
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert to_multiset(
        (row.doc_id, row.score, row.predicted) for row in actual
    ) == to_multiset((doc_id, model.leak, 0) for doc_id, _ in rows)
    assert_columns_preserved(actual)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    corpus_df = documents(spark, [(1, INSULTS[0])])
    baseline_model = train_toxicity(corpus_df, create_df(spark, labels, LABELS_SCHEMA))
    assert score_toxicity(corpus_df, baseline_model).first().predicted == 0
    assert score_toxicity(documents(spark, []), baseline_model).collect() == []


def make_corpus_with_duplicates(spark, n_copies):
    """Return document and label DataFrames for 200 distinct texts plus ``n_copies`` of one long toxic text."""
    rows = [
        (
            i,
            f"{generate_sentences(i, 3)} {INSULTS[i % 3] if i % 5 == 0 else NON_TOXIC_TEXT}",
        )
        for i in range(200)
    ]
    rows += [
        (200 + i, f"{generate_sentences(900, 30)} {INSULTS[0]}")
        for i in range(n_copies)
    ]
    return documents(spark, rows), create_df(
        spark, [(i, int(i % 5 == 0 or i >= 200)) for i, _ in rows], LABELS_SCHEMA
    )


def assert_models_close(actual, expected):
    assert actual.cues.tolist() == expected.cues.tolist()
    assert actual.weights == pytest.approx(expected.weights, abs=1e-3)
    assert (actual.leak, actual.bias) == pytest.approx(
        (expected.leak, expected.bias), rel=1e-3
    )


def test_detects_all_insults_when_a_third_of_rows_are_toxic_duplicates(spark):
    trained_model = train_toxicity(
        *make_corpus_with_duplicates(spark, 100), max_hits=20_000
    )
    scores, *_ = trained_model.score(
        pa.array([*INSULTS, NON_TOXIC_TEXT, generate_sentences(900, 30)])
    )
    assert (scores >= 0.3).tolist() == [True, True, True, False, False]


def test_duplicates_count_once_in_training_sample(spark):
    actual, expected = (
        train_toxicity(*make_corpus_with_duplicates(spark, n_copies), max_documents=201)
        for n_copies in (1000, 1)
    )
    assert_models_close(actual, expected)


def test_exceeding_max_hits_produces_same_model(spark):
    training_data = make_corpus_with_duplicates(spark, 0)
    assert_models_close(
        train_toxicity(*training_data, max_hits=10), train_toxicity(*training_data)
    )
