"""Tests for the quality rules and their label model. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillhouse.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tillhouse.llm.quality_rules import fit_rules, filter_by_quality, score_quality


def test_quality_counts_for_edge_case_rows(spark):
    count_cases = [
        "a\n\na\n \n \na\r\na \n#*$%&|<>",
        "x " * 8,
        "x " * 9,
        generate_text(1, 19),
        generate_text(2, 20),
        generate_text(3, 100_000),
    ]
    boundary_texts = [
        f"{generate_text(4, 15)} {generate_text(5, filler_length)} {generate_text(4, 15)}"
        for filler_length in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *count_cases,
        *boundary_texts,
        *(generate_text(seed, 60, 2) for seed in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "tie")]
    actual = score_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force.quality_counts(row.text)
        assert row.base_failed == (counts[0] < 20 or 100 * counts[-1] > 30 * counts[0])
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    assert_columns_preserved(actual)


def test_tolerates_one_bad_vote_but_rejects_documents_with_several(spark, capsys):
    clean_texts = [
        *(generate_sentences(seed, 10) for seed in range(200)),
        generate_sentences(200, 10) + " a<b>" * 8,
    ]
    noisy_texts = [
        generate_sentences(seed, 10).replace(" ", " | " if seed % 2 else "$$$ ")
        for seed in range(300, 330)
    ]
    corpus_df = documents(spark, enumerate(clean_texts + noisy_texts))
    scored_df = score_quality(corpus_df)
    actual = sorted(scored_df.collect())
    assert list(actual[200].votes).count(BAD) == 1
    assert [row.kept for row in actual] == [True] * len(clean_texts) + [False] * len(
        noisy_texts
    )
    posterior = fit_rules(scored_df).posterior(np.array([row.votes for row in actual]))[
        0
    ]
    assert [row.quality for row in actual] == pytest.approx(posterior)

    filtered_df = filter_by_quality(corpus_df)
    assert to_multiset(filtered_df) == to_multiset(enumerate(clean_texts))
    filtered_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_label_model_learns_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.6, GOOD, BAD)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies,
        true_labels[:, None],
        -true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(Counter(map(tuple, votes)), [["junk"]] * 5)
    assert model.accuracies == pytest.approx(np.array([accuracies] * 2), abs=0.07)
    model_labels = np.sign(model.posterior(votes)[0] - 0.5)
    majority_labels = np.sign(votes.sum(axis=1) + 0.5)
    assert np.mean(model_labels == true_labels) > np.mean(
        majority_labels == true_labels
    )


def test_empty_input(spark):
    assert score_quality(documents(spark, [])).collect() == []
