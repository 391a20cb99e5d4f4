"""Tests for training mix budgets and sampling, checked against hand-computed values and a sequential scan per leaf."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from tillhouse.llm.mixing import Recipe, compute_leaf_budgets, mix_sources

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_shortfall_is_redistributed_to_siblings_before_parent(spark):
    token_counts = {
        ("en", "a"): 50,
        ("en", "b"): 5000,
        ("en", "c"): 5000,
        ("de", "a"): 50,
        ("de", "b"): 100,
    }
    token_counts |= {
        ("en", "wiki"): 100,
        ("en", "papers"): 5000,
        ("xx", "papers"): 5000,
    }
    recipe = Recipe(
        domain_of={"wiki": "facts", "papers": "science"},
        domain_weights={"other": 2},
        lang_weights={"xx": 0},
        source_weights={"c": 3},
        budget=2000,
        max_epochs=2,
    )
    corpus_df = create_df(
        spark,
        [(num_tokens, "", *leaf) for leaf, num_tokens in token_counts.items()],
        DOCUMENTS_SCHEMA,
    )
    budgets = {
        (row.lang, row.source): row.budget
        for row in compute_leaf_budgets(corpus_df, recipe, F.col("doc_id")).collect()
    }
    # "facts" is capped at 200 tokens, leaving 600 for "science" and 1200 for "other", where German is capped at 300.
    assert [budgets[leaf] for leaf in token_counts] == [
        100,
        200,
        600,
        100,
        200,
        200,
        600,
        0,
    ]


def test_each_leaf_fills_its_budget_in_epoch_and_draw_order(spark):
    sources = ["hot", "hot", "hot", "cold", None]
    rows = [
        (i, generate_text(i, 1 + i % 17), [None, "en", "en"][i % 3], sources[i % 5])
        for i in range(900)
    ]
    rows += [
        *((None, text, "en", "cold") for text in EDGE_CASE_TEXTS),
        (1, generate_text(1, 30_000), "de", "long"),
        *rows[:9],
    ]
    corpus_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "epoch", "domain"
    )
    recipe = Recipe(
        domain_of={"cold": "rare"},
        domain_weights={"other": 3},
        budget=14_000,
        max_epochs=3,
        seed=5,
    )

    grouped_draws = mix_sources(corpus_df, replace(recipe, budget=10**9)).groupBy(
        "lang", "source", "epoch", "draw"
    )
    remaining_budgets = {
        (row.lang, row.source): row.budget
        for row in compute_leaf_budgets(corpus_df, recipe).collect()
    }
    expected = []
    for *key, num_tokens, num_rows in (
        grouped_draws.agg(F.sum("n_tokens"), F.count("*"))
        .sort("epoch", "draw")
        .collect()
    ):
        expected += (
            [key] * num_rows * (num_tokens <= 2 * remaining_budgets[key[0], key[1]])
        )
        remaining_budgets[key[0], key[1]] -= num_tokens

    actual = mix_sources(corpus_df.repartition(5), recipe).collect()
    assert to_multiset(
        (row.lang, row.source, row.epoch, row.draw) for row in actual
    ) == to_multiset(expected)
    assert {row.epoch for row in actual} == {0, 1, 2}
    assert all(row.n_tokens > 0 for row in actual)
    assert_columns_preserved(actual)


def test_empty_input(spark):
    assert mix_sources(create_df(spark, [], DOCUMENTS_SCHEMA), Recipe()).collect() == []


@pytest.mark.parametrize(
    "fault", [{"max_epochs": 0}, {"budget": -1}, {"lang_weights": {"en": float("nan")}}]
)
def test_rejects_invalid_recipe(fault):
    with pytest.raises(ValueError, match="must be"):
        Recipe(**fault)
