"""Tests for near-duplicate grouping by Jaccard similarity, checked against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from tillhouse.llm import jaccard_join
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.llm.signature_tree import Leaves, SignatureTree, compute_signatures
from tillhouse.llm.tiles import group_by_cell, assign_tiles


def generate_near_duplicates(seed, num_texts, words):
    """Generate texts by slightly mutating earlier ones, so that many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, words).split()]
    while len(texts) < num_texts:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, words // 20)):
            variant[rng.randrange(len(variant))] = f"edit{rng.randrange(3)}"
        texts.append(variant[rng.choice([0, 0, 1, 5]) :] or variant)
    return [" ".join(text) for text in texts]


def assert_matches_brute_force(rows, texts, words=5, percent=75):
    shingle_sets = [brute_force.build_shingle_set(text, words) for text in texts]
    roots = brute_force.find_component_roots(
        len(shingle_sets), brute_force.find_similar_pairs(shingle_sets, percent)
    )
    expected = {
        doc_id: (len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    }
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 105).split()
    long_text = generate_text(3, 30_000)
    boundary_texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:79])
    ]
    short_texts = ["A b", "a\tB", "a b c", "É", "é", "x " * 50, "x " * 5, "x " * 4]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *boundary_texts,
        *short_texts,
        long_text,
        f"{long_text} more",
        *generate_near_duplicates(4, 120, 80),
    ]
    rows = [*enumerate(texts), *list(enumerate(texts))[::10]]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "component_id")
    ).collect()
    assert len(actual) == len(rows)
    assert_matches_brute_force(actual, texts)
    assert_columns_preserved(actual)


def test_exhaustive_pass_alone_finds_all_groups_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LEAST_HASHES", 0)
    monkeypatch.setattr(jaccard_join, "_FIRST_TRIES", 1)
    texts = [
        *generate_near_duplicates(5, 60, 40),
        *(generate_text(seed, 14, 3) for seed in range(60)),
    ]
    assert_matches_brute_force(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), 2, 80, tile_size=4
        ).collect(),
        texts,
        2,
        80,
    )


def test_keeps_one_row_per_group_with_null_ids_last(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    expected = [(5, text_a), (5, text_b), (None, text_c), (8, None), (9, "")]
    duplicates = [(5, text_a), (None, text_a), (6, f"{text_b} more"), (8, None)]
    assert to_multiset(
        drop_near_duplicates(documents(spark, expected + duplicates))
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("words", [60, 6000])
def test_signature_tree_has_no_false_negatives_even_with_saturated_bitmaps(words):
    texts = [
        text for seed in range(3) for text in generate_near_duplicates(seed, 9, words)
    ]
    shingle_sets = [brute_force.build_shingle_set(text, 5) for text in texts]
    sizes = np.array(list(map(len, shingle_sets)))
    doc_ids = np.arange(len(shingle_sets))
    signatures = compute_signatures(
        np.array([hash(shingle) for shingles in shingle_sets for shingle in shingles]),
        lengths_to_offsets(sizes),
    )
    left, right, _ = SignatureTree(
        Leaves(signatures, sizes, sizes, sizes, doc_ids * 0, doc_ids, doc_ids)
    ).candidates(75)
    candidate_pairs = set(zip(left.tolist(), right.tolist()))
    assert set(brute_force.find_similar_pairs(shingle_sets, 75)) <= candidate_pairs
    assert words > 1000 or candidate_pairs <= set(
        brute_force.find_similar_pairs(shingle_sets, 65)
    )


def test_each_required_pair_is_compared_in_exactly_one_bounded_cell(spark):
    members_df = create_df(
        spark, [(0, i, i % 2) for i in range(120)], "block int, member bigint, kind int"
    )
    cells = group_by_cell(
        assign_tiles(members_df, 10, meetings=[[1], [0, 1]])
    ).collect()
    compared_pairs = [
        sorted([left.member, right.member])
        for is_single_tile, cell_members in cells
        for left, right in combinations(cell_members, 2)
        if is_single_tile or left.tile != right.tile
    ]
    assert to_multiset(compared_pairs) == to_multiset(
        pair for pair in combinations(range(120), 2) if pair[0] % 2 or pair[1] % 2
    )
    assert max(len(cell.members) for cell in cells) <= 40
