"""Tests for embedding deduplication by cosine similarity, checked against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import assert_columns_preserved, with_conflicting_columns
from tests.support import to_multiset, create_df
from tillhouse.llm.embedding_dedup import HyperplaneLSH, find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_recall_near_threshold_and_exact_link_counts_in_dense_cluster(spark):
    rng = np.random.default_rng(1)
    loose_clusters = np.repeat(
        rng.normal(size=(60, 32)), 8, axis=0
    ) + 0.27 * rng.normal(size=(480, 32))
    dense_cluster = rng.normal(size=32) + 0.03 * rng.normal(size=(150, 32))
    vectors = np.vstack([loose_clusters, dense_cluster, dense_cluster[:50]]).tolist()
    labels = [i % 2 for i in range(len(vectors))]
    embeddings_df = create_df(
        spark, zip(range(len(vectors)), vectors, labels), EMBEDDINGS_SCHEMA
    )
    actual = sorted(find_near_duplicate_vectors(embeddings_df, tile_size=16).collect())

    pairs = brute_force.find_cosine_pairs(vectors, labels, 0.93)
    degrees = Counter(i for pair in pairs for i in pair)
    roots = brute_force.find_component_roots(len(vectors), pairs)
    assert all(
        row.n_links <= degrees[row.vec_id]
        and roots[row.component_id] == roots[row.vec_id]
        for row in actual
    )
    assert (
        sum(row.n_links for row in actual[:480])
        >= 0.99 * sum(degrees[i] for i in range(480))
        > 500
    )
    assert {(row.n_links, row.component_id) for row in actual[480:]} == {
        (99, 480),
        (99, 481),
    }
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)),
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    singletons += [
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
        (24, [-1.0, -1.0], 1),
        (25, [1.0] * 20_000, 1),
    ]
    duplicates = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [3e38, 3e38], 1),
        (None, [1e-44, 1e-44], 1),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(
            create_df(spark, singletons + duplicates, EMBEDDINGS_SCHEMA), "kept"
        )
    ).collect()
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
        *((vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates),
    ]
    assert to_multiset(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in actual
    ) == to_multiset(expected)
    assert_columns_preserved(actual)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("vectors", [0, 10**6, 10**11])
def test_bucket_count_scales_with_input_size_at_fixed_recall(vectors):
    lsh = HyperplaneLSH.for_recall(vectors, 0.93, 0.999, seed=0)
    assert vectors / 2**lsh.bits <= 64
    assert (1 - (1 - math.acos(0.93) / math.pi) ** lsh.bits) ** lsh.tables <= 0.001


def test_sketch_filter_accepts_threshold_pairs_once_and_rejects_orthogonal_pairs():
    lsh = HyperplaneLSH.for_recall(10**6, 0.93, 0.999, seed=0)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(2).normal(size=(5000, 48, 2))
    ).Q.transpose(2, 0, 1)
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal

    def filter_candidates(candidates, table_index):
        return lsh.new_and_near(
            lsh.sketches(base) ^ lsh.sketches(candidates),
            np.full(len(base), table_index),
        ).tolist()

    assert filter_candidates(similar, 0) == list(range(len(base)))
    assert filter_candidates(orthogonal, 0) == []
    already_collided = (
        lsh.buckets(base, range(5)) == lsh.buckets(similar, range(5))
    ).any(axis=1)
    assert filter_candidates(similar, 5) == np.flatnonzero(~already_collided).tolist()
