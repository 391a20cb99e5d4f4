"""Tests for every query on the sample tables, checked against brute force, reference tokenizers or held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.mixing import compute_leaf_budgets
from tillhouse.llm.pieces import read_tokenizer


def table(sf_dir, name, sort_key="doc_id"):
    return pq.read_table(Path(sf_dir, f"{name}.parquet")).sort_by(sort_key).to_pydict()


def collect_sorted_by_id(df):
    """Collect the rows, sort them by the leading ID column and drop that column."""
    return [tuple(row)[1:] for row in sorted(df.collect())]


def run_reference_sql(sql, sf_dir):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(Path(sf_dir, "documents.parquet")))
    return [row[1:] for row in sorted(connection.sql(sql).fetchall())]


def sha256_hex(data):
    return sha256(data).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def texts(sample_tables):
    return [text or "" for text in table(sample_tables, "documents")["text"]]


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(queries.BYTE_TOKENIZER))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize(
    ("tables", "least_f1"), [("sample_tables", 0.8), ("large_sample_tables", 0.95)]
)
def test_toxicity_on_held_out_labels(spark, request, tables, least_f1):
    sf_dir = request.getfixturevalue(tables)
    rows = (
        queries.toxicity_scores(spark, sf_dir)
        .join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    f1 = (
        2
        * sum(row.predicted * row.toxic for row in held_out_rows)
        / sum(row.predicted + row.toxic for row in held_out_rows)
    )
    assert f1 >= least_f1


def test_repeated_byte_strings(spark, sample_tables, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256_hex(kept_bytes),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force.remove_repeated_substrings(texts, 100)
        )
    ]
    assert (
        collect_sorted_by_id(queries.repeated_byte_strings(spark, sample_tables))
        == expected
    )


def test_bpe_round_trip(spark, sample_tables, texts, token_ids):
    expected = [
        (len(ids), sha256_hex(pack_token_ids(ids)), sha256_hex(text.encode()))
        for text, ids in zip(texts, token_ids)
    ]
    assert (
        collect_sorted_by_id(queries.bpe_round_trip(spark, sample_tables)) == expected
    )


def test_near_duplicate_documents(spark, sample_tables, texts):
    doc_ids = table(sample_tables, "documents")["doc_id"]
    shingle_sets = [brute_force.build_shingle_set(text, 5) for text in texts]
    roots = brute_force.find_component_roots(
        len(shingle_sets), brute_force.find_similar_pairs(shingle_sets, 75)
    )
    expected = [
        (len(shingles), doc_ids[root]) for shingles, root in zip(shingle_sets, roots)
    ]
    assert (
        collect_sorted_by_id(queries.near_duplicate_documents(spark, sample_tables))
        == expected
    )
    assert (
        run_reference_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_tables) == expected
    )


def test_quality_verdicts(spark, sample_tables, texts):
    scored_df = queries.quality_verdicts(spark, sample_tables)
    assert [row[:5] for row in collect_sorted_by_id(scored_df)] == list(
        map(brute_force.quality_counts, texts)
    )
    labels_df = queries.read_table(spark, sample_tables, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    labeled_rows = (
        scored_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept for row in labeled_rows if row.is_good]) >= 0.99
    assert np.mean([row.kept for row in labeled_rows if not row.is_good]) <= 0.05


def test_training_mix(spark, sample_tables, texts):
    budgets = compute_leaf_budgets(
        queries.read_table(spark, sample_tables), queries.TRAINING_MIX
    ).collect()
    leaf_totals = (
        queries.training_mix(spark, sample_tables)
        .groupBy("lang", "source")
        .sum("n_tokens")
        .collect()
    )
    tokens_by_leaf = {(lang, source): total for lang, source, total in leaf_totals}
    word_counts = [len(brute_force.split_words(text)) for text in texts]
    assert sum(leaf.budget for leaf in budgets) == pytest.approx(
        0.8 * sum(word_counts), abs=len(budgets)
    )
    assert all(
        abs(tokens_by_leaf.get((leaf.lang, leaf.source), 0) - leaf.budget)
        <= max(word_counts) / 2
        for leaf in budgets
    )


def test_near_duplicate_embeddings(spark, sample_tables):
    embeddings = table(sample_tables, "embeddings", "vec_id")
    pairs = brute_force.find_cosine_pairs(
        embeddings["embedding"], embeddings["label"], 0.93
    )
    vec_ids = embeddings["vec_id"]
    roots = brute_force.find_component_roots(len(vec_ids), pairs)
    expected = [
        (sum(i in pair for pair in pairs), vec_ids[root], root == i)
        for i, root in enumerate(roots)
    ]
    assert (
        collect_sorted_by_id(queries.near_duplicate_embeddings(spark, sample_tables))
        == expected
    )


def test_token_file_contents(spark, sample_tables, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids), initial=0)
    expected = [
        (offset, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 0])))
        for offset, ids in zip(offsets, token_ids)
    ]
    assert (
        collect_sorted_by_id(queries.token_file_contents(spark, sample_tables))
        == expected
    )


def test_repeated_word_windows(spark, sample_tables, texts):
    word_counts = [len(brute_force.split_words(text)) for text in texts]
    expected = [
        (count, count - len(kept_words), sha256_hex(" ".join(kept_words).encode()))
        for count, (_, kept_words) in zip(
            word_counts, brute_force.remove_repeated_word_windows(texts, 20)
        )
    ]
    assert (
        collect_sorted_by_id(queries.repeated_word_windows(spark, sample_tables))
        == expected
    )
    assert run_reference_sql(queries_sql.WORD_WINDOW_DEDUP, sample_tables) == expected


def test_document_token_counts(spark, sample_tables, texts):
    token_counts = map(
        len,
        SentencePieceProcessor(
            model_proto=read_tokenizer(queries.PIECE_TOKENIZER)
        ).encode(texts),
    )
    expected = [
        (len(text.encode()), count, count > 4096)
        for text, count in zip(texts, token_counts)
    ]
    assert (
        collect_sorted_by_id(queries.document_token_counts(spark, sample_tables))
        == expected
    )
