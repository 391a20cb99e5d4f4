"""Build each document's word shingle set, pruning sets that share too few shingles to be near duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    deduplicate_segments,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    select_keyed_texts,
    text_bytes,
    count_text_bytes,
)
from tillhouse.llm.hashing import RollingHash, find_words, is_space, mix64, hash_spans
from tillhouse.llm.occurrences import (
    ALONE,
    PAGE_SCHEMA,
    Occurrences,
    group_by_document,
    map_shards,
    aggregate_messages_by_document,
    route_messages_to_documents,
    shard_count,
)
from tillhouse.llm.runtime import Store, map_batches, ensure_deterministic_batches
from tillhouse.operators.frames import lookup_join


def _shingle_key(shingles: np.ndarray) -> list[np.ndarray]:
    return [shingles["hash"]]


# 32 bits of the hash are enough here: collisions only overcount shared shingles, and are resolved later.
_SHINGLES = Occurrences([("hash", "<u4")], _shingle_key)


def build_shingle_sets(
    documents: DataFrame, words: int, percent: int, materialize: Store
) -> DataFrame:
    """Return each row's ``DOC_KEY_COLUMNS``, ``doc_id``, set ``size``, sorted ``shingles`` and their ``digest``.

    A set cannot reach the similarity threshold if less than ``percent`` percent of its shingles occur elsewhere. Such
    sets (the majority) and empty sets get a null digest and an empty shingle array.
    """
    shards = shard_count(documents.sparkSession, count_text_bytes(documents))
    texts_df = ensure_deterministic_batches(select_keyed_texts(documents), materialize)
    pages_df = map_batches(
        texts_df, partial(_build_shingle_pages, words=words, shards=shards), PAGE_SCHEMA
    )
    messages_df = map_shards(
        pages_df, shards, partial(_count_shared_shingles, shards=shards), PAGE_SCHEMA
    )
    sum_expr = "aggregate(values, 0L, (sum, count) -> sum + count) AS shared"
    shared_counts_df = materialize(
        aggregate_messages_by_document(messages_df, shards).selectExpr(
            *DOC_KEY_COLUMNS, sum_expr
        )
    )

    keyed_df = documents.select(
        *document_key(), F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    schema_ddl = f"{DOC_KEY_SCHEMA}, doc_id bigint, size bigint, shingles array<bigint>, digest binary"
    return map_batches(
        lookup_join(keyed_df, shared_counts_df, DOC_KEY_COLUMNS),
        partial(_build_set_batches, words=words, percent=percent),
        schema_ddl,
    )


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets into them."""
    data, offsets = flat_bytes(
        pc.ascii_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
    )
    word_spans = find_words(~is_space(data), offsets)
    word_counts = np.diff(word_spans.offsets)
    ends = np.arange(len(word_spans.starts)) + np.repeat(
        np.minimum(word_counts, words), word_counts
    )
    starts = np.flatnonzero(ends <= np.repeat(word_spans.offsets[1:], word_counts))
    hashes = mix64(
        RollingHash(hash_spans(data, word_spans.starts, word_spans.ends)).of(
            starts, ends[starts]
        )
    )
    return deduplicate_segments(
        hashes.view(np.int64), np.searchsorted(starts, word_spans.offsets)
    )


def _build_shingle_pages(
    batches: Iterator[pa.RecordBatch], words: int, shards: int
) -> Iterator:
    for batch in batches:
        hashes, offsets = hash_shingles(batch["text"], words)
        shingles = _SHINGLES.records(
            batch, offsets_to_parent_indices(offsets), hash=hashes.astype(np.uint32)
        )
        yield _SHINGLES.dealt(
            shingles, (hashes >> 32).astype(np.uint32) % shards, shards
        )


def _count_shared_shingles(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator:
    for shingles in _SHINGLES.counted(batch["page"] for batch in batches):
        shared_shingles, offsets = group_by_document(
            shingles.compress(shingles["state"] != ALONE)
        )
        yield route_messages_to_documents(
            shared_shingles.take(offsets[:-1]), np.diff(offsets), shards
        )


def _build_set_batches(
    batches: Iterator[pa.RecordBatch], words: int, percent: int
) -> Iterator:
    for batch in batches:
        hashes, offsets = hash_shingles(batch["text"], words)
        sizes = np.diff(offsets)
        candidate_mask = (sizes > 0) & (
            100 * batch["shared"].fill_null(0).to_numpy() >= percent * sizes
        )
        digests = [
            (
                xxhash.xxh3_128_digest(hashes[offsets[row] : offsets[row + 1]])
                if is_candidate
                else None
            )
            for row, is_candidate in enumerate(candidate_mask)
        ]
        shingles = list_array(
            hashes[np.repeat(candidate_mask, sizes)],
            lengths_to_offsets(sizes * candidate_mask),
        )
        yield *(
            batch[name] for name in (*DOC_KEY_COLUMNS, "doc_id")
        ), sizes, shingles, digests
