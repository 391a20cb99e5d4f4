"""Deduplicate repeated word sequences using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    flat_bytes,
    flatten_lists,
    merge_spans,
    split_around_spans,
    offsets_to_parent_indices,
)
from tillhouse.llm.documents import (
    select_keyed_texts,
    text_bytes,
    count_text_bytes,
    join_document_results,
)
from tillhouse.llm.hashing import RollingHash, find_words, is_space, mix64, hash_spans
from tillhouse.llm.occurrences import (
    LATER,
    PAGE_SCHEMA,
    Occurrences,
    map_shards,
    aggregate_messages_by_document,
    route_messages_to_documents,
    shard_count,
)
from tillhouse.llm.runtime import (
    make_arrow_udf,
    map_batches,
    ensure_deterministic_batches,
    materialize_to_storage,
    working_tables,
)
from tillhouse.operators.frames import union_all

_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, n_removed bigint, kept_text string"


def _window_key(windows: np.ndarray) -> list[np.ndarray]:
    return [windows["hash"], windows["check"]]


_WINDOWS = Occurrences(
    [("hash", "<u8"), ("check", "<u4"), ("start", "<i4")], _window_key
)


def remove_repeated_windows(
    documents: DataFrame, window: int = 20, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    An earlier occurrence starts in a preceding document or at a lower offset in the same document. Duplicates are
    detected on the original input, with words split on ASCII whitespace. Adds the following columns:

    - ``removed``: the merged removed spans, as half-open ranges of zero-based word indices;
    - ``n_removed``: the number of words removed;
    - ``kept_text``: the text without the removed words and their trailing whitespace.

    Nothing is removed from texts that are null, empty or shorter than a window; null yields an empty ``kept_text``.
    See ``llm.documents`` for the handling of duplicate rows, duplicate or null ids and column name conflicts.
    Empty input returns an empty DataFrame.

    Windows are considered equal if they share a 96-bit hash and a shard, which is derived from separate hash bits.
    Shards have a fixed size, so the false positive probability is about 2^-75 per window regardless of corpus size.
    All windows are shuffled, split evenly over ``passes`` sequential passes. More passes use less disk space but
    require more scans of the input.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    spark = documents.sparkSession
    shards = shard_count(spark, count_text_bytes(documents) // passes)
    with working_tables(spark) as store:
        texts = ensure_deterministic_batches(select_keyed_texts(documents), store)
        pass_results = []
        for part in range(passes):
            build_pages = partial(
                _build_window_pages,
                window=window,
                shards=shards,
                passes=passes,
                part=part,
            )
            pages = map_batches(texts, build_pages, PAGE_SCHEMA)
            pass_results.append(
                store(
                    map_shards(
                        pages,
                        shards,
                        partial(_find_duplicate_windows, shards=shards),
                        PAGE_SCHEMA,
                    )
                )
            )
        duplicates = materialize_to_storage(
            aggregate_messages_by_document(union_all(pass_results), shards)
        )
    remove_udf = make_arrow_udf(
        spark, partial(_remove_windows, window=window), _RESULT_SCHEMA
    )
    return join_document_results(
        documents, duplicates, remove_udf(text_bytes(), "values")
    )


def _build_window_pages(
    batches: Iterator[pa.RecordBatch], window: int, shards: int, passes: int, part: int
) -> Iterator:
    for texts in batches:
        data, offsets = flat_bytes(texts["text"])
        words = find_words(~is_space(data), offsets)
        word_hashes = hash_spans(data, words.starts, words.ends)
        rows = offsets_to_parent_indices(words.offsets)
        starts = np.flatnonzero(
            np.arange(window, len(rows) + window) <= words.offsets[1:][rows]
        )

        secondary_hashes = RollingHash(mix64(word_hashes)).of(starts, starts + window)
        partition_bits = (secondary_hashes >> np.uint64(32)).astype(np.uint32)
        selected = np.flatnonzero(partition_bits % passes == part)
        starts = starts[selected]
        check_bits = secondary_hashes[selected].astype(np.uint32)
        shard_ids = partition_bits[selected] // passes % shards

        primary_hashes = RollingHash(word_hashes).of(starts, starts + window)
        rows = rows[starts]
        windows = _WINDOWS.records(
            texts,
            rows,
            hash=primary_hashes,
            check=check_bits,
            start=starts - words.offsets[rows],
        )
        yield _WINDOWS.dealt(windows, shard_ids, shards)


def _find_duplicate_windows(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator:
    for windows in _WINDOWS.counted(batch["page"] for batch in batches):
        duplicates = windows.compress(windows["state"] == LATER)
        yield route_messages_to_documents(duplicates, duplicates["start"], shards)


def _remove_windows(texts: pa.Array, starts: pa.Array, window: int) -> tuple:
    starts, list_offsets = flatten_lists(starts)
    starts = starts.to_numpy()
    kept_texts = texts.to_pylist()
    removed_spans = [[] for _ in kept_texts]
    removed_counts = np.zeros(len(kept_texts), np.int64)
    for row in np.flatnonzero(np.diff(list_offsets)):
        text, window_starts = (
            kept_texts[row],
            starts[list_offsets[row] : list_offsets[row + 1]],
        )
        span_starts, span_ends = merge_spans(window_starts, window_starts + window)
        words = find_words(
            ~is_space(np.frombuffer(text, np.uint8)), np.array([0, len(text)])
        )
        byte_offsets = np.append(words.starts, len(text))
        kept_texts[row] = b"".join(
            split_around_spans(text, byte_offsets[span_starts], byte_offsets[span_ends])
        )
        removed_spans[row], removed_counts[row] = (
            list(zip(span_starts.tolist(), span_ends.tolist(), strict=True)),
            (span_ends - span_starts).sum(),
        )
    return (
        removed_spans,
        removed_counts,
        [text.decode(errors="replace") for text in kept_texts],
    )
