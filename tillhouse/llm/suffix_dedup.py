"""Exact byte-level deduplication of long substrings using sharded suffix arrays."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    flat_bytes,
    flatten_lists,
    merge_spans,
    split_around_spans,
    offsets_to_parent_indices,
)
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_bytes,
    join_document_results,
)
from tillhouse.llm.occurrences import map_shards, shard_count
from tillhouse.llm.runtime import (
    Store,
    make_arrow_udf,
    map_batches,
    materialize_to_storage,
    working_tables,
)
from tillhouse.llm.suffix_index import SORT_PREFIX_BYTES, SuffixIndex, align_contexts
from tillhouse.operators.frames import lookup_join, observe_metrics, union_all
from tillhouse.storage.scratch import get_checkpoint_folder

_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, n_removed bigint, kept_bytes binary, kept_text string"
_CONTEXT_COLUMNS = f"anchor bigint, {DOC_KEY_SCHEMA}, start int, lead int, text binary"
_SPAN_COLUMNS = f"{DOC_KEY_SCHEMA}, start int, length int"

_CONTEXT_BATCH_SIZE = 2**15
_STRINGS_PER_PART = 8
_SMALLEST_CROWD = 256


def remove_repeated_strings(
    documents: DataFrame, min_length: int = 100, batches: int = 3
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Texts are encoded as UTF-8, and substrings never cross document boundaries. An earlier occurrence starts in a
    preceding document or at a lower offset in the same document, including overlapping occurrences. Duplicates are
    detected on the original input and compared byte by byte. Adds the following columns:

    - ``removed``: the merged removed spans, as half-open ranges of zero-based byte offsets;
    - ``n_removed``: the number of bytes removed;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes decoded as text, dropping any partially removed characters.

    Nothing is removed from texts that are null, empty or shorter than ``min_length``; null is treated as empty.
    See ``llm.documents`` for the handling of duplicate rows, duplicate or null ids and column name conflicts.
    Empty input returns an empty DataFrame.

    Documents are added to a ``SuffixIndex`` in ``batches`` id ranges; the batch count does not affect the result.
    For a growing corpus, keep the index and use ``remove_repeated_strings_incremental``.
    """
    spark = documents.sparkSession
    with working_tables(spark) as store:
        with get_checkpoint_folder(spark).temporary_child("suffixes") as folder:
            index = SuffixIndex(folder, min_length)
            for batch in _split_by_id_range(documents, batches):
                index.add(batch)
            ties = store(_group_ties_by_document(index.ties()))
        spans = materialize_to_storage(
            _find_repeated_spans(ties, documents, min_length, store)
        )
    return _remove_document_spans(documents, spans)


def remove_repeated_strings_incremental(
    batch: DataFrame, index: SuffixIndex, indexed_documents: DataFrame
) -> DataFrame:
    """Add ``batch`` to ``index`` and return the batch with repeated substrings removed.

    The result matches this batch's rows from running ``remove_repeated_strings`` on all batches so far.
    ``indexed_documents`` must contain the previously added documents, unchanged. They are not reindexed.
    """
    corpus = batch.select("doc_id", "text").unionByName(
        indexed_documents.select("doc_id", "text")
    )
    with working_tables(batch.sparkSession) as store:
        ties = store(_group_ties_by_document(index.ties(since_batch=index.add(batch))))
        spans = materialize_to_storage(
            _find_repeated_spans(ties, corpus, index.min_length, store)
        )
    return _remove_document_spans(batch, spans)


def _split_by_id_range(documents: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split all rows into at most ``num_ranges`` disjoint id ranges with roughly equal row counts."""
    if num_ranges < 1:
        raise ValueError("batches must be at least 1")
    doc_id = F.col("doc_id")
    quantiles = (
        documents.agg(
            F.percentile_approx(doc_id, [i / num_ranges for i in range(num_ranges)])
        ).first()[0]
        or []
    )
    boundaries = sorted(set(quantiles))[1:]
    if not boundaries:
        return [documents]
    inner_ranges = [
        (doc_id >= low) & (doc_id < high) for low, high in pairwise(boundaries)
    ]
    return [
        documents.where(predicate)
        for predicate in (
            doc_id < boundaries[0],
            *inner_ranges,
            (doc_id >= boundaries[-1]) | doc_id.isNull(),
        )
    ]


def _group_ties_by_document(ties: DataFrame) -> DataFrame:
    needs_comparison = F.col("anchor").isNotNull()
    return ties.groupBy(DOC_KEY_COLUMNS).agg(
        F.collect_list(
            F.when(needs_comparison, F.struct("anchor", "start", "length", "lead"))
        ).alias("open"),
        F.collect_list(F.when(~needs_comparison, F.struct("start", "length"))).alias(
            "known"
        ),
    )


def _find_repeated_spans(
    ties: DataFrame, documents: DataFrame, min_length: int, store: Store
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the possibly overlapping ``spans`` for each document with bytes to remove."""
    texts = (
        select_keyed_texts(documents)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(ties.select(*DOC_KEY_COLUMNS, "open"), DOC_KEY_COLUMNS)
    )
    contexts = map_batches(texts, _read_contexts, _CONTEXT_COLUMNS)
    contexts, metrics = observe_metrics(
        contexts, rows="count(*)", bytes="coalesce(sum(length(text)), 0)"
    )
    contexts = store(contexts)
    shards = shard_count(documents.sparkSession, metrics.get["bytes"])
    skew_threshold = max(_SMALLEST_CROWD, math.ceil(metrics.get["rows"] / shards))

    # Contexts with the same anchor go to the same task. To handle skewed anchors (e.g. common boilerplate lines),
    # split their contexts into parts keyed on more bytes, then into individual substrings if they are still skewed.
    non_skewed, skewed = _split_by_anchor_skew(contexts, skew_threshold, store)
    spans = [ties.select(*DOC_KEY_COLUMNS, F.inline("known"))]
    if skewed is not None:
        parts, skewed = _split_by_anchor_skew(
            store(_parts(skewed, min_length, _STRINGS_PER_PART)), skew_threshold, store
        )
        non_skewed = non_skewed.unionByName(parts)
    if skewed is not None:
        spans.append(_find_duplicate_strings(_parts(skewed, min_length, 1)))

    sharded = non_skewed.withColumn(
        "shard", F.pmod("anchor", F.lit(shards)).cast("int")
    ).drop("anchor")
    spans.append(
        map_shards(
            sharded,
            shards,
            partial(_compare_contexts, min_length=min_length),
            _SPAN_COLUMNS,
        )
    )
    return (
        union_all(spans)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )


def _read_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for texts in batches:
        data, offsets = flat_bytes(texts["text"])
        ties, list_offsets = flatten_lists(texts["open"])
        data, rows = data.tobytes(), offsets_to_parent_indices(list_offsets)
        starts, unique_indices = np.unique(
            offsets[rows] + ties.field("start").to_numpy(), return_index=True
        )
        for chunk_start in range(0, len(starts), _CONTEXT_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _CONTEXT_BATCH_SIZE)
            anchor, start, length, lead = ties.take(unique_indices[chunk]).flatten()
            byte_ranges = zip(
                starts[chunk].tolist(),
                (starts[chunk] + length.to_numpy()).tolist(),
                strict=True,
            )
            keys = [
                texts[name].take(rows[unique_indices[chunk]])
                for name in DOC_KEY_COLUMNS
            ]
            yield anchor, *keys, start, lead, [
                data[begin:end] for begin, end in byte_ranges
            ]


def _split_by_anchor_skew(
    stretches: DataFrame, skew_threshold: int, store: Store
) -> tuple[DataFrame, DataFrame | None]:
    """Split contexts into ``(non_skewed, skewed)``, where a skewed anchor has more than ``skew_threshold`` rows.

    ``skewed`` is None if no anchor exceeds the threshold.
    """
    skewed_anchors = store(
        stretches.groupBy("anchor")
        .count()
        .where(F.col("count") > skew_threshold)
        .select("anchor")
    )
    if skewed_anchors.isEmpty():
        return stretches, None
    return lookup_join(stretches, skewed_anchors, "anchor", "left_anti"), lookup_join(
        stretches, skewed_anchors, "anchor", "left_semi"
    )


def _parts(stretches: DataFrame, min_length: int, strings: int) -> DataFrame:
    """Split contexts into parts of up to ``strings`` substrings, anchored on the bytes all such substrings share.

    Part ``n`` contains the substrings that start ``n * strings`` to ``(n + 1) * strings - 1`` bytes before the suffix,
    so identical substrings always get the same part index and anchor.
    """
    lead, part = F.col("lead"), F.col("part")
    min_lead = lead - (F.length("text") - min_length)
    part_indices = F.sequence(
        F.floor(min_lead / strings).cast("int"), F.floor(lead / strings).cast("int")
    )
    first_lead = F.least(lead, (part + 1) * strings - 1)
    last_lead = F.greatest(min_lead, part * strings)
    shared_bytes = F.substring(
        "text", lead - part * strings + 1, min_length - strings + 1
    )
    return stretches.withColumn("part", F.explode(part_indices)).select(
        F.xxhash64(part, shared_bytes).alias("anchor"),
        *DOC_KEY_COLUMNS,
        (F.col("start") + lead - first_lead).alias("start"),
        first_lead.alias("lead"),
        F.substring(
            "text", lead - first_lead + 1, first_lead - last_lead + min_length
        ).alias("text"),
    )


def _find_duplicate_strings(strings: DataFrame) -> DataFrame:
    position = F.struct(*DOC_KEY_COLUMNS, "start")
    first_occurrences = strings.groupBy("anchor", "text").agg(
        F.min(position).alias("first")
    )
    duplicates = lookup_join(strings, first_occurrences, ["anchor", "text"]).where(
        position > F.col("first")
    )
    return duplicates.select(
        *DOC_KEY_COLUMNS, "start", F.length("text").alias("length")
    )


def _compare_contexts(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator:
    """Yield the spans of substrings that an earlier context in the shard contains at the same offset from its suffix.

    Two substrings are equal if they match both forward and backward from the suffix position. One sort per direction,
    plus the longest common prefix (LCP) of adjacent rows, is enough to test this for every offset.
    """
    contexts = pa.concat_batches(list(batches)).sort_by(
        [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
    )
    data, offsets = flat_bytes(contexts["text"])
    max_lead = min_length - SORT_PREFIX_BYTES
    leads = contexts["lead"].to_numpy()
    lengths = np.diff(offsets)
    aligned = align_contexts(data, offsets[:-1], lengths, leads, max_lead)
    forward = _SortedRows(aligned[:, max_lead:])
    backward = _SortedRows(aligned[:, max_lead::-1])

    is_duplicate = np.zeros((len(aligned), max_lead + 3), bool)
    min_leads = leads - (lengths - min_length)
    for lead in range(max_lead + 1):
        rows = np.flatnonzero((min_leads <= lead) & (lead <= leads))
        class_ids = forward.classes(rows, min_length - lead) * (
            len(aligned) + 1
        ) + backward.classes(rows, lead + 1)
        is_duplicate[rows, 1 + max_lead - lead] = pd.Index(class_ids).duplicated()

    rows, edges = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
    rows, run_starts, run_ends = rows[::2], edges[::2], edges[1::2]
    starts = contexts["start"].to_numpy()[rows] + leads[rows] - max_lead + run_starts
    yield *(
        contexts[name].take(rows) for name in DOC_KEY_COLUMNS
    ), starts, run_ends - run_starts - 1 + min_length


class _SortedRows:
    """Lexicographic ranks and longest common prefix (LCP) array for the rows of a byte matrix."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        rows = rows[order]
        mismatches = rows[1:] != rows[:-1]
        self._common = np.append(
            0,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]),
        )
        self._ranks = np.argsort(order)

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids for ``rows``; rows share an id if their first ``length`` bytes match."""
        return np.cumsum(self._common < length)[self._ranks[rows]]


def _remove_document_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    remove_udf = make_arrow_udf(documents.sparkSession, _remove_spans, _RESULT_SCHEMA)
    return join_document_results(documents, spans, remove_udf(text_bytes(), "spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    spans, list_offsets = flatten_lists(spans)
    starts, lengths = (field.to_numpy() for field in spans.flatten())
    kept_segments = [[text] for text in texts.to_pylist()]
    removed_spans = [[] for _ in kept_segments]
    removed_counts = np.zeros(len(kept_segments), np.int64)
    for row in np.flatnonzero(np.diff(list_offsets)):
        row_slice = slice(list_offsets[row], list_offsets[row + 1])
        span_starts, span_ends = merge_spans(
            starts[row_slice], starts[row_slice] + lengths[row_slice]
        )
        kept_segments[row] = split_around_spans(
            kept_segments[row][0], span_starts, span_ends
        )
        removed_spans[row], removed_counts[row] = (
            list(zip(span_starts.tolist(), span_ends.tolist(), strict=True)),
            (span_ends - span_starts).sum(),
        )
    kept_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in kept_segments
    ]
    return (
        removed_spans,
        removed_counts,
        [b"".join(segments) for segments in kept_segments],
        kept_texts,
    )
