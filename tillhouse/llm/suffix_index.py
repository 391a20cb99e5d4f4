"""Incremental index of sparse suffix arrays for finding candidate duplicates of long substrings.

A full suffix array would be several times larger than the text. This index samples about one suffix in 35: for each
substring of ``min_length`` bytes, the suffix whose first ``SORT_PREFIX_BYTES`` bytes have the smallest hash (the
minimizer). The minimizer depends only on the substring, so identical substrings select the same suffix and no
duplicate is missed. The overlapping substrings that select a suffix form its *context* (also called a stretch).

Suffixes are sorted by their first ``SORT_PREFIX_BYTES`` bytes, which are stored in each record. Suffixes with equal
prefixes (*ties*) are the candidate duplicates: ``suffix_dedup`` reads their contexts and compares them in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import binary_array, flat_bytes, merge_spans, run_starts
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    count_text_bytes,
)
from tillhouse.llm.hashing import BASE, sliding_uint64, mix64
from tillhouse.llm.occurrences import (
    ALONE,
    DOUBLE,
    FIRST,
    LATER,
    PAGE_SCHEMA,
    Occurrences,
    mark_duplicates,
    map_shards,
    serialize_pages,
    shard_count,
    build_skew_aware_pages,
)
from tillhouse.llm.runtime import (
    map_batches,
    ensure_deterministic_batches,
    working_tables,
    write_table,
)
from tillhouse.operators.frames import lookup_join, no_rows, union_all
from tillhouse.storage.folders import Folder, Journal, OwnedFolder

SORT_PREFIX_BYTES = 32

# Each level's table has one row per shard holding its suffix array, plus one row per tie found by its batches.
_TIE_COLUMNS = (
    f"batch int, anchor bigint, {DOC_KEY_SCHEMA}, start int, length int, lead int"
)
_LEVEL_COLUMNS = f"{PAGE_SCHEMA}, {_TIE_COLUMNS}"

_NEW_BATCH = -1
_KNOWN_REPEAT = -1
_STRING_BATCH_SIZE = 2**15
_SUFFIX_BATCH_SIZE = 2**17


def _compute_anchor_hashes(suffixes: np.ndarray) -> np.ndarray:
    """Hash the sort prefix of each suffix."""
    hashes = np.zeros(len(suffixes), np.uint64)
    for prefix_chunk in (
        np.ascontiguousarray(suffixes["head"])
        .view("<u8")
        .reshape(-1, SORT_PREFIX_BYTES // 8)
        .T
    ):
        hashes = mix64(hashes ^ prefix_chunk)
    return hashes


def _suffix_key(suffixes: np.ndarray) -> list[np.ndarray]:
    return [_compute_anchor_hashes(suffixes), suffixes["head"]]


# The context spans ``length`` bytes from ``start``; ``lead`` is the offset of the suffix within the context.
_SUFFIXES = Occurrences(
    [
        ("head", f"S{SORT_PREFIX_BYTES}"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("lead", "<i2"),
    ],
    _suffix_key,
)


class SuffixIndex:
    """Suffix index persisted in ``folder``. It can be reopened and extended, by one application at a time.

    Levels hold 1, 2, 4, ... batches, with at most one level of each size, as in a binary counter. The number of levels
    and the rewrites per suffix are therefore logarithmic in the batch count. Each level is hash-partitioned into
    shards, and the shard count doubles as the index grows. An interrupted ``add`` leaves the index unchanged.
    """

    def __init__(self, folder: Folder, min_length: int = 100):
        if not SORT_PREFIX_BYTES <= min_length < 2**15:
            raise ValueError(
                f"min_length must be at least {SORT_PREFIX_BYTES} and below {2**15}"
            )
        self.min_length = min_length
        self._folder = folder
        self._journal = Journal(folder / "journal")
        self._state = self._journal.state() or {
            "min_length": min_length,
            "text_bytes": 0,
            "levels": [],
        }
        self._made: dict[str, OwnedFolder] = {}
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"the index in {folder.path} is for strings of {self._state['min_length']} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level["batches"] for level in self._state["levels"]]

    def add(self, documents: DataFrame) -> int:
        """Index a batch of documents and return its batch number.

        Sorts the batch's suffixes, matches them against every level and merges levels of equal size.
        """
        levels = self._state["levels"]
        batch = sum(self.level_sizes)
        text_bytes = self._state["text_bytes"] + count_text_bytes(documents)
        shards = self._shards_for(text_bytes)
        merge_from, level_size = len(levels), 1
        while merge_from and levels[merge_from - 1]["batches"] == level_size:
            merge_from = merge_from - 1
            level_size = 2 * level_size

        folder = self._folder.new_child("level")
        sample = partial(_sample_suffixes, min_length=self.min_length, shards=shards)
        scan = partial(_scan_shard, batch=batch, merge_from=merge_from)
        with working_tables(folder.spark) as store:
            texts = ensure_deterministic_batches(select_keyed_texts(documents), store)
            pages = [
                map_batches(texts, sample, PAGE_SCHEMA).withColumn(
                    "level", F.lit(_NEW_BATCH)
                )
            ]
            pages += [
                self._arrays(level, shards).withColumn("level", F.lit(i))
                for i, level in enumerate(levels)
            ]
            rows = map_shards(union_all(pages), shards, scan, _LEVEL_COLUMNS)
            write_table(
                union_all([rows, *map(self._ties, levels[merge_from:])]), folder
            )

        self._made[folder.name] = folder
        level = {"name": folder.name, "batches": level_size, "shards": shards}
        self._journal.update(
            {
                **self._state,
                "text_bytes": text_bytes,
                "levels": [*levels[:merge_from], level],
            }
        )
        self._state = self._journal.state()
        for merged_level in levels[merge_from:]:
            if merged_level["name"] in self._made:
                self._made.pop(merged_level["name"]).remove()
        return batch

    def ties(self, since_batch: int = 0) -> DataFrame:
        """Return the contexts, from any batch, that may share a substring with batch ``since_batch`` or later.

        Contexts can share a substring only if they have the same ``anchor``. A null anchor marks a context already
        known to be an exact duplicate of an earlier one. A context may appear more than once.
        """
        empty_df = no_rows(self._folder.spark, StructType.fromDDL(_TIE_COLUMNS))
        ties = union_all([empty_df, *map(self._ties, self._state["levels"])])
        recent_ties = ties.filter(F.col("batch") >= since_batch)
        if since_batch:
            earlier_ties = ties.filter(F.col("batch") < since_batch)
            recent_ties = recent_ties.unionByName(
                lookup_join(
                    earlier_ties,
                    recent_ties.select("anchor").distinct(),
                    "anchor",
                    "inner",
                )
            )
        return recent_ties.drop("batch")

    def _shards_for(self, text_bytes: int) -> int:
        min_shards = shard_count(self._folder.spark, text_bytes)
        shards = (
            self._state["levels"][-1]["shards"] if self._state["levels"] else min_shards
        )
        while shards < min_shards:
            shards *= 2
        return shards

    def _table(self, level: dict) -> DataFrame:
        return self._folder.spark.read.schema(_LEVEL_COLUMNS).parquet(
            (self._folder / level["name"]).path
        )

    def _ties(self, level: dict) -> DataFrame:
        return self._table(level).filter("shard IS NULL").drop("shard", "page")

    def _arrays(self, level: dict, shards: int) -> DataFrame:
        suffix_arrays = (
            self._table(level).filter("shard IS NOT NULL").select("shard", "page")
        )
        if level["shards"] == shards:
            return suffix_arrays
        return map_batches(
            suffix_arrays, partial(_split_shards, shards=shards), PAGE_SCHEMA
        )


def align_contexts(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    leads: np.ndarray,
    max_lead: int,
) -> np.ndarray:
    """Return a matrix with one context per row, zero-padded so that every suffix starts at column ``max_lead``."""
    width = SORT_PREFIX_BYTES + 2 * max_lead
    rows = sliding_window_view(np.pad(data, (max_lead, width)), width)[starts + leads]
    columns = np.arange(width, dtype=np.int32)
    start_columns = (max_lead - leads).astype(np.int32)[:, None]
    rows *= (columns >= start_columns) & (
        columns < start_columns + lengths.astype(np.int32)[:, None]
    )
    return rows


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_length: int, shards: int
) -> Iterator:
    for texts in batches:
        data, offsets = flat_bytes(texts["text"])
        for positions, first_starts, last_starts in _find_minimizers(data, min_length):
            rows = np.searchsorted(offsets, positions, "right") - 1
            starts = np.maximum(first_starts, offsets[rows])
            ends = np.minimum(last_starts + min_length, offsets[rows + 1])
            has_min_length = ends - starts >= min_length
            positions = positions[has_min_length]
            rows = rows[has_min_length]
            starts = starts[has_min_length]
            ends = ends[has_min_length]
            prefixes = (
                sliding_window_view(data, SORT_PREFIX_BYTES)[positions]
                .view(f"S{SORT_PREFIX_BYTES}")
                .ravel()
            )
            suffixes = _SUFFIXES.records(
                texts,
                rows,
                head=prefixes,
                start=starts - offsets[rows],
                length=ends - starts,
                lead=positions - starts,
            )
            anchors = _compute_anchor_hashes(suffixes)
            mark_duplicates(suffixes, [anchors, prefixes])

            # Exact duplicate contexts don't need to be indexed, so emit only their spans.
            duplicate_indices = _find_duplicate_contexts(
                suffixes, anchors, data, starts, min_length - SORT_PREFIX_BYTES
            )
            suffixes["state"][duplicate_indices] = DOUBLE
            yield build_skew_aware_pages(suffixes, anchors % np.uint64(shards), shards)
            known_repeats = _build_known_repeat_records(
                texts,
                offsets,
                rows[duplicate_indices],
                starts[duplicate_indices],
                ends[duplicate_indices],
            )
            yield build_skew_aware_pages(
                known_repeats, np.zeros(len(known_repeats)), shards
            )


def _find_minimizers(
    data: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of minimizer positions, with the start offsets of the first and last substring selecting each."""
    num_substrings = len(data) - min_length + 1
    num_candidates = min_length - SORT_PREFIX_BYTES + 1
    packed_bytes = sliding_uint64(data)
    chunk_offsets = np.arange(_STRING_BATCH_SIZE + num_candidates, dtype=np.uint64)
    positions = [np.zeros(0, np.int32)]
    first_starts = [np.zeros(0, np.int32)]
    for chunk_start in range(0, num_substrings, _STRING_BATCH_SIZE):
        hashes = (
            packed_bytes[
                chunk_start : min(chunk_start + _STRING_BATCH_SIZE, num_substrings)
                + min_length
                - 8
            ]
            * BASE
        )
        hashes = hashes[:-8] * BASE + hashes[8:]
        hashes = (hashes[:-16] ^ hashes[:-16] >> np.uint64(29)) * BASE + hashes[16:]
        hashes = hashes & np.uint64(0xFFFFFFFF00000000) | chunk_offsets[: len(hashes)]
        window_size = 1
        while window_size < num_candidates:
            step = min(window_size, num_candidates - window_size)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size = window_size + step
        change_indices = np.flatnonzero(run_starts([hashes]))
        positions.append(hashes[change_indices].astype(np.int32) + chunk_start)
        first_starts.append(change_indices.astype(np.int32) + chunk_start)
    positions = np.concatenate(positions)
    first_starts = np.concatenate(first_starts)
    is_new = run_starts([positions])
    positions = positions[is_new]
    bounds = np.append(first_starts[is_new], num_substrings)
    for start in range(0, len(positions), _SUFFIX_BATCH_SIZE):
        chunk = slice(start, start + _SUFFIX_BATCH_SIZE)
        yield positions[chunk], bounds[:-1][chunk], bounds[1:][chunk] - 1


def _find_duplicate_contexts(
    suffixes: np.ndarray,
    anchors: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    max_lead: int,
) -> np.ndarray:
    """Return the indices of suffixes whose context is identical to an earlier one."""
    candidate_indices = np.flatnonzero(np.isin(suffixes["state"], (FIRST, LATER)))
    candidates = suffixes.take(candidate_indices)
    candidates["state"] = ALONE
    contexts = align_contexts(
        data,
        starts[candidate_indices],
        candidates["length"],
        candidates["lead"],
        max_lead,
    )
    mark_duplicates(
        candidates,
        [
            anchors[candidate_indices],
            candidates["lead"],
            candidates["length"],
            contexts.view(f"S{contexts.shape[1]}").ravel(),
        ],
    )
    return candidate_indices[candidates["state"] == LATER]


def _build_known_repeat_records(
    texts: pa.RecordBatch,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    # Add a one-byte gap after each text so that spans can't merge across documents.
    offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _SUFFIXES.records(
        texts,
        rows,
        start=starts - offsets[rows],
        length=ends - starts,
        lead=_KNOWN_REPEAT,
        state=LATER,
    )


def _split_shards(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator:
    """Repartition suffix arrays into ``shards`` shards.

    ``shards`` is a multiple of the old shard count, so each new shard is a subset of one old shard and stays sorted.
    """
    for batch in batches:
        suffixes = _SUFFIXES.read(batch["page"])
        yield serialize_pages(
            suffixes, _compute_anchor_hashes(suffixes) % np.uint64(shards)
        )


def _scan_shard(
    batches: Iterator[pa.RecordBatch], batch: int, merge_from: int
) -> Iterator:
    levels: dict[int, np.ndarray] = {}
    shard = []

    def iter_new_pages() -> Iterator[pa.Array]:
        for record_batch in batches:
            shard[:] = record_batch["shard"][:1].to_pylist()
            for row in record_batch.filter(
                pc.not_equal(record_batch["level"], _NEW_BATCH)
            ).to_pylist():
                levels[row["level"]] = np.frombuffer(row["page"], _SUFFIXES.dtype)
            yield record_batch["page"].filter(
                pc.equal(record_batch["level"], _NEW_BATCH)
            )

    for suffixes in _SUFFIXES.counted(iter_new_pages()):
        yield _build_tie_rows(suffixes.compress(suffixes["state"] != ALONE), batch)
    suffix_array = suffixes.take(np.argsort(suffixes["head"]))

    # A prefix that already exists in a level is emitted as a tie and not stored again, so levels never share a prefix.
    for level in levels.values():
        nearest = level.take(
            np.searchsorted(level["head"], suffix_array["head"]), mode="clip"
        )
        is_tied = nearest["head"] == suffix_array["head"]
        for side in (nearest, suffix_array):
            yield _build_tie_rows(
                side.compress(is_tied & (side["state"] == ALONE)), batch
            )
        suffix_array = suffix_array.compress(~is_tied)

    for level in (level for i, level in levels.items() if i >= merge_from):
        suffix_array = _merged(level, suffix_array)
    if len(suffix_array):
        yield shard, binary_array(suffix_array, np.array([0, len(suffix_array)])), *[
            pa.nulls(1)
        ] * len(_TIE_COLUMNS.split(","))


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    insertion_points = np.searchsorted(left["head"], right["head"])
    order = np.insert(
        np.arange(len(left)), insertion_points, np.arange(len(right)) + len(left)
    )
    return (
        np.concatenate([left.view(np.uint8), right.view(np.uint8)])
        .view(left.dtype)
        .take(order)
    )


def _build_tie_rows(suffixes: np.ndarray, batch: int) -> list:
    nulls = pa.nulls(len(suffixes))
    anchors = pa.array(
        _compute_anchor_hashes(suffixes).view(np.int64),
        mask=suffixes["lead"] == _KNOWN_REPEAT,
    )
    fields = [
        suffixes[name].copy() for name in (*DOC_KEY_COLUMNS, "start", "length", "lead")
    ]
    return [nulls, nulls, np.full(len(suffixes), batch), anchors, *fields]
