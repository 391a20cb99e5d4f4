"""Count key occurrences in a corpus that has roughly one key per word.

One Spark row per occurrence would dominate the cost of the job. Occurrences are instead numpy records, shuffled as
pages: one binary value per text batch and key shard. Each batch detects its own duplicates map-side and sends only
the first occurrence of each key to that key's shard. The known duplicates are spread across all shards, so hot keys
do not cause skew. Input texts must go through ``runtime.ensure_deterministic_batches``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    run_offsets,
    run_starts,
)
from tillhouse.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA
from tillhouse.llm.hashing import mix64
from tillhouse.llm.runtime import Task, map_batches

PAGE_SCHEMA = "shard int, page binary"

# Record states: only occurrence of its key so far; first of several; subsequent occurrence; same occurrence read twice.
ALONE, FIRST, LATER, DOUBLE = range(4)

TEXT_BYTES_PER_SHARD = 8 * 2**20
# A shuffle creates one block per (map task, reduce task) pair, so beyond this limit shards share tasks.
_MAX_TASKS = 2**16
_PORTION_BYTES = 48 * 2**20
_MESSAGE_DTYPE = np.dtype(
    [*((name, "<i8") for name in DOC_KEY_COLUMNS), ("value", "<i4")]
)


def shard_count(spark: SparkSession, text_bytes: int) -> int:
    """Return the number of shards needed for each to fit in memory, and at least the shuffle partition count."""
    return max(
        math.ceil(text_bytes / TEXT_BYTES_PER_SHARD),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def map_shards(rows: DataFrame, shards: int, task: Task, schema_ddl: str) -> DataFrame:
    """Like ``map_batches``, but call ``task`` once per non-empty ``shard`` with exactly that shard's rows."""
    num_partitions = min(shards, _MAX_TASKS)
    partitioned_df = rows.repartitionById(
        num_partitions, F.col("shard") % num_partitions
    )
    # Single-shard partitions are already sorted, and sorting would make Spark buffer them needlessly.
    if num_partitions < shards:
        partitioned_df = partitioned_df.sortWithinPartitions("shard")
    return map_batches(partitioned_df, partial(_apply_per_shard, task=task), schema_ddl)


def serialize_pages(
    records: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Serialize records into ``PAGE_SCHEMA`` columns, one page per shard, preserving record order within a page."""
    sort_keys = np.sort(shard_ids.astype(np.int64) << 32 | np.arange(len(records)))
    shard_ids = sort_keys >> 32
    offsets = run_offsets([shard_ids])
    return shard_ids[offsets[:-1]], binary_array(
        records.take(sort_keys & 0xFFFFFFFF), offsets
    )


def route_messages_to_documents(
    records: np.ndarray, values: np.ndarray, shards: int
) -> tuple[np.ndarray, pa.Array]:
    """Build pages that route each of ``values`` to the corresponding record's document."""
    messages = np.zeros(len(records), _MESSAGE_DTYPE)
    messages[DOC_KEY_COLUMNS], messages["value"] = records[DOC_KEY_COLUMNS], values
    return serialize_pages(messages, _document_shards(messages, shards))


def aggregate_messages_by_document(pages: DataFrame, shards: int) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and all ``values`` for each document addressed by ``route_messages_to_documents``."""
    return map_shards(
        pages, shards, _aggregate_messages, f"{DOC_KEY_SCHEMA}, values array<int>"
    )


def group_by_document(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by document key, and the offsets of each document's group."""
    records = records.take(np.lexsort([records[name] for name in DOC_KEY_COLUMNS]))
    return records, run_offsets([records[name] for name in DOC_KEY_COLUMNS])


@dataclass(frozen=True)
class Occurrences:
    """A record type, defined by its ``fields`` and a ``key`` function. The first key array must be a hash.

    Records with a ``start`` field are ordered by document and start, and deduplicated by that position.
    Without that field, which occurrence counts as first is unspecified.
    """

    fields: Sequence[tuple[str, str]]
    key: Callable[[np.ndarray], list[np.ndarray]]

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(
            [
                *self.fields,
                ("state", "u1"),
                *((name, "<i8") for name in DOC_KEY_COLUMNS),
            ]
        )

    def records(
        self, batch: pa.RecordBatch, rows: np.ndarray, **fields: np.ndarray
    ) -> np.ndarray:
        """Create one record per index in ``rows``, copying the document key from that row of ``batch``."""
        records = np.zeros(len(rows), self.dtype)
        for name, values in {
            **fields,
            **{name: batch[name].to_numpy()[rows] for name in DOC_KEY_COLUMNS},
        }.items():
            records[name] = values
        return records

    def read(self, pages: pa.Array) -> np.ndarray:
        return flat_bytes(pages)[0].view(self.dtype)

    def dealt(
        self, records: np.ndarray, key_shards: np.ndarray, shards: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Mark a batch's duplicates and partition it into pages. Each record's key shard counts as part of its key."""
        mark_duplicates(records, [*self.key(records), key_shards])
        return build_skew_aware_pages(records, key_shards, shards)

    def counted(self, pages: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield a shard's records with their final states: ``LATER`` records in chunks, then one record per key."""
        first_records = np.zeros(0, self.dtype)
        for chunk in _chunk_pages(pages):
            records = np.concatenate([first_records.view(np.uint8), *chunk]).view(
                self.dtype
            )
            chunk.clear()
            is_unresolved = records["state"] != LATER
            mark_duplicates(
                records, self.key(records), among=np.flatnonzero(is_unresolved)
            )
            first_records = records.compress(records["state"] <= FIRST)
            yield records.compress(records["state"] == LATER)
        yield first_records


def mark_duplicates(
    records: np.ndarray, key: list[np.ndarray], among: np.ndarray | None = None
) -> None:
    """Set the state of records with duplicate keys in place, considering only the indices in ``among`` if given."""
    rows = np.argsort(key[0]) if among is None else among[np.argsort(key[0][among])]
    is_run_start = run_starts([key[0][rows]])
    rows = rows[~(is_run_start & np.roll(is_run_start, -1))]

    key = [part[rows] for part in key]
    position = (
        [records[name][rows] for name in (*DOC_KEY_COLUMNS, "start")]
        if "start" in records.dtype.names
        else [rows]
    )
    order = np.lexsort([*key, *position, records["state"][rows] == ALONE][::-1])
    rows, is_run_start = rows[order], run_starts([part[order] for part in key])
    is_distinct = is_run_start | run_starts([part[order] for part in position])
    records["state"][rows[~is_distinct]] = DOUBLE

    rows, is_run_start = rows[is_distinct], is_run_start[is_distinct]
    records["state"][rows[is_run_start & ~np.roll(is_run_start, -1)]] = FIRST
    records["state"][rows[~is_run_start]] = LATER


def build_skew_aware_pages(
    records: np.ndarray, key_shards: np.ndarray, shards: int
) -> tuple[np.ndarray, pa.Array]:
    """Serialize marked records into pages, sharding first occurrences by key and subsequent ones by document."""
    shard_ids = key_shards.astype(np.int64)
    duplicate_idx = np.flatnonzero(records["state"] == LATER)
    shard_ids[duplicate_idx] = _document_shards(records.take(duplicate_idx), shards)
    is_distinct = records["state"] != DOUBLE
    return (
        serialize_pages(records, shard_ids)
        if is_distinct.all()
        else serialize_pages(records.compress(is_distinct), shard_ids[is_distinct])
    )


def _apply_per_shard(batches: Iterator[pa.RecordBatch], task: Task) -> Iterator:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets([batch["shard"].to_numpy()]))
    )
    for _, shard_batches in groupby(runs, lambda rows: rows["shard"][0].as_py()):
        yield from task(shard_batches)


def _document_shards(records: np.ndarray, shards: int) -> np.ndarray:
    return (
        mix64((records["doc_no"] + records["text_hash"]).view(np.uint64))
        % np.uint64(shards)
    ).astype(np.int64)


def _aggregate_messages(batches: Iterator[pa.RecordBatch]) -> Iterator:
    messages, offsets = group_by_document(
        np.concatenate([flat_bytes(batch["page"])[0] for batch in batches]).view(
            _MESSAGE_DTYPE
        )
    )
    yield *(messages[name][offsets[:-1]] for name in DOC_KEY_COLUMNS), list_array(
        messages["value"].copy(), offsets
    )


def _chunk_pages(pages: Iterable[pa.Array]) -> Iterator[list[np.ndarray]]:
    chunk, chunk_bytes = [], 0
    for data, _ in map(flat_bytes, pages):
        chunk.append(data)
        chunk_bytes += len(data)
        if chunk_bytes >= _PORTION_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk_bytes:
        yield chunk
