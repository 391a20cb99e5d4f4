"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Spark groups potentially similar sets into cells, a ``SignatureTree`` over the cells generates candidate pairs, and
each candidate is verified by its intersection size. Sets that are already connected are never compared, so a group of
a million near duplicates needs only a few comparisons per document. To achieve this, the search runs in two passes:

1. An approximate pass blocks sets by their minimum hashes and verifies each set's best candidate. This connects most
   groups.
2. An exact pass uses prefix filtering. With shingles ordered by ascending frequency, two similar sets must share a
   shingle in their prefixes. Each prefix shingle is a blocking key, and pairs already in the same group are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    flatten_lists,
    offsets_to_parent_indices,
    run_offsets,
)
from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    filter_by_document_keys,
    join_document_results,
)
from tillhouse.llm.links import find_connected_components
from tillhouse.llm.runtime import (
    Store,
    map_batches,
    materialize_to_storage,
    working_tables,
)
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.llm.signature_tree import Leaves, SignatureTree, compute_signatures
from tillhouse.llm.tiles import group_by_cell, assign_tiles
from tillhouse.operators.frames import lookup_join

_LEAST_HASHES = 3
_QUICK_TILE_SIZE = 48
_FIRST_TRIES = 32
_LEAVES_PER_TREE = 1024

# Bit flags for a block member: it is outside the block's largest group; it can be the smaller set of a similar pair.
# A pair needs to be compared only if each flag is set on at least one of its members.
_OUTSIDER, _MAY_BE_SMALLER = 1, 2
_COMPATIBLE_KINDS = [
    [other for other in range(4) if kind | other == _OUTSIDER | _MAY_BE_SMALLER]
    for kind in range(4)
]


def find_near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 75, tile_size: int = 256
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``words`` consecutive words, with A-Z lowercased. A shorter text forms a single shingle. Adds
    ``n_shingles`` and ``component_id``, the minimum id in the component (null only if all its ids are null).
    Null or empty texts have no shingles and never match. Texts are never truncated. See ``llm.documents`` for the
    handling of duplicate rows, duplicate or null ids and column name conflicts. Empty input returns an empty result.

    There are no false negatives. Shingles are compared by 64-bit hash. ``tile_size`` limits the work per task and does
    not affect the result.
    """
    groups = _compute_groups(documents, words, percent, tile_size)
    return join_document_results(
        documents, groups, F.struct("n_shingles", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 75, tile_size: int = 256
) -> DataFrame:
    """Keep one unchanged row for the first document in each group from ``find_near_duplicate_groups``."""
    return filter_by_document_keys(
        documents,
        _compute_groups(documents, words, percent, tile_size)
        .filter("is_first")
        .select(DOC_KEY_COLUMNS),
        once=True,
    )


def _compute_groups(
    documents: DataFrame, words: int, percent: int, tile_size: int
) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    with working_tables(documents.sparkSession) as store:
        rows = store(build_shingle_sets(documents, words, percent, store))
        unique_sets = (
            rows.filter("digest IS NOT NULL")
            .select("digest", "size", "shingles")
            .dropDuplicates(["digest"])
        )
        sets = store(unique_sets.withColumn("member", F.monotonically_increasing_id()))
        groups = _SimilaritySearch(
            store(_profiles(sets, percent)), percent, tile_size, store
        ).groups()

        digest_groups = _remap_groups(
            sets.selectExpr("digest", "member AS group"), groups.toDF("node", "root")
        )
        rows = rows.select(
            F.struct(*DOC_KEY_COLUMNS, "doc_id").alias("document"), "size", "digest"
        ).distinct()
        grouped = lookup_join(rows, digest_groups, "digest", "inner")
        with_first_doc = lookup_join(
            grouped,
            grouped.groupBy("group").agg(F.min("document").alias("first")),
            "group",
        )
        empty_docs = rows.filter("digest IS NULL").withColumn(
            "first", F.col("document")
        )
        columns = [
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "first = document AS is_first",
        ]
        all_docs = with_first_doc.drop("group").unionByName(empty_docs)
        return materialize_to_storage(
            all_docs.selectExpr(
                *(f"document.{name}" for name in DOC_KEY_COLUMNS), *columns
            )
        )


def _profiles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that could match, with their ``shared`` shingles (rarest first) and a ``signature`` of those."""
    postings = sets.select("member", "size", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    shared_postings = lookup_join(
        postings, frequencies, "shingle", "inner"
    ).repartition("member")
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    profiles = shared_postings.groupBy("member", "size").agg(
        sorted_shingles.alias("shared")
    )
    schema = "member bigint, size bigint, shared array<bigint>, marked bigint, signature binary"
    return map_batches(profiles, partial(_compute_signatures, percent=percent), schema)


def _compute_signatures(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator:
    for batch in batches:
        shared_counts = np.diff(flatten_lists(batch["shared"])[1])
        batch = batch.filter(100 * shared_counts >= percent * batch["size"].to_numpy())
        shingles, offsets = flatten_lists(batch["shared"])
        packed = compute_signatures(shingles.to_numpy(), offsets)
        yield *batch.columns, np.diff(offsets), binary_array(
            packed.ravel(), np.arange(len(offsets)) * packed.shape[1]
        )


def _remap_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``group`` in ``rows`` with its root, leaving groups that are not in ``roots`` unchanged."""
    joined = lookup_join(rows, roots.withColumnRenamed("node", "group"), "group")
    return joined.withColumn("group", F.coalesce("root", "group")).select(rows.columns)


class _SimilaritySearch:
    """Multi-pass similarity search over ``profiles``. Each pass updates the ``group`` of every ``member``."""

    def __init__(self, profiles: DataFrame, percent: int, tile_size: int, store: Store):
        self._profiles = profiles
        self._percent = percent
        self._tile_size = tile_size
        self._store = store

    def groups(self) -> DataFrame:
        groups = self._profiles.selectExpr("member", "member AS group")
        groups = self._linked(
            groups, self._proposals(self._least_hash_cells(), _key_by_later_set, 1)
        )
        # One edge is enough to merge two large groups. Verify the top candidates first, and the rest only if none match.
        candidates = self._proposals(
            self._prefix_cells(groups), _key_by_group_pair, _FIRST_TRIES
        )
        groups = self._linked(groups, candidates)
        truncated = _join_pair_sets(candidates.filter("has_more"), groups)
        if not truncated.filter("one_set.group != other_set.group").isEmpty():
            groups = self._linked(
                groups,
                self._proposals(
                    self._prefix_cells(groups), _key_by_group_pair, math.inf
                ),
            )
        return groups

    def _least_hash_cells(self) -> DataFrame:
        members = self._profiles.selectExpr(
            f"explode(slice(sort_array(shared), 1, {_LEAST_HASHES})) AS block",
            "member",
            "0 AS kind",
            "member AS group",
            "marked AS reach",
        )
        return assign_tiles(members, _QUICK_TILE_SIZE, complete=False)

    def _prefix_cells(self, groups: DataFrame) -> DataFrame:
        """Assign sets to cells using prefix filtering.

        A pair is searched for in the block of its rarest common shingle, so its overlap is bounded by the number of
        shingles from that position onward (``reach``).
        """
        prefix = f"slice(shared, 1, CAST(marked - (size * {self._percent} + 99) DIV 100 + 1 AS INT))"
        prefixes = self._profiles.selectExpr(
            "member", "size", "marked", f"{prefix} AS prefix"
        ).join(groups, "member")
        postings = prefixes.selectExpr(
            "member", "group", "size", "marked", "posexplode(prefix) AS (rarer, block)"
        )
        largest = F.max(F.struct("count", "group"))["group"].alias("largest")
        blocks = (
            postings.groupBy("block", "group")
            .count()
            .groupBy("block")
            .agg(largest, F.count("*").alias("groups"))
        )
        members = lookup_join(postings, blocks.filter("groups > 1"), "block", "inner")

        max_overlap = F.col("marked") - F.col("rarer")
        is_outside_largest = F.col("group") != F.col("largest")
        may_be_smaller = (
            100 + self._percent
        ) * max_overlap >= 2 * self._percent * F.col("size")
        kind = (
            is_outside_largest.cast("int") * _OUTSIDER
            + may_be_smaller.cast("int") * _MAY_BE_SMALLER
        )
        members = members.select(
            "block", "member", kind.alias("kind"), "group", max_overlap.alias("reach")
        )
        return assign_tiles(self._store(members), self._tile_size, _COMPATIBLE_KINDS)

    def _proposals(
        self, members: DataFrame, rivals: Callable, limit: float
    ) -> DataFrame:
        """Return the candidate pairs that survive pruning, keeping each tree's top ``limit`` per ``rivals`` key."""
        with_signatures = lookup_join(
            members, self._profiles.drop("shared"), "member", "inner"
        )
        generate = partial(
            _generate_candidate_pairs, percent=self._percent, rivals=rivals, limit=limit
        )
        pairs = map_batches(
            group_by_cell(with_signatures),
            generate,
            "one bigint, other bigint, has_more boolean",
        )
        return self._store(
            pairs.groupBy("one", "other").agg(F.max("has_more").alias("has_more"))
        )

    def _linked(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        sets = self._profiles.select("member", "size", "shared").join(groups, "member")
        overlap = F.size(F.array_intersect("one_set.shared", "other_set.shared")).cast(
            "bigint"
        )
        is_match = (100 + self._percent) * overlap >= self._percent * (
            F.col("one_set.size") + F.col("other_set.size")
        )
        edges = _join_pair_sets(pairs, sets).filter(is_match)
        edges = edges.selectExpr("one_set.group AS one", "other_set.group AS other")
        return self._store(_remap_groups(groups, find_connected_components(edges)))


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join ``sets`` to ``pairs`` on ``one`` and ``other``, adding the structs ``one_set`` and ``other_set``."""
    for key in ("one", "other"):
        pairs = lookup_join(
            pairs,
            sets.select(F.col("member").alias(key), F.struct("*").alias(f"{key}_set")),
            key,
            "inner",
        )
    return pairs


def _key_by_later_set(
    leaves: Leaves, earlier: np.ndarray, later: np.ndarray
) -> list[np.ndarray]:
    return [later]


def _key_by_group_pair(
    leaves: Leaves, earlier: np.ndarray, later: np.ndarray
) -> list[np.ndarray]:
    return [leaves.group[earlier], leaves.group[later]]


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], percent: int, rivals: Callable, limit: float
) -> Iterator:
    for batch in batches:
        # Most cells are tiny, so batch several into each tree.
        cell_starts = flatten_lists(batch["members"])[1][:-1]
        for start, end in pairwise(run_offsets([cell_starts // _LEAVES_PER_TREE])):
            members, leaves = _build_leaves(batch[start:end])
            earlier, later, similarity = SignatureTree(leaves).candidates(percent)
            grouping_keys = rivals(leaves, earlier, later)
            order = np.lexsort([-similarity, *grouping_keys])
            offsets = run_offsets([key[order] for key in grouping_keys])
            key_ids = offsets_to_parent_indices(offsets)
            within_limit = np.arange(len(key_ids)) - offsets[key_ids] < limit
            left = members[earlier[order[within_limit]]]
            right = members[later[order[within_limit]]]
            yield np.minimum(left, right), np.maximum(left, right), np.diff(offsets)[
                key_ids[within_limit]
            ] > limit


def _build_leaves(cells: pa.RecordBatch) -> tuple[np.ndarray, Leaves]:
    members, offsets = flatten_lists(cells["members"])
    cell = offsets_to_parent_indices(offsets)
    sort_keys = (members.field(name).to_numpy() for name in ("member", "size", "tile"))
    members = members.take(np.lexsort([*sort_keys, cell]))
    member, tile, group, shared_counts, size, max_overlap = (
        members.field(name).to_numpy()
        for name in ("member", "tile", "group", "marked", "size", "reach")
    )
    side = np.where(
        cells["one_tile"].to_numpy(zero_copy_only=False)[cell], member, tile
    )
    signature = (
        flat_bytes(members.field("signature"))[0]
        .view(np.uint64)
        .reshape(len(members), -1)
    )
    return member, Leaves(
        signature, shared_counts, size, max_overlap, cell, side, group
    )
