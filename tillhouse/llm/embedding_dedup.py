"""Semantic deduplication of embeddings using random-hyperplane LSH and exact cosine verification.

The hash tables store a 256-bit *sketch* of each vector (the signs of its first 256 projections), not the vector itself.
A vector is shuffled to a bucket only if another sketch there is within the Hamming distance threshold, and the two
sketches do not show a collision in an earlier table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted
from tillhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    flatten_lists,
    offsets_to_parent_indices,
    run_offsets,
)
from tillhouse.llm.links import find_local_component_roots, find_connected_components
from tillhouse.llm.runtime import (
    Store,
    map_batches,
    materialize_to_storage,
    working_tables,
)
from tillhouse.llm.tiles import group_by_cell, tile_skewed_blocks
from tillhouse.operators.frames import lookup_join, union_all

_RESULT_COLUMNS = ("n_links", "component_id", "kept")
_MIN_HASH_BITS = 8
_RANDOM_COLLISIONS_PER_BUCKET = 64
_SKETCH_BITS = 256
# Fraction of the false-negative budget allocated to the sketch filter. The hash tables get the rest.
_SKETCH_SHARE = 0.01


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``tables`` hash tables of ``bits`` random hyperplanes each.

    A pair passes the sketch filter if the Hamming distance between its sketches is at most ``max_distance``.
    """

    tables: int
    bits: int
    max_distance: int
    seed: int

    @classmethod
    def for_recall(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> HyperplaneLSH:
        """Choose parameters that keep buckets small and find a pair at ``min_cosine`` with probability ``recall``."""
        bits = max(
            _MIN_HASH_BITS, (num_vectors // _RANDOM_COLLISIONS_PER_BUCKET).bit_length()
        )
        flip_prob = math.acos(min_cosine) / math.pi
        miss_rate = 1 - recall
        tables = math.ceil(
            math.log(miss_rate * (1 - _SKETCH_SHARE))
            / math.log1p(-((1 - flip_prob) ** bits))
        )
        matching_bits_pmf = (
            math.comb(_SKETCH_BITS, k)
            * (1 - flip_prob) ** k
            * flip_prob ** (_SKETCH_BITS - k)
            for k in range(_SKETCH_BITS)
        )
        min_matching_bits = sum(
            tail_prob <= miss_rate * _SKETCH_SHARE
            for tail_prob in accumulate(matching_bits_pmf)
        )
        return cls(tables, bits, _SKETCH_BITS - min_matching_bits, seed)

    def buckets(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket of each row of ``vectors`` in each of ``tables``."""
        normals = _generate_normals(self, vectors.shape[1])[
            tables.start * self.bits : tables.stop * self.bits
        ]
        return (vectors @ normals.T > 0).reshape(
            len(vectors), len(tables), self.bits
        ) @ (1 << np.arange(self.bits))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sketch of each row of ``vectors``, packed into 64-bit words."""
        return _pack_bits(
            vectors @ _generate_normals(self, vectors.shape[1])[:_SKETCH_BITS].T > 0
        )

    def new_and_near(self, sketch_xor: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within ``max_distance`` whose sketches show no collision before ``table``."""
        pairs = np.flatnonzero(
            np.bitwise_count(sketch_xor).sum(axis=1) <= self.max_distance
        )
        for earlier_table, mask in enumerate(
            _table_masks(self.bits)[: table[pairs].max(initial=0)]
        ):
            pairs = pairs[
                (table[pairs] <= earlier_table) | (sketch_xor[pairs] & mask).any(axis=1)
            ]
        return pairs


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    tile_size: int = 128,
    tables_per_pass: int = 4,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    A pair at the threshold is found with probability ``recall`` regardless of input size, and more similar pairs with
    higher probability. Similarity is computed in double precision, and no pair below the threshold is linked. Adds
    ``n_links`` (the number of other rows linked to the row), ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether that id is the row's own).

    A row is never linked if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row with a null id is
    never kept, and ``component_id`` is null only if every id in the component is null. Existing columns with the same
    names as the result columns are replaced. Empty input returns an empty result.

    Identical vectors are hashed once, and links are counted locally instead of being materialized. ``tile_size`` limits
    the work per task, and ``tables_per_pass`` limits the hash tables on disk at once. Neither affects recall.
    """
    if not 0 < min_cosine < 1 or not 0 < recall < 1:
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    input_columns = [
        name for name in embeddings.columns if name.lower() not in _RESULT_COLUMNS
    ]
    rows = embeddings.select(
        F.struct(*map(quoted, input_columns)).alias("row"), _point_key().alias("point")
    )
    with working_tables(embeddings.sparkSession) as store:
        grouped = rows.filter("point IS NOT NULL").groupBy(
            "point", "row.label", "row.embedding"
        )
        points = grouped.agg(
            F.count("*").alias("copies"),
            F.min(F.col("row.vec_id").cast("bigint")).alias("least_id"),
        )
        points = store(points.withColumn("member", F.monotonically_increasing_id()))
        max_label_count = (
            points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        planes = HyperplaneLSH.for_recall(max_label_count, min_cosine, recall, seed)
        tables = range(planes.tables)
        passes = [
            tables[start : start + tables_per_pass]
            for start in tables[::tables_per_pass]
        ]
        edges = union_all(
            store(_find_edges(points, planes, chunk, min_cosine, tile_size, store))
            for chunk in passes
        )
        summary = materialize_to_storage(_summarize_components(points, edges, store))

    component_id = F.coalesce("component_id", F.col("row.vec_id").cast("bigint"))
    return lookup_join(rows, summary, "point").select(
        *(F.col("row")[name].alias(name) for name in input_columns),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("row.vec_id"), F.lit(False)).alias("kept"),
    )


def _point_key() -> Column:
    """Return a hash of the label and embedding, or null for a row that cannot be linked."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    can_link = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hashes = [
        F.xxhash64(F.lit(salt), "label", "embedding") for salt in ("first", "second")
    ]
    return F.when(can_link, F.array(*hashes))


def _find_edges(
    points: DataFrame,
    planes: HyperplaneLSH,
    tables: range,
    min_cosine: float,
    tile_size: int,
    store: Store,
) -> DataFrame:
    """Return, per cell, each newly linked ``member``, its link count (``rows``) and its local root (``reached``)."""
    members = lookup_join(
        store(_find_candidates(points, planes, tables, tile_size, store)),
        points,
        "member",
        "inner",
    )
    cell = F.struct(
        "bucket", "label", F.size("embedding").alias("length"), "low", "high"
    ).alias("cell")
    members = members.select(cell, "member", "copies", "embedding", "table", "tile")
    verify = partial(_verify_candidates, planes=planes, min_cosine=min_cosine)
    return map_batches(
        group_by_cell(members), verify, "member bigint, rows bigint, reached bigint"
    )


def _find_candidates(
    points: DataFrame,
    planes: HyperplaneLSH,
    tables: range,
    tile_size: int,
    store: Store,
) -> DataFrame:
    """Return each ``member`` with the cells (``bucket``, tiles ``low`` and ``high``) where its sketch has a match."""
    points = points.select(
        "member", "embedding", F.xxhash64("label", F.size("embedding")).alias("space")
    )
    schema = "member bigint, sketch binary, table int, bucket bigint"
    hashed = map_batches(
        points, partial(_hash_vectors, planes=planes, tables=tables), schema
    )
    members = tile_skewed_blocks(
        hashed.withColumn("block", F.col("bucket")), tile_size, store
    )
    schema = "member bigint, table int, bucket bigint, tile int, low int, high int"
    return map_batches(
        group_by_cell(members),
        partial(_filter_by_sketch_distance, planes=planes),
        schema,
    )


def _summarize_components(
    points: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    roots = find_connected_components(
        edges.select("member", "reached")
    ).withColumnRenamed("node", "member")
    link_counts = edges.groupBy("member").agg(F.sum("rows").alias("rows"))
    points = points.join(link_counts, "member", "left").join(roots, "member", "left")
    points = points.selectExpr(
        "point",
        "least_id",
        "coalesce(root, member) AS root",
        "copies - 1 + coalesce(rows, 0) AS n_links",
    )
    points = store(points.filter("n_links > 0"))
    components = points.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return lookup_join(points, components, "root").select(
        "point", "n_links", "component_id"
    )


@lru_cache(maxsize=4)
def _generate_normals(planes: HyperplaneLSH, length: int) -> np.ndarray:
    num_planes = max(planes.tables * planes.bits, _SKETCH_BITS)
    return np.random.default_rng([planes.seed, length]).standard_normal(
        (num_planes, length)
    )


@lru_cache(maxsize=4)
def _table_masks(bits: int) -> np.ndarray:
    """Return a bitmask for each hash table whose bits are fully contained in the sketch."""
    return _pack_bits(
        np.arange(_SKETCH_BITS) // bits == np.arange(_SKETCH_BITS // bits)[:, None]
    )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return equal-length vectors as L2-normalized matrix rows, rescaling first to avoid overflow when squaring."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], planes: HyperplaneLSH, tables: range
) -> Iterator:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            points = batch.filter(lengths == length)
            vectors = _normalize_vectors(points["embedding"])
            space = points["space"].to_numpy()
            packed = planes.sketches(vectors)
            sketches = binary_array(
                packed.ravel(), np.arange(len(points) + 1) * packed.shape[1]
            )
            for table, bucket in zip(
                tables, planes.buckets(vectors, tables).T, strict=True
            ):
                yield points["member"], sketches, np.full(len(points), table), space ^ (
                    table << planes.bits | bucket
                )


def _filter_by_sketch_distance(
    batches: Iterator[pa.RecordBatch], planes: HyperplaneLSH
) -> Iterator:
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        member, table, bucket, tile = (
            members.field(name).to_numpy()
            for name in ("member", "table", "bucket", "tile")
        )
        sketches = (
            flat_bytes(members.field("sketch"))[0]
            .view(np.uint64)
            .reshape(len(member), -1)
        )
        cell = offsets_to_parent_indices(offsets)
        side = np.where(
            batch["one_tile"].to_numpy(zero_copy_only=False)[cell], member, tile
        )
        has_match, indices, ends = (
            np.zeros(len(member), bool),
            np.arange(len(member)),
            offsets[1:][cell],
        )
        # Vectorized across cells: compare each member with the one `step` positions later in the same cell.
        for step in range(1, np.diff(offsets).max()):
            indices = indices[indices + step < ends[indices]]
            eligible = indices[side[indices] != side[indices + step]]
            sketch_xor = sketches.take(eligible, axis=0) ^ sketches.take(
                eligible + step, axis=0
            )
            matched = eligible[planes.new_and_near(sketch_xor, table[eligible])]
            has_match[matched] = has_match[matched + step] = True
        low, high = (
            ufunc.reduceat(tile, offsets[:-1])[cell]
            for ufunc in (np.minimum, np.maximum)
        )
        yield [column[has_match] for column in (member, table, bucket, tile, low, high)]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], planes: HyperplaneLSH, min_cosine: float
) -> Iterator:
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        lengths = members.field("embedding").value_lengths().to_numpy()[offsets[:-1]]
        for start, end in pairwise(run_offsets([lengths])):
            yield _verify_cells(batch[start:end], planes, min_cosine)


def _verify_cells(
    cells: pa.RecordBatch, planes: HyperplaneLSH, min_cosine: float
) -> tuple:
    members, offsets = flatten_lists(cells["members"])
    members = members.take(
        np.lexsort(
            [members.field("member").to_numpy(), offsets_to_parent_indices(offsets)]
        )
    )
    member, copies, table, tile = (
        members.field(name).to_numpy() for name in ("member", "copies", "table", "tile")
    )
    vectors = _normalize_vectors(members.field("embedding"))
    link_counts = np.zeros(len(member), np.int64)
    roots = member.copy()
    for (start, end), is_single_tile in zip(
        pairwise(offsets.tolist()), cells["one_tile"].to_pylist(), strict=True
    ):
        span = slice(start, end)
        side = member[span] if is_single_tile else tile[span]
        adjacency = (vectors[span] @ vectors[span].T >= min_cosine) & (
            side[:, None] < side
        )
        if adjacency.any():
            # Count each pair only in the first table where it collides.
            for bucket in planes.buckets(vectors[span], range(table[start])).T:
                adjacency &= bucket[:, None] != bucket
            link_counts[span] = (adjacency | adjacency.T) @ copies[span]
            roots[span] = member[span][
                find_local_component_roots(end - start, *np.nonzero(adjacency))
            ]
    return member[link_counts > 0], link_counts[link_counts > 0], roots[link_counts > 0]
