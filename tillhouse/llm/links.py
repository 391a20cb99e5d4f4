"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.runtime import map_batches
from tillhouse.operators.components import find_component_roots

_BATCHES_PER_CHUNK = 64


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Run ``find_component_roots`` after contracting each partition's edges to stars, which saves most iterations."""
    src, dst = edges.columns
    # Sort so that a retried task produces the same stars.
    sorted_edges = edges.hint("rebalance", dst).sortWithinPartitions(dst, src)
    return find_component_roots(
        map_batches(sorted_edges, _contract_to_stars, "node bigint, root bigint")
    )


def find_local_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given undirected edges between ``src`` and ``dst``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        yield nodes, nodes[
            find_local_component_roots(
                len(nodes), *node_indices.reshape(endpoints.shape)
            )
        ]
