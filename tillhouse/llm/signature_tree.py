"""Bitmap signature trees for bulk pruning of candidate pairs in a set similarity join.

A set's signature is a bitmap in which each element is hashed to one bit. Each node stores the OR of its descendants'
signatures and the range of their set sizes. The overlap of two sets under two nodes is at most the number of bits the
nodes share, plus the number of elements lost to bit collisions. The tree is traversed as a self-join, and a node pair
is pruned with all its descendants as soon as that upper bound is too low for their set sizes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import offsets_to_parent_indices

SIGNATURE_BITS = 4096

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 2**10


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitmap signature of each set of hashes as a row of 64-bit words."""
    words = np.zeros((len(offsets) - 1, SIGNATURE_BITS // 64), np.uint64)
    word_idx, bit_idx = np.divmod(
        elements.view(np.uint64) % np.uint64(SIGNATURE_BITS), np.uint64(64)
    )
    np.bitwise_or.at(
        words.ravel(),
        offsets_to_parent_indices(offsets) * words.shape[1] + word_idx.astype(np.int64),
        np.uint64(1) << bit_idx,
    )
    return words


class Leaves(NamedTuple):
    """The input sets, ordered so that sets with the same cell and side are contiguous and similar sizes are close.

    ``marked`` is the number of elements hashed into a set's signature; only those can be shared. A pair is a candidate
    only if its overlap exceeds neither set's ``reach``, and the sets match on ``cell`` but differ in ``side`` and
    ``group``.
    """

    signature: np.ndarray
    marked: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    cell: np.ndarray
    side: np.ndarray
    group: np.ndarray


class _Range(NamedTuple):
    low: np.ndarray
    high: np.ndarray

    def joined(self, starts: np.ndarray) -> _Range:
        return _Range(
            np.minimum.reduceat(self.low, starts),
            np.maximum.reduceat(self.high, starts),
        )

    def varies(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.low[left] != self.high[right]) | (
            self.high[left] != self.low[right]
        )


class _Level(NamedTuple):
    signature: np.ndarray
    hidden: np.ndarray
    reach: np.ndarray
    size: _Range
    cell: _Range
    side: _Range
    group: _Range

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.signature), _FAN_OUT)
        maxima = (
            np.maximum.reduceat(values, starts) for values in (self.hidden, self.reach)
        )
        ranges = (
            values.joined(starts)
            for values in (self.size, self.cell, self.side, self.group)
        )
        return _Level(np.bitwise_or.reduceat(self.signature, starts), *maxima, *ranges)


class SignatureTree:
    def __init__(self, leaves: Leaves):
        collision_counts = leaves.marked - _popcount(leaves.signature)
        ranges = (
            _Range(values, values)
            for values in (leaves.size, leaves.cell, leaves.side, leaves.group)
        )
        self._levels = [
            _Level(leaves.signature, collision_counts, leaves.reach, *ranges)
        ]
        while len(self._levels[-1].signature) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return leaf pairs (lower index first) that may reach ``percent`` Jaccard similarity, with upper bounds."""
        left = right = np.zeros(1, np.int64)
        for level in reversed(self._levels):
            left, right = _expand_child_pairs(left, right, len(level.signature))
            is_eligible = level.cell.high[left] >= level.cell.low[right]
            is_eligible &= level.side.varies(left, right) & level.group.varies(
                left, right
            )
            left = left[is_eligible]
            right = right[is_eligible]

            max_overlap = np.minimum(level.reach, level.size.high)
            left, right, overlap = _prune_pairs(
                level,
                left,
                right,
                np.minimum(max_overlap[left], max_overlap[right]),
                percent,
            )
            bitmap_bound = _count_shared_bits(
                level.signature, left, right
            ) + np.minimum(level.hidden[left], level.hidden[right])
            left, right, overlap = _prune_pairs(
                level, left, right, np.minimum(overlap, bitmap_bound), percent
            )
        return (
            left,
            right,
            overlap / (level.size.low[left] + level.size.low[right] - overlap),
        )


def _expand_child_pairs(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left = (left[:, None] * _FAN_OUT + left_offsets).ravel()
    right = (right[:, None] * _FAN_OUT + right_offsets).ravel()
    is_valid = (left <= right) & (right < num_nodes)
    return left[is_valid], right[is_valid]


def _prune_pairs(
    level: _Level,
    left: np.ndarray,
    right: np.ndarray,
    overlap: np.ndarray,
    percent: int,
) -> tuple:
    meets_threshold = 100 * overlap >= percent * (
        level.size.low[left] + level.size.low[right] - overlap
    )
    return left[meets_threshold], right[meets_threshold], overlap[meets_threshold]


def _count_shared_bits(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    shared_bits = np.zeros(len(left), np.int64)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        shared_bits[batch] = _popcount(
            signatures[left[batch]] & signatures[right[batch]]
        )
    return shared_bits


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.uint16).astype(np.int64)
