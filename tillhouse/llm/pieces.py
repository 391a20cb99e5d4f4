"""Pre-tokenize texts at guaranteed token boundaries, so that frequent pieces are tokenized only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import binary_array

SPACE = 0x20

_CACHE_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 120


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    return Path(
        "" if os.path.dirname(path) else os.environ["TOKENIZER_DIR"], path
    ).read_bytes()


class Pieces(NamedTuple):
    """Dictionary-encoded texts: ``numbers`` index into the ``distinct`` pieces and ``offsets`` mark text boundaries."""

    distinct: list[bytes]
    numbers: np.ndarray
    offsets: np.ndarray


def split_into_pieces(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> Pieces:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = binary_array(data, piece_offsets).dictionary_encode()
    distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Pieces(
        distinct,
        pieces.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


class PieceCache:
    """Memoizes ``compute`` per piece. The whole cache is cleared when it exceeds its memory limit."""

    def __init__(self, compute: Callable[[list[bytes]], list]):
        self._compute = compute
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def results(self, pieces: list[bytes]) -> list:
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached = [pieces[i] for i in miss_indices]
        for i, result in zip(
            miss_indices, self._compute(uncached) if uncached else [], strict=True
        ):
            results[i] = self._known[pieces[i]] = result
        self._bytes += _BYTES_PER_ENTRY * len(uncached) + 3 * sum(map(len, uncached))
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        return results
