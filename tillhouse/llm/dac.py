"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013). Level 0 stores
the lowest bits of every value, level 1 the next bits of the values that need them, and so on. A continuation bitmap
marks those values, and the rank of a value's bit (the number of set bits before it) is its index in the next level.

Binary layout, in little-endian unsigned 64-bit words::

    number of levels
    for each level: chunk width in bits, number of chunks
    for each level:
        chunks, packed LSB first without crossing word boundaries
        for all but the last level:
            continuation bitmap, LSB first, padded by at least one bit to a multiple of the 512-bit block size
            rank directory: the number of set bits before each block
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned integers of up to 32 bits as a DAC, returned as an array of 64-bit words."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & (2**width - 1), width))
        if level < len(widths):
            values = values >> width
            continuation_mask = np.pad(
                values > 0, (0, _count_blocks(len(values)) * _BLOCK_BITS - len(values))
            )
            bitmap = np.packbits(continuation_mask, bitorder="little").view(WORD_DTYPE)
            ranks = lengths_to_offsets(
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=np.int64)
            )[:-1]
            sections += [bitmap, ranks.astype(WORD_DTYPE)]
            values = values.compress(continuation_mask[: len(values)])
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths, in bits, that minimize the encoded size."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for bit_offset in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 2**bit_offset) if bit_offset else len(values)
        candidates = []
        for width in range(1, max_bits - bit_offset + 1):
            tail_cost, widths = best[bit_offset + width]
            overhead = 1 + 1 / _BLOCK_WORDS if widths else 0
            candidates.append(
                (
                    count * (_WORD_BITS / (_WORD_BITS // width) + overhead) + tail_cost,
                    [width, *widths],
                )
            )
        best[bit_offset] = min(candidates)
    return best[0][1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class Reader:
    """Random-access DAC reader that fetches only the words it needs through ``read_words(offset, count)``."""

    def __init__(self, read_words: Callable[[int, int], np.ndarray]):
        self._read = read_words
        header = read_words(1, 2 * int(read_words(0, 1)[0])).reshape(-1, 2).tolist()
        self._length = header[0][1]
        self._levels, offset = [], 1 + 2 * len(header)
        for width, count in header:
            bitmap_start = offset + _count_words(count, width)
            self._levels.append(
                _Level(
                    width,
                    offset,
                    bitmap_start,
                    bitmap_start + _count_blocks(count) * _BLOCK_WORDS,
                )
            )
            offset = self._levels[-1].ranks_at + _count_blocks(count)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, place: int) -> int:
        return int(self.values(place, place + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. Besides reading their bits, this costs one rank query per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within the {len(self)} values")
        return self._values_from(0, start, stop)

    def _values_from(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level, start, stop)
        if depth + 1 < len(self._levels) and start < stop:
            block, bit_offset = divmod(start, _BLOCK_BITS)
            words = self._read(
                level.bitmap_at + block * _BLOCK_WORDS,
                _count_words(bit_offset + len(values), 1),
            )
            bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            rank = int(self._read(level.ranks_at + block, 1)[0]) + int(
                np.count_nonzero(bits[:bit_offset])
            )
            continued_indices = np.flatnonzero(
                bits[bit_offset : bit_offset + len(values)]
            )
            values[continued_indices] |= (
                self._values_from(depth + 1, rank, rank + len(continued_indices))
                << level.width
            )
        return values

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        chunks_per_word = _WORD_BITS // level.width
        first_word, chunk_offset = divmod(start, chunks_per_word)
        words = self._read(
            level.chunks_at + first_word, _count_words(stop, level.width) - first_word
        )
        chunks = np.empty((len(words), chunks_per_word), np.uint32)
        for slot in range(chunks_per_word):
            chunks[:, slot] = words >> np.uint64(slot * level.width)
        return chunks.ravel()[chunk_offset : chunk_offset + stop - start] & (
            2**level.width - 1
        )


def _count_blocks(num_bits: int) -> int:
    return num_bits // _BLOCK_BITS + 1


def _count_words(num_chunks: int, width: int) -> int:
    return -(-num_chunks // (_WORD_BITS // width))


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = _WORD_BITS // width
    words = np.zeros(_count_words(len(chunks), width), WORD_DTYPE)
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(WORD_DTYPE)
        words[: len(slot_chunks)] |= slot_chunks << np.uint64(slot * width)
    return words
