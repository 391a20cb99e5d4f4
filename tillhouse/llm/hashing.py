"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

# The SplitMix64 multipliers, and 2^64 divided by the golden ratio. All are odd, so they are invertible modulo 2^64.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
BASE = np.uint64(0x9E3779B97F4A7C15)

_INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch. ``offsets`` holds the word indices at the boundaries between texts."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(in_word: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Return the spans of consecutive bytes flagged by ``in_word``. Spans never cross a text boundary."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, vectorized across spans in eight-byte chunks."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * BASE
        ^ chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = mix64(
            hashes[active]
            ^ chunks[starts[active] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class RollingHash:
    """Rabin-Karp hashes (modulo 2^64) of arbitrary ranges of a sequence, in constant time per range."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, BASE))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _INVERSE_BASE)), out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._powers[ends]
