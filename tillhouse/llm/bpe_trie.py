"""Byte-pair encode a batch of words in a single trie traversal.

Dropping the last token of an encoding gives the encoding of the remaining prefix, so only the last token of each
prefix needs to be stored. It is the unique token that ends the prefix and is *compatible* with the preceding token,
where two tokens are compatible if their concatenated bytes encode to exactly that pair. A depth-first traversal tracks
the last tokens along the current path, so shared prefixes are encoded once and time is linear in word length.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched

_WORDS_PER_TRIE = 2**15
_MAX_CACHE_ENTRIES = 2**19


class TrieEncoder:
    """Trie-based BPE encoder. ``vocabulary`` must contain all single bytes, and ``merges`` must be in rank order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        # Start-of-word sentinel: an id outside the vocabulary that never merges.
        self._start = max(vocabulary.values()) + 1
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._reachable = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._made_at = dict.fromkeys([self._start, *self._reachable.values()], -1)
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            merged_id, pair = vocabulary[left + right], (
                vocabulary[left],
                vocabulary[right],
            )
            if merged_id in self._made_at or not all(
                token_id in self._made_at for token_id in pair
            ):
                raise ValueError(
                    "each token must be made by one merge, which comes after those of its halves"
                )
            self._made_at[merged_id], self._halves[merged_id] = rank, pair
            if (
                left in self._reachable
                and right in self._reachable
                and self._stay_apart(*pair, until=rank)
            ):
                self._reachable[left + right] = merged_id
        self._beginnings = {
            token[:length]
            for token in self._reachable
            for length in range(1, len(token) + 1)
        }
        self._forget()

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each distinct word to its token ids, packed as unsigned 32-bit integers."""
        encodings: dict[bytes, bytes] = {}
        for batch in batched(sorted(set(words)), _WORDS_PER_TRIE):
            if self._answers > _MAX_CACHE_ENTRIES:
                self._forget()
            self._walk(_build_trie(batch), encodings)
        return encodings

    def _walk(self, root: dict, encodings: dict[bytes, bytes]) -> None:
        lengths = self._lengths
        last_tokens = [self._start]
        stack = [(0, self._steps[b""], label, child) for label, child in root.items()]
        while stack:
            depth, transitions, label, node = stack.pop()
            is_leaf = type(node) is bytes
            del last_tokens[depth + 1 :]
            for byte in node[depth:] if is_leaf else label:
                transitions, candidates = transitions[byte]
                for token, length, is_compatible in candidates:
                    if is_compatible[last_tokens[-length]]:
                        last_tokens.append(token)
                        break
            depth = len(last_tokens) - 1
            if is_leaf:
                ids = []
                while depth:
                    ids.append(token := last_tokens[depth])
                    depth -= lengths[token]
                encodings[node] = array("I", ids[::-1]).tobytes()
            else:
                stack += [
                    (depth, transitions, label, child) for label, child in node.items()
                ]

    def _step(self, suffix: bytes, byte: int) -> tuple[dict, tuple]:
        """Consume ``byte`` and return the next transition table and the candidate tokens ending there, longest first.

        ``suffix`` is the longest suffix of the current path that is also a prefix of some token.
        """
        self._answers += 1
        suffix += bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        tokens = [
            self._reachable[suffix[start:]]
            for start in range(len(suffix))
            if suffix[start:] in self._reachable
        ]
        return self._steps[suffix], tuple(self._endings[token] for token in tokens)

    def _fit(self, left: int, right: int) -> bool:
        self._answers += 1
        return self._stay_apart(left, right, until=math.inf)

    def _stay_apart(self, left: int, right: int, until: float) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the boundary between two tokens.

        Repeatedly undoes the most recent merge on either side of the boundary until both tokens are single bytes.
        Merges of equal rank apply left to right.
        """
        while (rank := self._ranks.get((left, right))) is None or rank >= until:
            if self._made_at[left] > self._made_at[right]:
                until = self._made_at[left]
                left = self._halves[left][1]
            elif right in self._halves:
                until = self._made_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _forget(self) -> None:
        self._answers = 0
        self._steps = _Memo(lambda suffix: _Memo(lambda byte: self._step(suffix, byte)))
        self._endings = _Memo(
            lambda token: (
                token,
                self._lengths[token],
                _Memo(lambda left: self._fit(left, token)),
            )
        )


class _Memo(dict):
    """A dictionary that computes and caches missing entries on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value


def _build_trie(distinct_words: Iterable[bytes]) -> dict:
    """Build a trie keyed by byte, with an empty key for end of word. A single-word subtree is stored as that word."""
    root: dict = {}
    for word in distinct_words:
        node, depth = root, 0
        while (
            child := node.setdefault(label := word[depth : depth + 1], word)
        ) is not word:
            depth += 1
            if type(child) is bytes:
                child = node[label] = {child[depth : depth + 1]: child}
            node = child
    return root
