"""A noisy-OR sentence classifier trained on document-level labels (multiple-instance learning).

A sentence's probability is a logistic function of its *cues*, which are word and stem features. A document is
positive if any of its sentences is, or through a ``leak`` probability that covers everything the cues miss:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

A sentence without cues has probability 0, so length alone never raises a document's score. Longer documents contain
more ambiguous cues by chance, so the baseline odds of a sentence decrease with document length, down to a floor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    run_starts,
    sort_segments,
)
from tillhouse.llm.hashing import (
    sliding_uint64,
    find_words,
    is_space,
    mix64,
    hash_spans,
)

STEM_BYTES = (4, 5, 6, 7)

# A sentence's baseline log odds are the bias minus the log of the text's word count, which is capped at this value.
_LONG_TEXT_WORDS = 2000
# Initial bias, which is also the center of its L2 penalty.
_INITIAL_BIAS = 3.0
# Initial cue weight and L2 regularization strength. The penalty spreads weight across correlated cues.
_FIRST_WEIGHT, _PENALTY = 3.0, 0.1
# Cues with a fitted weight below this are pruned, since even a weak cue gives its sentences a nonzero probability.
_MIN_WEIGHT = 0.3
_STEPS, _STEP_SIZE = 200, 0.3
_FILTER_BITS = 22


class CueMatches(NamedTuple):
    """Sorted (text, sentence within text, cue) indices, with one entry per distinct matching word."""

    text: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


class SentenceBatch:
    """A batch of texts split into sentences and words. A sentence ends at a newline, or at . ! ? before whitespace."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_offsets = flat_bytes(pc.utf8_lower(texts))
        self._words = find_words(_is_word_byte(self._data), self._text_offsets)

    @cached_property
    def features(self) -> np.ndarray:
        """One row per word: its hash, then a prefix hash per stem length (the word hash if the word is not longer)."""
        starts, ends, _ = self._words
        word_hashes = hash_spans(self._data, starts, ends)
        prefixes = sliding_uint64(self._data)[starts]
        stem_hashes = [
            np.where(
                ends - starts > size,
                mix64(prefixes & np.uint64(256**size - 1)),
                word_hashes,
            )
            for size in STEM_BYTES
        ]
        return np.stack([word_hashes, *stem_hashes], axis=1).view(np.int64)

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self._words.offsets)

    def feature_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature hash and count for each distinct (text, feature) pair."""
        is_distinct = self.features != self.features[:, :1]
        is_distinct[:, 0] = True
        features = self.features[is_distinct]
        offsets = lengths_to_offsets(is_distinct.sum(axis=1))[self._words.offsets]
        features = sort_segments(features, offsets)
        text_idx = offsets_to_parent_indices(offsets)
        runs = run_offsets([text_idx, features])
        return text_idx[runs[:-1]], features[runs[:-1]], np.diff(runs)

    def hits(self, cues: np.ndarray) -> CueMatches:
        """Find the occurrences of ``cues``, which must be sorted."""
        features = self.features.ravel()
        filter_mask = 2**_FILTER_BITS - 1
        prefilter = np.zeros(filter_mask + 1, bool)
        prefilter[cues & filter_mask] = True
        candidates = np.flatnonzero(prefilter[features & filter_mask])
        cue_idx = np.searchsorted(cues, features[candidates]).clip(max=len(cues) - 1)
        is_cue = cues[cue_idx] == features[candidates]

        sentence_offsets = find_sentence_offsets(self._data, self._text_offsets)
        word_idx = candidates[is_cue] // self.features.shape[1]
        sentence_idx = (
            np.searchsorted(sentence_offsets, self._words.starts[word_idx], "right") - 1
        )
        sentence_idx, cue_idx, _ = np.unique(
            np.stack([sentence_idx, cue_idx[is_cue], self.features[word_idx, 0]]),
            axis=1,
        )
        text_idx = (
            np.searchsorted(self._text_offsets, sentence_offsets[sentence_idx], "right")
            - 1
        )
        return CueMatches(
            text_idx,
            sentence_idx
            - np.searchsorted(sentence_offsets, self._text_offsets[text_idx]),
            cue_idx,
        )


@dataclass(frozen=True)
class NoisyOr:
    """A fitted model: sorted cue hashes, their weights, the leak (probability of a document with no cues) and bias."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float
    bias: float = _INITIAL_BIAS

    def score(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return text probabilities, then the text index, sentence index and probability of each sentence with cues."""
        sentences = SentenceBatch(texts)
        matches = sentences.hits(self.cues)
        bags = _Bags(matches, sentences.word_counts)
        hazards = bags.sentence_hazards(self.weights, self.bias)
        text_probs = -np.expm1(np.log1p(-self.leak) - bags.text_sums(hazards))
        return (
            text_probs,
            bags.texts,
            matches.sentence[bags.is_first],
            -np.expm1(-hazards),
        )


class LabelledTexts:
    """Labelled training texts. Gradients are additive, so they can be computed per partition and summed."""

    def __init__(
        self, matches: CueMatches, word_counts: np.ndarray, labels: np.ndarray
    ):
        self._bags = _Bags(matches, word_counts)
        self._labels = labels

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient with respect to the weights, bias and leak log odds."""
        weights = parameters[:-2]
        bias = parameters[-2]
        leak_hazard = np.logaddexp(0, parameters[-1])
        hazards = self._bags.sentence_hazards(weights, bias)
        leak = -np.expm1(-leak_hazard)
        text_hazards = self._bags.text_sums(hazards) + leak_hazard
        text_grad = np.where(
            self._labels, np.exp(-text_hazards) / np.expm1(-text_hazards), 1.0
        )
        sentence_grad = text_grad[self._bags.texts] * -np.expm1(-hazards)
        return np.append(
            self._bags.cue_sums(sentence_grad, len(weights)),
            [sentence_grad.sum(), text_grad.sum() * leak],
        )


def fit_noisy_or(
    cues: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> NoisyOr:
    """Fit the non-negative cue weights, bias and leak by maximizing the regularized likelihood with Adam.

    ``gradient_fn`` must return ``LabelledTexts.gradient`` summed over all training texts.
    """
    # The last parameter is the leak's log odds, with a prior of one positive and nine negative documents.
    parameters = np.append(
        np.full(len(cues), _FIRST_WEIGHT), [_INITIAL_BIAS, -np.log(9)]
    )
    weights = parameters[:-2]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        bias = parameters[-2]
        leak = 1 / (1 + np.exp(-parameters[-1]))
        prior_grad = np.append(
            2 * _PENALTY * weights, [2 * (bias - _INITIAL_BIAS), 10 * leak - 1]
        )
        gradient = gradient_fn(parameters) + prior_grad

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * min(1, 3 * (1 - step / _STEPS)) * direction
        weights.clip(min=0, out=weights)
    is_used = weights >= _MIN_WEIGHT
    return NoisyOr(
        cues[is_used],
        weights[is_used],
        float(1 / (1 + np.exp(-parameters[-1]))),
        float(parameters[-2]),
    )


def find_sentence_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the sentence boundaries in a batch."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    punctuation_ends = (
        np.flatnonzero(
            (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
        )
        + 1
    )
    is_boundary[punctuation_ends[is_space(data[punctuation_ends])]] = is_boundary[
        text_offsets
    ] = True
    return np.flatnonzero(is_boundary)


class _Bags:
    """Aggregates values across cues, sentences with cues, and texts. A hazard is ``-log(1 - probability)``."""

    def __init__(self, matches: CueMatches, word_counts: np.ndarray):
        self.is_first = run_starts([matches.text, matches.sentence])
        self.texts = matches.text[self.is_first]
        self._cues, self._sentences, self._text_count = (
            matches.cue,
            np.cumsum(self.is_first) - 1,
            len(word_counts),
        )
        self._log_lengths = np.log1p(
            np.minimum(word_counts[self.texts], _LONG_TEXT_WORDS)
        )

    def sentence_hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.logaddexp(
            0,
            bias
            - self._log_lengths
            + np.bincount(self._sentences, weights[self._cues]),
        )

    def text_sums(self, sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, sentence_values, self._text_count)

    def cue_sums(self, sentence_values: np.ndarray, cue_count: int) -> np.ndarray:
        return np.bincount(self._cues, sentence_values[self._sentences], cue_count)


def _is_word_byte(lowercased: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, digits and non-ASCII bytes, except punctuation in U+0080-00BF and U+2000-203F."""
    in_word = (
        (lowercased >= 0x80)
        | (lowercased - np.uint8(ord("a")) < 26)
        | (lowercased - np.uint8(ord("0")) < 10)
    )
    latin_punct = np.flatnonzero(lowercased[:-1] == 0xC2)
    general_punct = np.flatnonzero(
        (lowercased[:-2] == 0xE2) & (lowercased[1:-1] == 0x80)
    )
    in_word[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return in_word
