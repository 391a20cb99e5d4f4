"""Brute-force Python reference implementations of the operators. Texts must be passed in document order."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeat_masks(sequences, window_size):
    """Return a mask per sequence marking items covered by a window that also occurs earlier in the input."""
    seen, masks = set(), []
    for sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            if window in seen:
                mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        masks.append(mask)
    return masks


def mask_to_spans(mask):
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def remove_repeated_substrings(texts, min_length):
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    return [
        (
            mask_to_spans(mask),
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
        for data, mask in zip(encoded, repeat_masks(encoded, min_length))
    ]


def remove_repeated_word_windows(texts, window_size):
    """Return the removed word spans and the remaining words for each text."""
    word_sequences = [tuple(split_words(text)) for text in texts]
    return [
        (
            mask_to_spans(mask),
            [word for word, is_removed in zip(words, mask) if not is_removed],
        )
        for words, mask in zip(
            word_sequences, repeat_masks(word_sequences, window_size)
        )
    ]


def build_shingle_set(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(sets, percent):
    inverted_index = defaultdict(list)
    for set_id, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(set_id)
    candidate_pairs = {
        pair
        for set_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(set_ids, 2)
    }

    def is_similar(left, right):
        intersection_size = len(left & right)
        return 100 * intersection_size >= percent * (
            len(left) + len(right) - intersection_size
        )

    return [(i, j) for i, j in candidate_pairs if is_similar(sets[i], sets[j])]


def find_component_roots(num_nodes, edges):
    roots, has_changed = list(range(num_nodes)), True
    while has_changed:
        has_changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                has_changed = True
    return roots


def find_cosine_pairs(vectors, labels, min_cosine):
    vectors = np.array(vectors, np.float32).astype(float)
    labels = np.array(labels)
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    return np.argwhere(np.triu(is_similar, 1)).tolist()


def quality_counts(text):
    """Return the counts of words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
