"""Tests for processing batches that contain zero bytes or a single very long text without whitespace."""

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm import shingles, substring_dedup, suffix_index
from tillhouse.llm.bpe import TrieCodec
from tillhouse.llm.byte_level import LibraryCodec
from tillhouse.llm.noisy_or import NoisyOr, SentenceBatch
from tillhouse.llm.pieces import read_tokenizer
from tillhouse.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from tillhouse.llm.token_counts import TokenCounter

BATCHES = {
    "nulls": [None, None],
    "empty": ["", None],
    "blank": [" "],
    "unbroken": ["中文，" * 50_000],
}


@pytest.fixture(params=BATCHES)
def texts(request):
    return BATCHES[request.param]


def test_emits_pages_only_for_texts_with_occurrences(texts):
    doc_ids = np.arange(len(texts))
    batch = pa.record_batch(
        {"doc_no": doc_ids, "text_hash": doc_ids, "text": pa.array(texts, pa.binary())}
    )

    def has_pages(task_fn, *args):
        return any(len(pages) for _, pages in task_fn([batch], *args))

    has_word = bool((texts[0] or "").strip())
    assert (
        has_pages(shingles._build_shingle_pages, 5, 3)
        == has_pages(suffix_index._sample_suffixes, 100, 3)
        == has_word
    )
    assert not has_pages(substring_dedup._build_window_pages, 20, 3, 1, 0)


def test_texts_are_tokenized_and_scored(texts):
    batch = pa.array(texts, pa.string())
    expected_texts = [text or "" for text in texts]
    trie_codec, library_codec = (
        codec_cls(read_tokenizer(BYTE_TOKENIZER))
        for codec_cls in (TrieCodec, LibraryCodec)
    )
    assert (
        trie_codec.encode(batch)[0].tolist() == library_codec.encode(batch)[0].tolist()
    )
    assert trie_codec.decode(*trie_codec.encode(batch)) == expected_texts
    assert list(TokenCounter(PIECE_TOKENIZER).count(batch) > 0) == list(
        map(bool, expected_texts)
    )
    assert NoisyOr(np.array([7]), np.ones(1), 0.25).score(batch)[0] == pytest.approx(
        [0.25] * len(texts)
    )
    assert set(SentenceBatch(batch).feature_counts()[2]) <= {1}
