"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import random
from array import array

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from tillhouse.llm import pieces
from tillhouse.llm.bpe import TrieCodec, decode_documents, encode_documents
from tillhouse.llm.bpe_trie import TrieEncoder
from tillhouse.llm.byte_level import LibraryCodec
from tillhouse.llm.pieces import read_tokenizer
from tillhouse.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from tillhouse.llm.token_counts import TokenCounter, count_tokens

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　▁<'",
    "  ",
    "'s",
    "'ll",
    "the",
    "aa",
    "12",
    "..",
    "<|endoftext|>",
    "<s>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "ab" * 50_000, generate_text(1, 50_000)]),
    (None, "no id"),
    (3, "one"),
    (3, "tie"),
]


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_buffer(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def codecs():
    return [
        codec_cls(read_tokenizer(BYTE_TOKENIZER))
        for codec_cls in (TrieCodec, LibraryCodec)
    ]


@pytest.fixture(scope="module")
def counters():
    return TokenCounter(BYTE_TOKENIZER), TokenCounter(PIECE_TOKENIZER)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=20))
def test_token_ids_and_counts_match_reference_libraries(
    byte_library, piece_library, codecs, counters, texts
):
    batch = pa.array(texts, pa.string())
    expected = [byte_library.encode(text).ids for text in texts]
    for codec in codecs:
        ids, offsets = codec.encode(batch)
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]
        ] == expected
        assert codec.decode(ids, offsets) == texts
    assert counters[0].count(batch).tolist() == list(map(len, expected))
    assert counters[1].count(batch).tolist() == [
        len(piece_library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_bpe_even_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    bpe = BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    vocabulary = {token.encode(): token_id for token_id, token in enumerate(tokens)}
    encoder = TrieEncoder(
        vocabulary, [(left.encode(), right.encode()) for left, right in merges]
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(300)]
    expected = {
        word.encode(): array("I", [token.id for token in bpe.tokenize(word)]).tobytes()
        for word in words
    }
    assert encoder.encode(word.encode() for word in words) == expected


def test_whole_tokens_are_counted_without_merging(monkeypatch):
    counter = TokenCounter(PIECE_TOKENIZER)
    merged = []
    monkeypatch.setattr(
        counter._model,
        "merged_lengths",
        lambda batch: merged.extend(batch) or [4] * len(batch),
    )
    assert counter.count(pa.array(["the xqzzy house of the xqzzy"])).tolist() == [12]
    assert merged == [b" xqzzy"]


def test_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 300)
    cache = pieces.PieceCache(lambda misses: list(map(len, misses)))
    for batch in ([b"a", b"bb"], [b"bb", b"ccc"], [b"a", b"ccc"]):
        assert cache.results(batch) == list(map(len, batch))


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_edge_case_rows(spark, byte_library, packed):
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, ROWS), "token_ids"),
        BYTE_TOKENIZER,
        packed,
    )
    actual = decode_documents(encoded_df, BYTE_TOKENIZER).collect()
    assert to_multiset((row.doc_id, row.decoded_text) for row in actual) == to_multiset(
        (doc_id, text or "") for doc_id, text in ROWS
    )
    for row in actual:
        assert (
            list(array("I", row.token_ids)) == byte_library.encode(row.text or "").ids
        )
    assert_columns_preserved(actual)


def test_decoding_invalid_id_sequences_matches_reference_library(spark, byte_library):
    rng = random.Random(1)
    id_lists = [
        None,
        [],
        [60_000, 64, None, -1],
        *(rng.choices(range(256), k=6) for _ in range(300)),
    ]
    for ids, text in decode_documents(
        create_df(spark, zip(id_lists), "token_ids array<int>"), BYTE_TOKENIZER
    ).collect():
        assert text == byte_library.decode(
            [id_ for id_ in ids or [] if id_ is not None and id_ >= 0], False
        )


@pytest.mark.parametrize("tokenizer", [PIECE_TOKENIZER, BYTE_TOKENIZER])
def test_counts_tokens_in_edge_case_rows(spark, byte_library, piece_library, tokenizer):
    reference_tokenizer = (
        piece_library if tokenizer == PIECE_TOKENIZER else byte_library
    )
    actual = count_tokens(
        with_conflicting_columns(documents(spark, ROWS), "n_tokens"), tokenizer
    ).collect()
    expected = [
        (doc_id, len(reference_tokenizer.encode(text or ""))) for doc_id, text in ROWS
    ]
    assert to_multiset((row.doc_id, row.n_tokens) for row in actual) == to_multiset(
        expected
    )
    assert_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        decode_documents(
            encode_documents(empty_df, BYTE_TOKENIZER), BYTE_TOKENIZER
        ).collect()
        == []
    )
    assert count_tokens(empty_df, PIECE_TOKENIZER).collect() == []


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        TrieCodec(read_tokenizer("word_bpe_49k.json"))
