"""Byte-level BPE vocabularies in the JSON format of the tokenizers library, applied to batches of texts."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)
from tillhouse.llm.pieces import SPACE, PieceCache, Pieces, split_into_pieces

TOKEN_ID_DTYPE = np.dtype("<u4")

# The bytes that a vocabulary spells as themselves. The others are spelled, in order, as U+0100 and onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The bytes that a white space character can begin with in UTF-8.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]

_UNICODE_TO_BYTE = {
    0x100 + no: byte
    for no, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_PIECES_PER_CALL = 256


def token_ids_ddl(packed: bool) -> str:
    """Token ids as a list, or packed as little-endian unsigned 32-bit integers."""
    return "token_ids binary" if packed else "token_ids array<int>"


def build_token_id_array(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    return (
        binary_array(ids, offsets)
        if packed
        else list_array(ids.view(np.int32), offsets)
    )


def token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class ByteLevelCodec(ABC):
    """Cuts texts into pieces, puts their ids together, and decodes. A subclass says how a piece is encoded.

    Only the definition travels to the executors. The tables are built there, once for each worker.
    """

    def __init__(self, definition: bytes):
        _check_supported(json.loads(definition))
        self._definition = definition

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @abstractmethod
    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""

    def pieces(self, texts: pa.Array) -> Pieces:
        """The texts, cut before each space that a word takes along: the splitting pattern always cuts there."""
        data, offsets = flat_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[: len(data)] = data == SPACE
        is_cut[offsets - 1] = False
        spaces = np.flatnonzero(is_cut)
        return split_into_pieces(
            data, offsets, spaces[self._begins_word[data[spaces + 1]]]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the offsets between texts."""
        pieces = self.pieces(texts)
        encodings = pa.array(self._cache.results(pieces.distinct), pa.large_binary())
        ids, offsets = flat_bytes(encodings.take(pieces.numbers))
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[pieces.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text between each two offsets. An unknown id gives nothing, and broken UTF-8 gives U+FFFD."""
        unknown = len(self.tokens) - 1
        data, bounds = flat_bytes(
            self.tokens.take(np.where((ids >= 0) & (ids < unknown), ids, unknown))
        )
        return [
            text.decode(errors="replace")
            for text in binary_array(data, bounds[offsets]).to_pylist()
        ]

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of each id, and then an empty entry."""
        by_id = {
            no: token_to_bytes(token)
            for token, no in json.loads(self._definition)["model"]["vocab"].items()
        }
        by_id.update({no: token for token, no in self.added_tokens.items()})
        return pa.array(
            [by_id.get(no, b"") for no in range(max(by_id) + 2)], pa.large_binary()
        )

    @cached_property
    def added_tokens(self) -> dict[bytes, int]:
        return {
            token["content"].encode(): token["id"]
            for token in json.loads(self._definition)["added_tokens"]
        }

    @cached_property
    def _begins_word(self) -> np.ndarray:
        begins = np.ones(256, bool)
        begins[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in self.added_tokens)]
        ] = False
        return begins

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self.encode_pieces)


class LibraryCodec(ByteLevelCodec):
    """Leaves each distinct piece to the tokenizers library."""

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        encodings = (
            self._tokenizer.encode_batch_fast(
                [list(group)], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for group in batched(texts, _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encodings), TOKEN_ID_DTYPE)
        # No byte is lost or added, so the lengths of the tokens tell where the ids of each piece end.
        token_bounds = lengths_to_offsets(np.diff(flat_bytes(self.tokens)[1])[ids])
        offsets = np.searchsorted(
            token_bounds, flat_bytes(pa.array(texts, pa.large_string()))[1]
        )
        return binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only take time from other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    extras = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        definition["normalizer"]
        or (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(map(model.get, extras))
        or any(
            " " in token["content"] or any(map(token.get, flags))
            for token in definition["added_tokens"]
        )
        or sum(len(token) == 1 for token in model["vocab"]) != 256
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: all 256 bytes, no normalizer and no added space"
        )
