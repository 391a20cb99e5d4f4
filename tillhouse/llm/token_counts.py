"""Count tokens without materializing them, skipping encoding for pre-tokens known to be a single token."""

from __future__ import annotations

import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import flat_bytes, lengths_to_offsets
from tillhouse.llm.byte_level import TOKEN_ID_DTYPE, LibraryCodec
from tillhouse.llm.documents import text_bytes, with_struct_fields
from tillhouse.llm.pieces import (
    SPACE,
    PieceCache,
    Pieces,
    split_into_pieces,
    read_tokenizer,
)
from tillhouse.llm.runtime import make_arrow_udf

# SentencePiece represents spaces with this character, so it also treats literal occurrences as spaces.
_SPACE_MARK = "▁"
_SURROGATES = range(0xD800, 0xE000)


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add an ``n_tokens`` column matching the tokenizer library's count, excluding BOS, EOS and padding tokens.

    ``tokenizer`` is the path, or the name in ``$TOKENIZER_DIR``, of a SentencePiece ``.model`` or a byte-level
    ``.json``. Null and empty texts have zero tokens, and there is no length limit. Rows are processed independently,
    so there is no shuffle, duplicate rows get the same count, and empty input returns an empty DataFrame. An existing
    ``n_tokens`` column is overwritten.
    """
    spark = documents.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(TokenCounter(tokenizer))
    count_udf = make_arrow_udf(
        spark, lambda texts: [broadcast_counter.value.count(texts)], "n_tokens bigint"
    )
    return with_struct_fields(documents, count_udf(text_bytes()))


class TokenCounter:
    """Token counter that precomputes which vocabulary entries encode to one token and encodes only other pre-tokens.

    Vocabulary membership alone isn't enough: the merge rules may split an entry's bytes into different tokens.
    """

    def __init__(self, tokenizer: str):
        tokenizer_cls = (
            _SentencePieceTokenizer
            if str(tokenizer).endswith(".model")
            else _ByteLevelTokenizer
        )
        self._model = tokenizer_cls(read_tokenizer(tokenizer))
        vocabulary = self._model.vocabulary()
        encoded_lengths = self._model.merged_lengths(vocabulary)
        self.whole_tokens = frozenset(
            token
            for token, length in zip(vocabulary, encoded_lengths, strict=True)
            if length == 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self._model.pieces(texts)
        counts = np.ones(len(pieces.distinct), np.int64)
        indices_to_encode = [
            i
            for i, piece in enumerate(pieces.distinct)
            if piece not in self.whole_tokens
        ]
        counts[indices_to_encode] = self._merged.results(
            [pieces.distinct[i] for i in indices_to_encode]
        )
        return np.diff(lengths_to_offsets(counts[pieces.numbers])[pieces.offsets])

    @cached_property
    def _merged(self) -> PieceCache:
        return PieceCache(self._model.merged_lengths)


class _SentencePieceTokenizer:
    """SentencePiece adapter for ``TokenCounter``.

    A pre-token is a run of spaces plus the characters up to the next space. Tokens never cross pre-token boundaries.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        all_chars = "  " + "".join(
            chr(code_point)
            for code_point in range(sys.maxunicode + 1)
            if code_point not in _SURROGATES
        )
        if self._processor.normalize(all_chars) != f" {all_chars}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "only models that add a leading space and change nothing else are supported"
            )
        if b" " not in self.vocabulary() or any(
            b" " in token.lstrip(b" ") for token in self._strings()
        ):
            raise ValueError(
                "only models that have a token for the space, and none across words, are supported"
            )

    def vocabulary(self) -> list[bytes]:
        return [token for token in self._strings() if token.startswith(b" ")]

    def pieces(self, texts: pa.Array) -> Pieces:
        data, offsets = flat_bytes(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], SPACE)
        offsets = offsets + lengths_to_offsets(is_non_empty)
        space_positions = np.flatnonzero(data == SPACE)
        prev_bytes = data[space_positions - 1]
        return split_into_pieces(
            data,
            offsets,
            space_positions[
                (prev_bytes != SPACE) & (prev_bytes != _SPACE_MARK.encode()[-1])
            ],
        )

    def merged_lengths(self, pieces: list[bytes]) -> list[int]:
        # SentencePiece adds the stripped leading space back, except when the input is empty.
        return [
            len(ids) or 1
            for ids in self._processor.encode(
                [piece[1:] for piece in pieces], num_threads=1
            )
        ]

    def _strings(self) -> list[bytes]:
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        return [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]


class _ByteLevelTokenizer(LibraryCodec):
    def vocabulary(self) -> list[bytes]:
        return [token for token in self.tokens.to_pylist() if token]

    def merged_lengths(self, pieces: list[bytes]) -> list[int]:
        return [
            len(ids) // TOKEN_ID_DTYPE.itemsize for ids in self.encode_pieces(pieces)
        ]
