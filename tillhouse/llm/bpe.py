"""Encode and decode documents with a byte-level BPE vocabulary, using the encoder in ``bpe_trie``.

Token ids match those of the tokenizers library without added special tokens, truncation or padding. Special token
strings in the text are encoded as those tokens, matching the library's default. ``tokenizer`` is the path of a JSON
file, or its name in ``$TOKENIZER_DIR``. Rows are processed independently, so there is no shuffle, duplicate rows get
identical results, and empty input produces empty output. Output columns replace input columns of the same name.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import flat_bytes, flatten_lists
from tillhouse.llm.bpe_trie import TrieEncoder
from tillhouse.llm.byte_level import (
    TOKEN_ID_DTYPE,
    ByteLevelCodec,
    build_token_id_array,
    token_ids_ddl,
    token_to_bytes,
)
from tillhouse.llm.documents import text_bytes, with_struct_fields
from tillhouse.llm.pieces import read_tokenizer
from tillhouse.llm.runtime import make_arrow_udf

# ASCII-only equivalent of the byte-level BPE pre-tokenization regex.
_ASCII_WORD_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)


def encode_documents(
    documents_df: DataFrame, tokenizer: str, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text has no tokens, and there is no length limit.

    ``packed`` returns the ids as binary (little-endian uint32) instead of an array. ``decoded`` also adds
    ``decoded_text`` in the same pass, matching the output of ``decode_documents``.
    """
    spark = documents_df.sparkSession
    codec = spark.sparkContext.broadcast(TrieCodec(read_tokenizer(tokenizer)))

    def encode(texts: pa.Array) -> list:
        ids, offsets = codec.value.encode(texts)
        columns = [build_token_id_array(ids, offsets, packed), np.diff(offsets)]
        return [*columns, codec.value.decode(ids, offsets)] if decoded else columns

    result_schema = f"{token_ids_ddl(packed)}, n_tokens bigint" + (
        ", decoded_text string" if decoded else ""
    )
    return with_struct_fields(
        documents_df, make_arrow_udf(spark, encode, result_schema)(text_bytes())
    )


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids`` (array or packed binary). Special tokens are preserved.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    spark = encoded_df.sparkSession
    codec = spark.sparkContext.broadcast(TrieCodec(read_tokenizer(tokenizer)))
    is_packed = dict(encoded_df.dtypes)["token_ids"] == "binary"

    def decode(token_ids: pa.Array) -> list:
        if is_packed:
            data, offsets = flat_bytes(token_ids)
            return [
                codec.value.decode(
                    data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
                )
            ]
        ids, offsets = flatten_lists(token_ids)
        return [codec.value.decode(ids.fill_null(-1).to_numpy(), offsets)]

    return with_struct_fields(
        encoded_df, make_arrow_udf(spark, decode, "decoded_text string")("token_ids")
    )


class TrieCodec(ByteLevelCodec):
    """Codec that pre-tokenizes pieces into words and batch-encodes the distinct words."""

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        has_added_tokens = self._added_pattern.search(b"".join(pieces))
        words_per_piece = list(
            map(self._words_and_added if has_added_tokens else self._words, pieces)
        )
        encodings = self._encoder.encode(chain.from_iterable(words_per_piece))
        encodings.update(
            {
                token: token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
                for token, token_id in self.added_tokens.items()
            }
        )
        return [
            b"".join([encodings[word] for word in words]) for words in words_per_piece
        ]

    def _words_and_added(self, piece: bytes) -> list[bytes]:
        parts = self._added_pattern.split(piece)
        return [
            word
            for i, part in enumerate(parts)
            for word in ([part] if i % 2 else self._words(part))
        ]

    def _words(self, piece: bytes) -> list[bytes]:
        if piece.isascii():
            return _ASCII_WORD_PATTERN.findall(piece)
        # Letter classification depends on the Unicode version, so use the library's pre-tokenizer for non-ASCII text.
        return [
            token_to_bytes(word)
            for word, _ in self._splitter.pre_tokenize_str(
                piece.decode(errors="replace")
            )
        ]

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        return re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    @cached_property
    def _encoder(self) -> TrieEncoder:
        model = json.loads(self._definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        vocabulary = {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        return TrieEncoder(
            vocabulary,
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
        )
