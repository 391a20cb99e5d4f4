"""Store a corpus as token ID files that give training jobs random access to tokens without decoding a block.

A corpus is a folder containing ``*.dac`` files and ``manifest``, a Parquet table of file names and starting token
offsets. Only files listed in the manifest belong to the corpus, since failed tasks may leave orphaned files. Each file
has the following layout, in little-endian 64-bit words::

    the magic bytes TOKDAC01
    the document count
    for each document: its ID, a null-ID flag, and its token count
    the tokens of all documents, encoded with ``llm.dac``

Tasks open the files with ``pyarrow.fs``, so the folder must be accessible through it from every executor.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import dac
from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.llm.byte_level import (
    TOKEN_ID_DTYPE,
    LibraryCodec,
    build_token_id_array,
    token_ids_ddl,
)
from tillhouse.llm.documents import DOC_KEY_COLUMNS, document_key, text_bytes
from tillhouse.llm.pieces import read_tokenizer
from tillhouse.llm.runtime import BATCH_BYTES, map_batches, working_tables
from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.folders import Folder

_MAGIC = b"TOKDAC01"
_MANIFEST = "manifest"
_MANIFEST_COLUMNS = "file string, start bigint, n_tokens bigint, n_documents bigint"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_no_id", "<i8"), ("n_tokens", "<i8")])
_FILES_PER_READER = 4


def write_token_files(
    documents: DataFrame,
    folder: Folder,
    tokenizer: str,
    end_id: int = 0,
    tokens_per_file: int = 2**22,
) -> None:
    """Encode each text with the tokenizers library, append ``end_id``, and write the results in document ID order.

    ``tokenizer`` is the path to a byte-level JSON file, or its name in ``$TOKENIZER_DIR``. Rows are not deduplicated.
    Null or empty text produces only ``end_id``. Null IDs sort last, and texts with the same ID are ordered by hash.
    Documents are never split across files, so a file may exceed ``tokens_per_file``. Other columns are ignored, and
    empty input produces a corpus with no token files. Raises ``FileExistsError`` if the folder already has a corpus.
    """
    spark = documents.sparkSession
    if (folder / _MANIFEST).exists():
        raise FileExistsError(f"{folder.path} holds a corpus already")
    codec = spark.sparkContext.broadcast(LibraryCodec(read_tokenizer(tokenizer)))
    texts = documents.select(
        *document_key(), F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    sorted_texts = (
        texts.repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
    )
    write_partition = partial(
        _write_files,
        uri=folder.uri,
        codec=codec,
        end_id=end_id,
        tokens_per_file=tokens_per_file,
    )
    with working_tables(spark) as materialize:
        files = materialize(
            map_batches(
                sorted_texts,
                write_partition,
                "task int, no int, file string, n_tokens bigint, n_documents bigint",
            )
        )
        _with_start_offsets(files).select(
            "file", "start", "n_tokens", "n_documents"
        ).write.parquet((folder / _MANIFEST).path)


def read_token_files(folder: Folder, packed: bool = False) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, including the end token.

    ``start`` is the document's token offset in the corpus. If ``packed`` is true, token IDs are returned as packed
    little-endian unsigned 32-bit integers instead of a list.
    """
    files = manifest(folder)
    num_partitions = max(
        folder.spark.sparkContext.defaultParallelism,
        math.ceil(files.count() / _FILES_PER_READER),
    )
    output_schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, {token_ids_ddl(packed)}"
    )
    return map_batches(
        files.repartition(num_partitions),
        partial(_read_files, uri=folder.uri, packed=packed),
        output_schema,
    )


def manifest(folder: Folder) -> DataFrame:
    """Read the corpus manifest: ``file``, ``start`` (token offset), ``n_tokens`` and ``n_documents``."""
    return folder.spark.read.schema(_MANIFEST_COLUMNS).parquet(
        (folder / _MANIFEST).path
    )


class TokenFile:
    """An open token file. ``tokens[index]`` and ``tokens.values(start, stop)`` read only the bytes they need."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("this is no file of token ids")
        self._entry_words = int(self._words(1, 1)[0]) * len(_ENTRY_DTYPE)
        self.tokens = dac.Reader(
            lambda first, count: self._words(2 + self._entry_words + first, count)
        )

    def documents(self) -> np.ndarray:
        """Return ``doc_id``, ``has_no_id`` and ``n_tokens`` for each document, in file order."""
        return self._words(2, self._entry_words).view(_ENTRY_DTYPE)

    def _words(self, first: int, count: int) -> np.ndarray:
        size = dac.WORD_DTYPE.itemsize
        return np.frombuffer(
            self._source.read_at(count * size, first * size), dac.WORD_DTYPE, count
        )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file. Does not require a Spark session."""
    file_system, path = FileSystem.from_uri(_to_arrow_uri(uri))
    with file_system.open_input_file(path) as source:
        yield TokenFile(source)


def _to_arrow_uri(uri: str) -> str:
    """Rewrite Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``, the only S3 scheme Arrow supports."""
    return re.sub(r"\As3[an]:", "s3:", uri)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's token offset. Tasks write ascending ID ranges, so only per-task totals need to be collected."""
    task_totals = sorted(files.groupBy("task").agg(F.sum("n_tokens")).collect())
    task_offsets = zip(
        [task_id for task_id, _ in task_totals],
        accumulate([n_tokens for _, n_tokens in task_totals], initial=0),
        strict=False,
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("no"))
    files = files.join(
        create_literal_df(
            files.sparkSession, task_offsets, "task int, task_start bigint"
        ),
        "task",
    )
    return files.withColumn(
        "start", F.col("task_start") + running_total - F.col("n_tokens")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    codec: Broadcast,
    end_id: int,
    tokens_per_file: int,
) -> Iterator:
    file_system, path = FileSystem.from_uri(_to_arrow_uri(uri))
    file_system.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    encoded_batches = (_encode_texts(batch, codec.value, end_id) for batch in batches)
    for file_index, (entries, token_ids) in enumerate(
        _rebatch_by_token_count(encoded_batches, tokens_per_file)
    ):
        # The UUID prevents two attempts of the same task from writing to the same file.
        file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.dac"
        with file_system.open_output_stream(f"{path}/{file_name}") as sink:
            for section in (
                _MAGIC,
                np.array([len(entries)], dac.WORD_DTYPE),
                entries.view(dac.WORD_DTYPE),
                dac.encode(token_ids),
            ):
                sink.write(section)
        yield [partition_id], [file_index], [file_name], [len(token_ids)], [
            len(entries)
        ]


def _encode_texts(
    batch: pa.RecordBatch, codec: LibraryCodec, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, offsets = codec.encode(batch["text"])
    entries = np.zeros(len(batch), _ENTRY_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    entries["has_no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = np.diff(offsets) + 1
    return entries, np.insert(token_ids, offsets[1:], end_id)


def _rebatch_by_token_count(
    encoded_batches: Iterable[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch whole documents, ending each batch once it reaches ``size`` tokens. The last batch may be smaller."""
    entries = np.zeros(0, _ENTRY_DTYPE)
    token_ids = np.zeros(0, TOKEN_ID_DTYPE)
    for batch_entries, batch_token_ids in encoded_batches:
        entries = np.concatenate([entries, batch_entries])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        while len(token_ids) >= size:
            offsets = lengths_to_offsets(entries["n_tokens"])
            doc_count = np.searchsorted(offsets, size)
            yield entries[:doc_count], token_ids[: offsets[doc_count]]
            entries = entries[doc_count:]
            token_ids = token_ids[offsets[doc_count] :]
    if len(entries):
        yield entries, token_ids


def _read_files(batches: Iterator[pa.RecordBatch], uri: str, packed: bool) -> Iterator:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with open_token_file(f"{uri}/{manifest_row['file']}") as file:
            entries = file.documents()
            offsets = lengths_to_offsets(entries["n_tokens"])
            for first, end in pairwise(
                run_offsets([offsets[:-1] * TOKEN_ID_DTYPE.itemsize // BATCH_BYTES])
            ):
                batch_entries, batch_offsets = (
                    entries[first:end],
                    offsets[first : end + 1],
                )
                token_ids = build_token_id_array(
                    file.tokens.values(int(batch_offsets[0]), int(batch_offsets[-1])),
                    batch_offsets - batch_offsets[0],
                    packed,
                )
                doc_ids = pa.array(
                    batch_entries["doc_id"].copy(), mask=batch_entries["has_no_id"] != 0
                )
                yield doc_ids, manifest_row["start"] + batch_offsets[:-1], np.diff(
                    batch_offsets
                ), token_ids
