"""Tests for directly addressable codes (DAC) and DAC-encoded token files."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, session_settings
from tillhouse.llm import dac, token_files
from tillhouse.llm.pieces import read_tokenizer
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.token_files import (
    manifest,
    open_token_file,
    read_token_files,
    write_token_files,
)
from tillhouse.storage.folders import Folder


def generate_skewed_values(count, bits):
    rng = np.random.default_rng(count)
    return (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)


@pytest.mark.parametrize("bits", [0, 1, 16, 32])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_dac_round_trips_values_by_index_and_range(count, bits):
    values = generate_skewed_values(count, bits)
    encoded = dac.encode(values)
    reader = dac.Reader(lambda offset, n_words: encoded[offset : offset + n_words])
    assert [reader[i] for i in range(0, len(reader), 7)] == values[::7].tolist()
    for start, stop in [(0, count), (count, count), (count // 3, count // 2)]:
        assert reader.values(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        reader[count]


def test_dac_is_smaller_than_fixed_width_and_lookup_reads_few_words():
    values = generate_skewed_values(200_000, 16)
    read_sizes = []
    encoded = dac.encode(values)
    reader = dac.Reader(
        lambda offset, n_words: read_sizes.append(n_words)
        or encoded[offset : offset + n_words]
    )
    read_sizes.clear()
    assert reader[int(values.argmax())] == values.max()
    assert sum(read_sizes) <= 10 * len(dac.find_optimal_widths(values))
    assert encoded.nbytes < values.astype(np.uint16).nbytes * 3 / 4


def test_edge_case_rows_round_trip_in_order_after_task_retries(
    spark, tmp_path, monkeypatch
):
    def write_and_fail_first_attempt(batches, **kwargs):
        yield from token_files._write_files(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_files, "_write_files", write_and_fail_first_attempt)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(i, i) for i in range(60)),
    ]
    rows = [*enumerate(texts, -5), (None, "no id"), (-2, "one"), (-2, "tie")]
    folder = Folder(spark, tmp_path / "a b")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        write_token_files(
            with_conflicting_columns(documents(spark, rows)),
            folder,
            BYTE_TOKENIZER,
            50256,
            500,
        )

    actual = read_token_files(folder).sort("start").collect()
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer(BYTE_TOKENIZER))
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 50256])
        for doc_id, text in rows
    ]
    assert to_multiset((row.doc_id, row.token_ids) for row in actual) == to_multiset(
        expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    all_tokens = [token for row in actual for token in row.token_ids]
    files = manifest(folder).collect()
    assert len(folder.names()) > 2 * len(files) > 10
    for entry in files:
        with open_token_file(f"{folder.uri}/{entry.file}") as file:
            assert (
                file.tokens[entry.n_tokens // 2]
                == all_tokens[entry.start + entry.n_tokens // 2]
            )


def test_s3a_scheme_is_converted_to_s3_for_arrow():
    # These are dummy paths.
    assert token_files._to_arrow_uri("s3a://example/tokens") == "s3://example/tokens"
    assert token_files._to_arrow_uri("hdfs:///s3a:/tokens") == "hdfs:///s3a:/tokens"


def test_empty_input_writes_corpus_that_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    write_token_files(documents(spark, []), folder, BYTE_TOKENIZER)
    assert read_token_files(folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "more")]), folder, BYTE_TOKENIZER)
