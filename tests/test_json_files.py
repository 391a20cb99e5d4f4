"""Tests for reading a single JSON array in parallel. All documents, valid or malformed, are synthetic."""

import gzip
import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import FRIDAY, to_multiset, create_df, session_settings
from tillhouse.datasets import OUT_OF_STOCK
from tillhouse.sources import json_files
from tillhouse.sources.deliveries import discover_feeds
from tillhouse.sources.json_files import split_into_pages
from tillhouse.sources.stock_responses import build_response_feed
from tillhouse.storage.folders import Folder

# Values containing delimiters that could be mistaken for an array element boundary.
EDGE_CASE_VALUES = [
    "},{",
    '"},{"',
    "\\",
    '\\"},{]',
    "[[{",
    "é中},",
    [{"a": {}}, {"b": [{}, {}]}],
    {"c": {}, "d": 1},
    None,
    7,
]


def generate_json_array(seed, count, **json_kwargs):
    rng = random.Random(seed)

    def make_element(product_id):
        report = {
            "product_id": product_id,
            "note": rng.choice(EDGE_CASE_VALUES),
            "date": "2021-11-18",
        }
        return report if rng.random() < 0.8 else rng.choice(EDGE_CASE_VALUES)

    return json.dumps(
        [make_element(i) for i in range(count)],
        ensure_ascii=False,
        separators=(",", ":"),
        **json_kwargs,
    )


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    monkeypatch.setattr(json_files, "PIECES_PER_BLOCK", 2)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "499",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.mark.parametrize("indent", [None, 1])
def test_array_is_split_into_small_pages_across_partitions(
    spark, tmp_path, tiny_blocks, indent
):
    document = generate_json_array(0, 300, indent=indent)
    (tmp_path / "stock.json").write_text(document, encoding="utf-8")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    page_rows = (
        split_into_pages(spark, [str(tmp_path)], F.lit(FRIDAY))
        .sort("page_no")
        .collect()
    )
    pages = [json.loads(row.body) for row in page_rows]
    assert [element for page in pages for element in page] == json.loads(document)
    assert max(map(len, pages)) < 30


def test_file_feed_matches_response_feed_for_same_documents(
    spark, tmp_path, tiny_blocks
):
    rng = random.Random(1)
    two_elements = '{"product_id":1},{"product_id":2}'
    valid_docs = [generate_json_array(seed, 12) for seed in range(40)]
    mutated_docs = [
        text[: (pos := rng.randrange(len(text)))]
        + rng.choice('"\\[]{}, ')
        + text[pos + 1 :]
        for text in valid_docs
    ]
    edge_cases = [
        "[]",
        " ",
        "},",
        "[1]},",
        "<html>},{",
        '{"a":{},"b":{},"c":{}}',
        valid_docs[0][:-1],
        valid_docs[0] + valid_docs[1],
    ]
    edge_cases += [",", " ,,,", '"a,b,c,d"', '{"a,b,c":"d,e,f"}']
    bad_suffix_docs = [
        f"[{two_elements}{extra}{suffix}"
        for extra in ("", ",{}")
        for suffix in (",]", ",", ",,{}]", "]},", "],[{},{},{}]")
    ]
    bodies = {
        FRIDAY + timedelta(i): body
        for i, body in enumerate(
            [*valid_docs[:4], *mutated_docs, *edge_cases, *bad_suffix_docs]
        )
    }
    (tmp_path / "out_of_stock").mkdir()
    for run_date, body in bodies.items():
        (tmp_path / "out_of_stock" / f"{run_date}.json").write_text(
            body, encoding="utf-8"
        )

    (actual,) = discover_feeds(Folder(spark, tmp_path), [OUT_OF_STOCK])
    responses = [
        (i, run_date, 200, body) for i, (run_date, body) in enumerate(bodies.items())
    ]
    expected = build_response_feed(
        create_df(
            spark, responses, "response_id long, ds date, status int, body string"
        )
    )
    assert actual.dates == expected.dates
    assert to_multiset(actual.rows()) == to_multiset(expected.rows())
    reject_cols = ["ds", "element_no", "reason", "raw_text"]
    assert to_multiset(actual.rejects().select(reject_cols)) == to_multiset(
        expected.rejects().select(reject_cols)
    )
    assert to_multiset(
        actual.refused.select("ds", "verdict").distinct()
    ) == to_multiset(expected.refused.select("ds", "verdict"))


def test_compressed_file_is_split_and_empty_file_yields_no_pages(
    spark, tmp_path, tiny_blocks
):
    (tmp_path / "stock.json.gz").write_bytes(
        gzip.compress(b'[{"a":1},{"a":2},{"a":3}]')
    )
    (tmp_path / "empty.json").touch()
    pages_df = split_into_pages(spark, [str(tmp_path)], F.lit(FRIDAY))
    assert to_multiset(pages_df.select("page_no", "body")) == to_multiset(
        [(0, '[{"a":1},{"a":2}]'), (1, '[{"a":3}]')]
    )


def read_page_bodies(spark, folder, documents):
    """Write each document to a file and return the ordered page bodies for each one."""
    for i, document in enumerate(documents):
        (folder / str(i)).write_text(document, encoding="utf-8")
    pages = (
        split_into_pages(spark, [str(folder)], F.col("_metadata.file_name"))
        .sort("page_no")
        .collect()
    )
    return [
        [page.body for page in pages if page.ds == str(i)]
        for i in range(len(documents))
    ]


def test_array_is_split_regardless_of_formatting_or_element_type(
    spark, tmp_path, tiny_blocks
):
    comma_first = (
        "[ "
        + "\n, ".join(f'{{"product_id": {i}, "date": null}}' for i in range(60))
        + "\n]"
    )
    documents = [
        comma_first,
        json.dumps(list(range(60))),
        json.dumps([{"a": {}, "b": i} for i in range(60)]),
    ]
    for document, bodies in zip(
        documents, read_page_bodies(spark, tmp_path, documents), strict=True
    ):
        pages = [json.loads(body) for body in bodies]
        assert [element for page in pages for element in page] == json.loads(document)
        assert max(map(len, pages)) <= 2


def test_rejected_file_text_is_preserved_in_small_blocks(spark, tmp_path, tiny_blocks):
    elements = ",".join(f'{{"product_id":{i}}}' for i in range(30))
    documents = [
        f'{{"data":[{elements}]}}',
        f'[",{elements}]',
        f'[{{"}},{elements},{{"}}]',
    ]
    documents += [f"[[{elements}]", f"[]{elements}]", f"[{elements},"]
    for document, bodies in zip(
        documents, read_page_bodies(spark, tmp_path, documents), strict=True
    ):
        assert "".join(bodies) == document
        assert max(map(len, bodies)) < 60


def test_trailing_comma_is_detected_with_compression_or_byte_order_mark(
    spark, tmp_path
):
    (tmp_path / "stock.json.gz").write_bytes(gzip.compress(b"[{},{}],"))
    (tmp_path / "marked.json").write_text("[{},{}],", encoding="utf-8-sig")
    pages_df = split_into_pages(spark, [str(tmp_path)], F.lit(FRIDAY))
    assert to_multiset(pages_df.select("refusal", "body")) == to_multiset(
        [("broken_json", "[{},{}],")] * 2
    )
