"""End-to-end tests for the corpus pipeline, from raw documents to token IDs."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from tillhouse.llm.pieces import read_tokenizer
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.runtime import materialize_to_storage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark):
    shared_passage = generate_sentences(100, 6)
    unique_prefix = generate_sentences(101, 20)
    clean_texts = {doc_id: generate_sentences(doc_id, 10) for doc_id in range(40)}
    clean_texts |= {
        40: f"{generate_sentences(40, 20)}\n{shared_passage}",
        41: f"{unique_prefix} {shared_passage}",
    }
    clean_texts |= {
        None: generate_sentences(42, 10),
        43: generate_sentences(43, 5000),
        44: shared_passage,
    }
    duplicates = [
        (0, clean_texts[0]),
        (50, clean_texts[1]),
        (51, f"{clean_texts[2]} One more."),
    ]
    low_quality_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "spam " * 99,
                generate_sentences(102, 9).replace(" ", "$$$ "),
            ],
            60,
        )
    ]
    rows = [*clean_texts.items(), *duplicates, *low_quality_rows]
    languages = ["en", None]
    sources = ["src0", "src1", None]
    rows = [
        (*row, languages[i % 2], sources[i % 3], len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    docs = corpus_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "kept",
        "n_removed",
        "kept_text",
        "epoch",
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus_df.dtypes
        docs = materialize_to_storage(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, deduped, trimmed, mixed, encoded = stage_outputs

    assert to_multiset(row[:2] for row in filtered) == to_multiset(
        [*clean_texts.items(), *duplicates]
    )
    assert to_multiset(row[:2] for row in deduped) == to_multiset(clean_texts.items())
    expected_texts = {
        doc_id: text
        for doc_id, text in (clean_texts | {41: f"{unique_prefix} "}).items()
        if doc_id != 44
    }
    assert to_multiset((*row[:2], row.n_chars) for row in trimmed) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert set(to_multiset(mixed)) <= set(to_multiset(trimmed))
    assert max(to_multiset(mixed).values()) == 2
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer(BYTE_TOKENIZER))
    expected = [
        (row.doc_id, reference_tokenizer.encode(row.text).ids, True) for row in mixed
    ]
    assert to_multiset(
        (row.doc_id, row.token_ids, row.is_lossless) for row in encoded
    ) == to_multiset(expected)
    assert_columns_preserved(encoded)


def test_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
