"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema.
Empty input yields empty output. See ``tillhouse.llm.documents`` for how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.documents import WORD_PATTERN
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.quality_rules import filter_by_quality
from tillhouse.llm.queries import BYTE_TOKENIZER, TRAINING_MIX, read_table
from tillhouse.llm.runtime import materialize_to_storage, working_tables
from tillhouse.llm.suffix_dedup import remove_repeated_strings


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier substrings of at least 100 bytes. Drop a document if this leaves it with no words."""
    deduped_df = remove_repeated_strings(
        _select_with_row_struct(docs, "doc_id", "text")
    )
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter(
        is_unchanged | F.col("kept_text").rlike(WORD_PATTERN)
    )
    return retained_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights, emitting a row each time a document is sampled."""
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "lang", "source"), TRAINING_MIX
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``is_lossless``."""
    encoded_df = encode_documents(docs, BYTE_TOKENIZER, decoded=True)
    is_lossless = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumn("is_lossless", is_lossless).drop(
        "text", "decoded_text"
    )


STAGES = [
    ("quality_rules", keep_good),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", draw_training_mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_storage(final_stage(spark, docs, sf_dir))


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus a ``row`` struct of all columns, so operator output cannot overwrite them."""
    return docs.select(*required_cols, F.struct("*").alias("row"))
