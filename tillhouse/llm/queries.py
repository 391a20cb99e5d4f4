"""Run each corpus operator on a full table in a data directory, with production settings and auditable output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.documents import text_or_empty, with_struct_fields, split_words
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.mixing import Recipe, mix_sources
from tillhouse.llm.quality_rules import score_quality
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_strings
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.sources.tables import ParquetTables
from tillhouse.storage.scratch import get_checkpoint_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LENGTH = 4096

# Upweight curated sources and non-English languages relative to their share of the crawl.
TRAINING_MIX = Recipe(
    domain_of={
        **dict.fromkeys(["src1", "src2"], "encyclopedia"),
        **dict.fromkeys(["src3", "src4", "src5"], "books"),
        **dict.fromkeys(["src6", "src7", "src8", "src9"], "news"),
    },
    other_domain="web",
    domain_weights={"web": 0.55, "news": 0.15, "books": 0.15, "encyclopedia": 0.15},
    lang_weights={"en": 10, "de": 4, "fr": 3, "es": 3},
    budget_share=0.8,
    max_epochs=2,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return ParquetTables(spark, data_dir).read(name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the ids are held out of training for evaluation."""
    documents = read_table(spark, data_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores_df = score_toxicity(documents, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "offending"
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses and keeps when strings of 100 bytes may occur only once."""
    return remove_repeated_strings(read_table(spark, data_dir)).select(
        "doc_id",
        _byte_count(),
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir), BYTE_TOKENIZER, packed=True, decoded=True
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicate_groups(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text signals, its quality score and whether it passes the filter."""
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(read_table(spark, data_dir)).select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled into ``TRAINING_MIX``."""
    mixed_df = mix_sources(read_table(spark, data_dir), TRAINING_MIX)
    return mixed_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each embedding, based on cosine similarity."""
    components_df = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and a checksum of the ids read back."""
    folder = get_checkpoint_folder(spark).child_until_exit("tokens")
    write_token_files(read_table(spark, data_dir), folder, BYTE_TOKENIZER)
    tokens_df = read_token_files(folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a hash of its remaining words."""
    deduplicated_df = remove_repeated_windows(read_table(spark, data_dir))
    return with_struct_fields(
        deduplicated_df, F.struct(split_words(F.col("kept_text")).alias("kept_words"))
    ).select(
        "doc_id",
        (F.size("kept_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept_words"), 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length."""
    counts_df = count_tokens(read_table(spark, data_dir), PIECE_TOKENIZER)
    return counts_df.select(
        "doc_id",
        _byte_count(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def _byte_count() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
