"""Score document toxicity and identify offending sentences using document-level labels."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.totals import sum_columns
from tillhouse.llm.arrays import (
    flat_bytes,
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
)
from tillhouse.llm.documents import text_or_empty, with_struct_fields
from tillhouse.llm.noisy_or import (
    CueMatches,
    LabelledTexts,
    NoisyOr,
    SentenceBatch,
    fit_noisy_or,
    find_sentence_offsets,
)
from tillhouse.llm.runtime import make_arrow_udf, map_batches, working_tables

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "score double, predicted int, offending array<struct<start: bigint, sentence: string, score: double>>"

# Feature selection: the per-document cap on a feature's count, and the minimum number of toxic documents containing it.
_COUNTED_USES, _MIN_TOXIC_DOCUMENTS = 4, 3


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_cues: int = 20_000,
    max_hits: int = 4_000_000,
) -> NoisyOr:
    """Fit the sentence-level model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training samples up to ``max_documents`` distinct texts. Spark counts their words and stems, and those significantly
    associated with the toxic label become features (cues). If more than ``max_cues`` qualify, the strongest are kept
    and a warning is logged. With at most ``max_hits`` cue occurrences, the fit runs on the driver. Otherwise executors
    compute the gradient at each step, which is slower but yields the same model up to rounding error.

    Other label values, null IDs and IDs without a document are ignored. An ID with both labels is treated as toxic.
    If an ID has multiple texts, the one with the highest hash is used. Identical texts are deduplicated and labelled
    toxic if at least half of the copies are. If either class is missing, the model has no cues and a constant score.
    """
    with working_tables(documents.sparkSession) as materialize:
        sample = materialize(_sample_distinct_texts(documents, labels, max_documents))
        cues, hit_count = _select_top_features(sample, max_cues)
        output_schema = "doc_id bigint, is_toxic boolean, words bigint, sentences array<int>, cues array<int>"
        bags = map_batches(
            sample, partial(_extract_feature_hits, cues=cues), output_schema
        )
        if hit_count > max_hits:
            return fit_noisy_or(cues, partial(_sum_gradients, materialize(bags)))
        arrow_table = bags.toArrow().sort_by("doc_id")
    columns = {
        name: arrow_table[name].combine_chunks() for name in arrow_table.column_names
    }
    return fit_noisy_or(cues, _to_labelled_texts(pa.record_batch(columns)).gradient)


def score_toxicity(
    documents: DataFrame, model: NoisyOr, threshold: float = 0.3
) -> DataFrame:
    """Add the following columns, computed independently from each document's full text:

    - ``score``: the probability that the document is toxic;
    - ``predicted``: 1 if the score is at least ``threshold``, otherwise 0;
    - ``offending``: the sentences that reach the threshold, each with its UTF-8 byte offset (``start``) and score.
      If the document reaches the threshold but no single sentence does, the highest-scoring sentence is reported.

    Null or empty text gets the model's minimum score and no sentences. No shuffle is required. Duplicate rows get the
    same result, and empty input produces empty output. Existing columns with these names are overwritten.
    """
    spark = documents.sparkSession
    score_batch = partial(
        _score_texts, model=spark.sparkContext.broadcast(model), threshold=threshold
    )
    return with_struct_fields(
        documents, make_arrow_udf(spark, score_batch, _RESULT_SCHEMA)(_valid_text())
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _sample_distinct_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample distinct labelled texts, keyed by minimum ID. Sampling on hashes avoids shuffling unselected texts."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    texts = documents.select("doc_id", _valid_text().alias("text"))
    hashes = (
        texts.groupBy("doc_id")
        .agg(F.max(F.xxhash64("text")).alias("text_hash"))
        .join(labels_by_id, "doc_id")
    )
    labels_by_hash = hashes.groupBy("text_hash").agg(
        F.expr("min(doc_id) AS doc_id"), F.expr("avg(toxic) >= 0.5 AS is_toxic")
    )
    sampled_labels = labels_by_hash.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        "xxhash64(text) = text_hash"
    )
    return labelled_texts.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))


def _select_top_features(sample: DataFrame, max_cues: int) -> tuple[np.ndarray, int]:
    """Select toxicity features with a likelihood-ratio test. Return the sorted features and their total hit count."""
    doc_count, toxic_count = sample.agg(F.count("*"), F.count_if("is_toxic")).first()
    if not 0 < toxic_count < doc_count:
        return np.zeros(0, np.int64), 0
    count_columns = ["toxic_documents", "toxic_uses", "uses", "hits"]
    partial_counts = map_batches(
        sample,
        _count_features,
        ", ".join(f"{name} bigint" for name in ("feature", *count_columns)),
    )
    counts = partial_counts.groupBy("feature").agg(*sum_columns(*count_columns))
    llr = _log_likelihood_ratio(
        F.col("toxic_uses"), F.col("uses"), toxic_count / doc_count
    )
    candidates = counts.filter(
        f"2 * toxic_uses > uses AND toxic_documents >= {_MIN_TOXIC_DOCUMENTS}"
    )
    exceeds_base_rate = F.col("toxic_uses") * doc_count > F.col("uses") * toxic_count
    # Scale the threshold with sample size, since larger samples have more features that match the labels by chance.
    significant_features = candidates.filter(
        exceeds_base_rate & (llr >= 1.5 * math.log(doc_count))
    )
    top_features = (
        significant_features.orderBy(llr.desc(), "feature")
        .limit(max_cues + 1)
        .select("feature", "hits")
        .collect()
    )
    if len(top_features) > max_cues:
        log.warning(
            "more than %d words and stems go with the toxic label; raise max_cues to use them all",
            max_cues,
        )
    features, hit_counts = np.array(top_features[:max_cues], np.int64).reshape(-1, 2).T
    return np.sort(features), int(hit_counts.sum())


def _log_likelihood_ratio(
    toxic_count: Column, total_count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a feature's observed toxic rate against ``base_rate``."""
    outcomes = ((toxic_count, base_rate), (total_count - toxic_count, 1 - base_rate))
    return sum(
        F.when(
            count > 0, count * F.ln(count / (total_count * expected_rate))
        ).otherwise(0)
        for count, expected_rate in outcomes
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        doc_indices, features, hit_counts = SentenceBatch(
            batch["text"]
        ).feature_counts()
        is_toxic, capped_counts = batch["is_toxic"].to_numpy(zero_copy_only=False)[
            doc_indices
        ], np.minimum(hit_counts, _COUNTED_USES)
        features, feature_indices = np.unique(features, return_inverse=True)
        yield features, *(
            np.bincount(feature_indices, weights)
            for weights in (
                is_toxic,
                is_toxic * capped_counts,
                capped_counts,
                hit_counts,
            )
        )


def _extract_feature_hits(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator:
    for batch in batches:
        sentences = SentenceBatch(batch["text"])
        hits = sentences.hits(cues)
        offsets = np.searchsorted(hits.text, np.arange(len(batch) + 1))
        list_columns = list_array(hits.sentence, offsets), list_array(hits.cue, offsets)
        yield batch["doc_id"], batch["is_toxic"], sentences.word_counts, *list_columns


def _to_labelled_texts(bags: pa.RecordBatch) -> LabelledTexts:
    sentences, offsets = flatten_lists(bags["sentences"])
    hits = CueMatches(
        offsets_to_parent_indices(offsets),
        sentences.to_numpy(),
        bags["cues"].flatten().to_numpy(),
    )
    return LabelledTexts(
        hits, bags["words"].to_numpy(), bags["is_toxic"].to_numpy(zero_copy_only=False)
    )


def _sum_gradients(bags: DataFrame, parameters: np.ndarray) -> np.ndarray:
    partition_gradients = map_batches(
        bags,
        partial(_compute_partition_gradient, parameters=parameters),
        "gradient binary",
    ).collect()
    return np.sum([np.frombuffer(row.gradient) for row in partition_gradients], axis=0)


def _compute_partition_gradient(
    batches: Iterator[pa.RecordBatch], parameters: np.ndarray
) -> Iterator:
    gradient = sum(
        (_to_labelled_texts(batch).gradient(parameters) for batch in batches),
        np.zeros_like(parameters),
    )
    yield ([gradient.tobytes()],)


def _score_texts(texts: pa.Array, model: Broadcast, threshold: float) -> tuple:
    doc_scores, doc_indices, sentence_indices, sentence_scores = model.value.score(
        texts
    )
    max_sentence_scores = np.zeros(len(texts))
    np.maximum.at(max_sentence_scores, doc_indices, sentence_scores)
    is_offending = (doc_scores[doc_indices] >= threshold) & (
        sentence_scores >= np.minimum(threshold, max_sentence_scores[doc_indices])
    )

    data, doc_offsets = flat_bytes(texts)
    sentence_offsets = find_sentence_offsets(data, doc_offsets)
    sentence_indices = sentence_indices + np.searchsorted(
        sentence_offsets, doc_offsets[doc_indices]
    )
    offending_sentences = [[] for _ in doc_scores]
    for doc_index, sentence_index, score in zip(
        doc_indices[is_offending],
        sentence_indices[is_offending],
        sentence_scores[is_offending],
        strict=True,
    ):
        sentence = (
            data[
                sentence_offsets[sentence_index] : sentence_offsets[sentence_index + 1]
            ]
            .tobytes()
            .lstrip()
        )
        offending_sentences[doc_index].append(
            (
                sentence_offsets[sentence_index + 1]
                - len(sentence)
                - doc_offsets[doc_index],
                sentence.rstrip().decode(),
                score,
            )
        )
    return doc_scores, (doc_scores >= threshold).astype(np.int32), offending_sentences
