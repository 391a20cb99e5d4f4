"""Judging documents by rules that vote, and are weighed by how accurate the corpus shows them to be.

A document need not pass every rule. All work on the texts is done by built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    filter_by_document_keys,
    text_or_empty,
    join_document_results,
)
from tillhouse.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tillhouse.llm.runtime import materialize_to_storage
from tillhouse.llm.text_signals import compute_text_signals

# The model is fitted to a count for each pattern of votes, of which there are at most 3 to the power of this.
MAX_RULES = 12

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """Votes good if ``measure`` is within ``usual``, and bad if it is outside ``tolerable``. Otherwise it abstains.

    The measure is SQL on the columns of ``text_signals``. Both ranges include their ends, and null abstains.
    ``faults`` names the kinds of bad document that the rule is meant to notice.
    """

    name: str
    faults: tuple[str, ...]
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


CLUTTER = ("clutter",)
SHOUTING = ("shouting",)
REPETITION = ("repetition",)

PROSE_RULES = (
    Rule("symbols", CLUTTER, "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule(
        "letter_words",
        CLUTTER,
        "try_divide(n_letter_words, n_words)",
        (0.95, 1),
        (0.8, 1),
    ),
    Rule("word_length", CLUTTER, "try_divide(word_chars, n_words)", (4, 7), (2.5, 12)),
    Rule(
        "non_letters",
        CLUTTER + SHOUTING,
        "try_divide(n_non_letters, word_chars)",
        (0, 0.08),
        (0, 0.2),
    ),
    Rule(
        "capitals", SHOUTING, "try_divide(n_capitals, word_chars)", (0, 0.1), (0, 0.3)
    ),
    Rule(
        "sentence_length",
        SHOUTING + REPETITION,
        "n_words / greatest(n_sentences, 1)",
        (5, 30),
        (2, 80),
    ),
    Rule(
        "vocabulary",
        REPETITION,
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.85, 1),
        (0.7, 1),
    ),
    Rule(
        "echoes", REPETITION, "try_divide(n_echo_words, n_words)", (0, 0.05), (0, 0.2)
    ),
    Rule(
        "repeated_lines",
        REPETITION,
        "try_divide(n_dup_lines, n_lines - 1)",
        (0, 0.1),
        (0, 0.5),
    ),
    Rule(
        "repeated_words",
        REPETITION,
        "try_divide(n_repeat_words, n_words)",
        (0, 0.05),
        (0, 0.25),
    ),
)


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = PROSE_RULES, min_quality: float = 0.5
) -> DataFrame:
    """The documents with the counts of ``text_signals`` and:

    - ``votes``: each rule's vote, 1 for good, -1 for bad and 0 for none;
    - ``quality``: the probability that the document is good, by a model fitted to the votes on all documents;
    - ``base_failed``: whether it has under 20 words, or over 30% of them repeated;
    - ``kept``: whether it passes that base and has at least ``min_quality``.

    A null or empty text has no words, so it fails the base. Texts of any length are read whole. Repeated rows count
    once in the fit and get the same verdict. Null ids and clashing columns are treated as ``llm.documents`` says.
    No rows give no rows.
    """
    verdicts = _apply_quality_rules(documents, rules, min_quality)
    return join_document_results(
        documents, verdicts, F.struct(*verdicts.drop(*DOC_KEY_COLUMNS).columns)
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = PROSE_RULES, min_quality: float = 0.5
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    return filter_by_document_keys(
        documents,
        _apply_quality_rules(documents, rules, min_quality)
        .filter("kept")
        .select(DOC_KEY_COLUMNS),
    )


def fit_rules(votes: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> LabelModel:
    """The accuracy of each rule, from the column ``votes`` that ``judge_quality`` gives."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    patterns = votes.groupBy("votes").count().collect()
    return fit_label_model(
        {tuple(pattern): count for pattern, count in patterns},
        [rule.faults for rule in rules],
    )


def _apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule], min_quality: float
) -> DataFrame:
    signals = materialize_to_storage(
        documents.select(
            *document_key(), F.inline(F.array(compute_text_signals(text_or_empty())))
        ).distinct()
    )
    voted = signals.withColumn(
        "votes", F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    )
    model = fit_rules(voted, rules)
    judged = voted.withColumns(
        {
            "quality": _quality_posterior(model, rules),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def _quality_posterior(model: LabelModel, rules: Sequence[Rule]) -> Column:
    """The model's posterior for the good class."""
    places = [F.col("votes")[rule.name] - BAD for rule in rules]
    joint = [
        math.prod(
            (
                F.lit(chances)[place]
                for chances, place in zip(by_rule, places, strict=True)
            ),
            start=share,
        )
        for share, by_rule in zip(
            model.shares.tolist(), model.vote_chances.tolist(), strict=True
        )
    ]
    return joint[0] / sum(joint)
