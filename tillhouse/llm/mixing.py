"""Sampling a training mix from a corpus according to target weights for domains, languages and sources."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted
from tillhouse.llm.documents import document_key, text_or_empty, split_words
from tillhouse.llm.runtime import materialize_to_storage, working_tables
from tillhouse.operators.frames import lookup_join

LEVEL_COLUMNS = ["domain", "lang", "source"]

_RESULT_COLUMNS = ["domain", "n_tokens", "epoch", "draw"]


@dataclass(frozen=True)
class Recipe:
    """Sampling configuration for the domain > language > source hierarchy, with weights relative to siblings.

    ``domain_of`` maps each source to its domain. Unlisted and null names have weight 1, and weight 0 excludes a branch.
    The target size is ``budget`` tokens if set, otherwise ``budget_share`` of the corpus's tokens. No document is
    sampled more than ``max_epochs`` times.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = chain(
            *(weights.values() for weights in self.weights),
            [self.budget or 0, self.budget_share],
        )
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights and budgets must be finite and not negative, and max_epochs at least 1"
            )

    @property
    def weights(self) -> list[Mapping[str, float]]:
        """The weights for each level, in ``LEVEL_COLUMNS`` order."""
        return [self.domain_weights, self.lang_weights, self.source_weights]


def mix_sources(
    documents: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Sample documents (``doc_id``, ``text``, ``lang``, ``source``), returning one row per occurrence in the mix.

    Each leaf of the hierarchy gets the token budget given by ``compute_leaf_budgets``. Its documents are taken epoch
    by epoch, each epoch in its own seeded random order, up to the document boundary closest to the budget. Adds
    ``domain``, ``n_tokens``, ``epoch`` (zero-based) and ``draw`` (the sort key within an epoch).

    ``token_count`` is a document's length and defaults to its word count. Documents are never truncated, and those
    with no tokens, such as null or empty texts, are never sampled. A null language or source is treated as its own
    category, and ids may be null. Rows with the same id and text have the same ``draw``, so they are included or
    excluded together. Existing columns with the same names as the result columns are replaced. Empty input returns an
    empty result. The result does not depend on input order or partitioning.
    """
    input_columns = [
        name for name in documents.columns if name.lower() not in _RESULT_COLUMNS
    ]
    rows = documents.select(
        F.struct(*map(quoted, input_columns)).alias("row"),
        *_sampling_columns(recipe, token_count),
    )
    with working_tables(documents.sparkSession) as store:
        doc_lengths = store(rows.drop("row")).filter("n_tokens > 0")
        budgets = _allocate_budgets(doc_lengths, recipe).withColumn(
            "leaf", F.struct(*LEVEL_COLUMNS)
        )
        budgets = budgets.selectExpr(
            "leaf",
            "documents",
            "budget DIV supply AS epochs",
            "budget % supply AS rest",
        )
        cutoffs = materialize_to_storage(
            _with_sampling_cutoffs(store(budgets), doc_lengths, recipe)
        )

    in_partial_epoch = F.coalesce(
        _sampling_hash(recipe, F.col("epochs")) <= F.col("last_draw"), F.lit(False)
    )
    num_copies = (F.col("epochs") + in_partial_epoch.cast("int")).cast("int")
    lengths_by_epoch = F.filter(
        F.array_repeat("n_tokens", num_copies), lambda length: length > 0
    )
    sampled = lookup_join(rows, cutoffs, "leaf", "inner").select(
        "row",
        "leaf",
        "identity",
        F.posexplode(lengths_by_epoch).alias("epoch", "n_tokens"),
    )
    draw = _sampling_hash(recipe, F.col("epoch")).alias("draw")
    return sampled.select(
        *(F.col("row")[name].alias(name) for name in input_columns),
        "leaf.domain",
        "n_tokens",
        "epoch",
        draw,
    )


def compute_leaf_budgets(
    documents: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return the ``documents`` count, available tokens (``supply``) and ``budget`` per domain, language and source.

    A node's budget is split among its children by weight. Any amount a child cannot supply within ``max_epochs`` is
    redistributed to its siblings by weight, and to its parent's siblings only once they are all exhausted.
    If the whole corpus is too small, every leaf is allocated its full capacity.
    """
    return _allocate_budgets(
        documents.select(*_sampling_columns(recipe, token_count)).filter(
            "n_tokens > 0"
        ),
        recipe,
    )


def _sampling_columns(recipe: Recipe, token_count: Column | None) -> list[Column]:
    domain = _lookup_or_default(recipe.domain_of, "source", recipe.other_domain).alias(
        "domain"
    )
    token_count = (
        F.size(split_words(text_or_empty())) if token_count is None else token_count
    )
    return [
        F.struct(domain, "lang", "source").alias("leaf"),
        F.xxhash64(*document_key()).alias("identity"),
        token_count.cast("bigint").alias("n_tokens"),
    ]


def _lookup_or_default(mapping: Mapping, key_column: str, default: object) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(
        F.try_element_at(lookup_map, F.col(key_column).cast("string")), F.lit(default)
    )


def _sampling_hash(recipe: Recipe, epoch: Column) -> Column:
    return F.xxhash64(F.lit(recipe.seed), epoch.cast("bigint"), "identity")


def _allocate_budgets(doc_lengths: DataFrame, recipe: Recipe) -> DataFrame:
    leaves = doc_lengths.groupBy("leaf").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("supply")
    )
    leaves = leaves.select("leaf.*", "documents", "supply")
    weights = F.array(
        *(
            _lookup_or_default(mapping, level, 1.0)
            for mapping, level in zip(recipe.weights, LEVEL_COLUMNS, strict=True)
        )
    )
    capacity = F.when(
        F.array_min(weights) > 0, F.col("supply") * recipe.max_epochs
    ).otherwise(0)
    path = F.array(*(F.col(level).cast("string") for level in LEVEL_COLUMNS))
    leaves = materialize_to_storage(
        leaves.withColumns({"node": path, "weights": weights, "capacity": capacity})
    )

    total = recipe.budget
    if total is None:
        total = recipe.budget_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    budgets = None
    for depth in range(len(LEVEL_COLUMNS)):
        children = leaves.filter("capacity > 0").groupBy(
            F.slice("node", 1, depth + 1).alias("child")
        )
        children = children.agg(
            F.sum("capacity").alias("capacity"),
            F.max(F.col("weights")[depth]).alias("weight"),
        )
        children = children.withColumn("node", F.slice("child", 1, depth))
        children = (
            lookup_join(children, budgets, "node")
            if depth
            else children.withColumn("budget", F.lit(float(total)))
        )
        budgets = _allocate_to_children(children)
    budget = F.coalesce(F.round("budget").cast("bigint"), F.lit(0)).alias("budget")
    return leaves.join(budgets, "node", "left").select(
        *LEVEL_COLUMNS, "documents", "supply", budget
    )


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split the ``budget`` of each ``node`` among its children by weight, capped at capacity (water-filling).

    Children saturate in order of capacity per unit weight. Each candidate rate assumes that the preceding children are
    saturated and the others share the remaining budget. The correct rate per unit weight is the largest candidate.
    """
    window = Window.partitionBy("node")
    saturation_order = [F.col("capacity") / F.col("weight"), F.col("child")]
    preceding_capacity = F.sum("capacity").over(
        window.orderBy(*saturation_order)
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        window.orderBy(*(key.desc() for key in saturation_order))
    )
    candidate_rates = children.withColumn(
        "per_weight", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    allocation = F.least(
        F.col("capacity").cast("double"),
        F.col("weight") * F.max("per_weight").over(window),
    )
    return candidate_rates.withColumn("budget", allocation).select(
        F.col("child").alias("node"), "budget"
    )


def _with_sampling_cutoffs(
    budgets: DataFrame, doc_lengths: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return each ``leaf`` with its full ``epochs`` and the hash cutoff (``last_draw``) for its partial epoch, if any.

    To avoid sorting a whole leaf, token counts for its n documents are summed over about sqrt(n) hash ranges, and only
    the range where the budget runs out is sorted.
    """
    range_bits = F.ceil(F.log2(F.col("documents") + 1) / 2).cast("int")
    hashed = lookup_join(
        doc_lengths,
        budgets.filter("rest > 0").withColumn("shift", 64 - range_bits),
        "leaf",
        "inner",
    )
    hashed = hashed.withColumn("draw", _sampling_hash(recipe, F.col("epochs")))
    hashed = hashed.withColumn("range", F.expr("shiftright(draw, shift)"))

    n_tokens = F.col("n_tokens")
    window = Window.partitionBy("leaf").orderBy("draw")
    running_total = F.sum(n_tokens).over(window)
    ranges = hashed.groupBy("leaf", "rest", "range").agg(
        F.sum(n_tokens).alias("n_tokens"), F.max("draw").alias("draw")
    )
    ranges = ranges.withColumns(
        {"before": running_total - n_tokens, "previous": F.lag("draw").over(window)}
    )
    cutoff_ranges = ranges.filter("before < rest AND rest <= before + n_tokens")

    draws = lookup_join(
        hashed,
        cutoff_ranges.select("leaf", "range", "before", "previous"),
        ["leaf", "range"],
        "inner",
    )
    draws = draws.groupBy("leaf", "rest", "before", "previous", "draw").agg(
        F.sum(n_tokens).alias("n_tokens")
    )
    draws = draws.withColumn(
        "is_used", 2 * (F.col("before") + running_total) - n_tokens <= 2 * F.col("rest")
    )
    cutoffs = draws.groupBy("leaf").agg(
        F.max(F.expr("if(is_used, draw, previous)")).alias("last_draw")
    )
    return budgets.join(cutoffs, "leaf", "left").select("leaf", "epochs", "last_draw")
