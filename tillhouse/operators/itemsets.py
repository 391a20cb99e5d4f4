"""Mine frequent itemsets of any size by extending them one item at a time."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import optimizer_barrier, lookup_join, union_all
from tillhouse.operators.pairs import BLOCK_SIZE, count_pairs, generate_basket_pairs
from tillhouse.storage.scratch import materialize, materialize_with_metrics


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ascending ``items`` and ``baskets`` count of each itemset in at least ``min_support`` baskets.

    ``basket_items`` holds distinct (``basket``, ``item``) rows. An *occurrence* consists of a frequent
    ``prefix``, a ``baskets`` count, and the ``tail`` of greater items in those baskets that extend it to
    another frequent itemset. Only occurrences are carried to the next level, and identical ones are merged.

    MLlib's FP-growth needs all baskets of a popular item in one task's memory. Here every step is an
    aggregation or a join, which Spark can distribute and spill. No basket is ever collected: pairs are
    counted tile by tile, and the initial tails hold only items that are frequent together with their prefix.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    item_counts = materialize(item_counts.filter(F.col("baskets") >= min_support))
    levels = [item_counts.select(F.array("item").alias("items"), "baskets")]
    frequent_items = materialize(
        lookup_join(basket_items, item_counts.select("item"), "item", "left_semi")
    )
    pairs = materialize(count_pairs(frequent_items, min_support, block_size))
    levels.append(
        pairs.selectExpr("array(item_a, item_b) AS items", "together AS baskets")
    )

    paired_items = lookup_join(
        frequent_items,
        pairs.selectExpr("explode(array(item_a, item_b)) AS item").distinct(),
        "item",
        "left_semi",
    )
    occurrences = (
        lookup_join(
            generate_basket_pairs(paired_items, block_size),
            pairs,
            ["item_a", "item_b"],
            "left_semi",
        )
        .repartition("basket", "item_a")
        .groupBy("basket", "item_a")
        .agg(F.sort_array(F.collect_list("item_b")).alias("tail"))
        .selectExpr("array(item_a) AS prefix", "tail", "1L AS baskets")
    )
    for size in count(3):
        extended = _extend_prefixes(
            materialize(
                _sum_baskets(occurrences.filter("size(tail) > 1"), "prefix", "tail")
            )
        )
        candidates = _sum_baskets(
            extended.withColumn("item", F.explode("tail")), "prefix", "item"
        )
        frequent_itemsets, metrics = materialize_with_metrics(
            candidates.filter(F.col("baskets") >= min_support), sets="count(*)"
        )
        levels.append(
            frequent_itemsets.selectExpr(
                "array_append(prefix, item) AS items", "baskets"
            )
        )
        # Apriori property: a frequent itemset with one more item needs size + 1 frequent subsets of this size.
        if metrics["sets"] <= size:
            return union_all(levels)
        extensions = frequent_itemsets.groupBy("prefix").agg(
            F.sort_array(F.collect_list("item")).alias("extensions")
        )
        occurrences = (
            lookup_join(
                extended.filter("size(tail) > 1"), extensions, "prefix", "inner"
            )
            .withColumn("tail", F.array_intersect("extensions", "tail"))
            .select("prefix", "baskets", optimizer_barrier("tail"))
        )


def _sum_baskets(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last, using the items after it as the new tail."""
    return occurrences.selectExpr(
        "*", "posexplode(slice(tail, 1, size(tail) - 1)) AS (position, item)"
    ).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, position + 2, size(tail)) AS tail",
        "baskets",
    )
