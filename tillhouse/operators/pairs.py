"""Exact co-occurrence counts for item pairs in baskets of any size.

Baskets produce far more pairs than they have items, and most pairs occur once, so pairs are shuffled before they are
aggregated. The pair count, known in advance from the basket sizes, sets the parallelism for generating and counting them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import (
    lookup_join,
    observe_metrics,
    streamed_lookup_join,
)
from tillhouse.operators.partitions import estimate_num_partitions
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Larger baskets are split into blocks of roughly this many items. A task pairs at most two blocks at a time.
BLOCK_SIZE = 512

# Memory per pair during the shuffle write, as a fraction of its memory during aggregation.
_STREAMED_FRACTION = 1 / 4
_PAIRS_IN_BASKET = "double(size) * (size - 1) / 2"


@dataclass(frozen=True)
class BasketStats:
    """The ``large`` baskets with their ``size``, plus counts of basket items, baskets, and pairs in small baskets."""

    large: DataFrame
    members: int
    baskets: int
    small_pairs: float


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that occur in at least ``min_support`` baskets.

    ``basket_items`` holds distinct (``basket``, ``item``) rows and is scanned several times. Each pair
    includes the number of baskets containing both items (``together``) and each item (``baskets_a``,
    ``baskets_b``), the ``confidence`` of b given a, and the ``lift`` relative to independence.
    """
    item_counts, observation = observe_metrics(
        basket_items.groupBy("item").count(), members="coalesce(sum(count), 0)"
    )
    item_counts = materialize(item_counts.filter(F.col("count") >= min_support))
    frequent_items = (
        streamed_lookup_join(basket_items, item_counts, "item")
        .filter("count IS NOT NULL")
        .drop("count")
    )
    frequent_items, stats = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(frequent_items),
        lambda: _compute_basket_stats(
            basket_items, observation.get["members"], block_size
        ),
    )
    pairs = count_pairs(frequent_items, min_support, block_size, stats)
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "together",
        "baskets_a",
        "baskets_b",
        "together / baskets_a AS confidence",
        f"double(together) * {stats.baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def count_pairs(
    basket_items: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    stats: BasketStats | None = None,
) -> DataFrame:
    """Return ``item_a``, ``item_b`` and ``together`` for pairs meeting ``min_support``, without expanding huge baskets.

    Full expansion is quadratic, and nearly all the resulting pairs occur nowhere else. Instead, each
    item defers its ``min_support - 1`` largest baskets above ``block_size``. A frequent pair is still
    generated from its smallest shared basket, which neither item can have deferred. Only the
    generated pairs are then looked up in the deferred baskets.

    ``stats`` only affects performance, so it may be computed before rare items are filtered from ``basket_items``.
    """
    spark = basket_items.sparkSession
    stats = stats or _compute_basket_stats(
        basket_items, basket_items.count(), block_size
    )
    large_basket_items = materialize(
        lookup_join(basket_items, stats.large, "basket", "inner")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    deferred = materialize(
        large_basket_items.withColumn("place", size_rank).filter(
            F.col("place") < min_support
        )
    )

    remaining_large = large_basket_items.join(
        deferred, ["basket", "item"], "left_anti"
    ).drop("size")
    remaining = lookup_join(
        basket_items, stats.large, "basket", "left_anti"
    ).unionByName(remaining_large)
    remaining_sizes, metrics = materialize_with_metrics(
        _compute_basket_sizes(remaining_large),
        pairs=f"coalesce(sum({_PAIRS_IN_BASKET}), 0)",
    )
    total_pairs = stats.small_pairs + metrics["pairs"]

    num_partitions = estimate_num_partitions(
        spark, max(stats.members, _STREAMED_FRACTION * total_pairs)
    )
    pairs = _generate_tiled_pairs(
        remaining, remaining_sizes, block_size, num_partitions
    )
    by_pair = pairs.repartition(
        estimate_num_partitions(spark, total_pairs), "item_a", "item_b"
    ).groupBy("item_a", "item_b")
    counts = _add_deferred_counts(
        by_pair.agg(F.count("*").alias("together")),
        deferred,
        large_basket_items,
        min_support,
    )
    return counts.filter(F.col("together") >= min_support)


def generate_basket_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Generate all pairs ``item_a`` < ``item_b`` for each ``basket``, splitting large baskets across tasks."""
    return _generate_tiled_pairs(
        basket_items,
        materialize(
            _compute_basket_sizes(basket_items).filter(F.col("size") > block_size)
        ),
        block_size,
    )


def _compute_basket_stats(
    basket_items: DataFrame, row_count: int, block_size: int
) -> BasketStats:
    """Compute basket statistics in one pass over ``basket_items``, which has ``row_count`` rows."""
    sizes, observation = observe_metrics(
        _compute_basket_sizes(
            basket_items.repartition(
                estimate_num_partitions(basket_items.sparkSession, row_count), "basket"
            )
        ),
        baskets="count(*)",
        small_pairs=f"coalesce(sum(if(size <= {block_size}, {_PAIRS_IN_BASKET}, 0)), 0)",
    )
    large_baskets = materialize(sizes.filter(F.col("size") > block_size))
    return BasketStats(large_baskets, row_count, **observation.get)


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))


def _generate_tiled_pairs(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    block_size: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generate pairs tile by tile. Items in ``large_baskets`` are hashed into blocks, and a tile covers one or two blocks.

    Rows are repartitioned before aggregation because partial lists would not shrink the shuffle.
    If ``num_partitions`` is omitted, the session configuration determines it.
    """
    tile_keys = ["basket", "low", "high"]
    tiled_items = (
        lookup_join(basket_items, large_baskets, "basket")
        .withColumn(
            "blocks",
            F.coalesce(F.ceil(F.col("size") / block_size).cast("int"), F.lit(1)),
        )
        .withColumn("block", F.pmod(F.hash("item"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tiled_items = (
        tiled_items.repartition(num_partitions, *tile_keys)
        if num_partitions
        else tiled_items.repartition(*tile_keys)
    )
    tiles = tiled_items.groupBy(*tile_keys).agg(
        F.expr("collect_list(if(block <= partner, item, NULL)) AS low_items"),
        F.expr("collect_list(if(block > partner, item, NULL)) AS high_items"),
    )
    return (
        tiles.select("*", F.posexplode("low_items").alias("position", "one"))
        .selectExpr(
            "basket",
            "one",
            "explode(if(low = high, slice(low_items, 1, position), high_items)) AS other",
        )
        .selectExpr(
            "basket", "least(one, other) AS item_a", "greatest(one, other) AS item_b"
        )
    )


def _add_deferred_counts(
    pairs: DataFrame,
    deferred: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each pair's count the baskets that were deferred by either item and contain both."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        pairs = streamed_lookup_join(
            pairs,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
        )
        pairs = pairs.withColumn(
            f"aside_{side}", F.coalesce(f"aside_{side}", F.array())
        )
    candidates = (
        pairs.withColumn("aside", F.array_union("aside_a", "aside_b"))
        .filter(F.col("together") + F.size("aside") >= min_support)
        .withColumn("basket", F.explode_outer("aside"))
        .withColumn(
            "item", F.expr("if(array_contains(aside_a, basket), item_b, item_a)")
        )
    )
    return (
        lookup_join(candidates, large_basket_items, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("together") + F.count("size")).alias("together"))
    )
