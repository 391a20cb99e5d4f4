"""Market basket analysis: frequent itemsets and basket sizes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.sales import filter_sold_lines
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.partitions import distinct_rows
from tillhouse.storage.scratch import materialize


def find_frequent_product_pairs(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that occur in at least ``min_baskets`` baskets, with confidence and lift."""
    pairs = find_frequent_pairs(_get_basket_items(orders), min_baskets)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def find_frequent_product_sets(
    orders: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return product sets of any size that meet both the ``min_baskets`` count and the ``min_support`` fraction."""
    basket_items = _get_basket_items(orders)
    total_baskets = basket_items.select("basket").distinct().count()
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(min_support * total_baskets))
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / total_baskets).alias("support"),
    )


def estimate_basket_size_quantiles(
    orders: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Return each store's basket count, and its maximum and approximate p50, p90 and p99 basket sizes in units."""
    return (
        filter_sold_lines(orders, "order_id", "store_id")
        .groupBy("store_id", "order_id")
        .agg(F.sum("quantity").alias("size"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("basket_count"),
            F.max("size").alias("max_size"),
            F.percentile_approx(
                "size", [0.5, 0.9, 0.99], math.ceil(1 / relative_error)
            ).alias("sizes"),
        )
        .selectExpr(
            "store_id",
            "basket_count",
            "max_size",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def _get_basket_items(orders: DataFrame) -> DataFrame:
    """Return distinct (``basket``, ``item``) pairs. A basket holds an order's products with a positive quantity."""
    sold_lines = orders.filter(
        "quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return materialize(
        distinct_rows(sold_lines.selectExpr("order_id AS basket", "product_id AS item"))
    )
