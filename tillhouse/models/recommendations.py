"""Recommend the products that each client is most likely to order next.

In grocery retail, the strongest predictor of a purchase is the client's own history, followed by
global popularity. A product's score is the client's purchase count, discounted because a single
purchase is often noise, plus a pseudo-count proportional to the product's global popularity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.marts.sales import filter_sold_lines
from tillhouse.operators.frames import lookup_join
from tillhouse.storage.scratch import materialize, materialize_with_metrics

DISCOUNT = 0.75
PRIOR_PURCHASES = 40


def recommend(orders: DataFrame, cutoff_date: date, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products for each client with purchases before ``cutoff_date``, using only those purchases.

    A product the client never bought can only rank if it is among the most popular. Scoring those
    plus the client's own purchases is therefore equivalent to scoring every product for every client.
    """
    past_lines = filter_sold_lines(
        orders.filter(f"order_date < TIMESTAMP_NTZ'{cutoff_date.isoformat()}'"),
        "client_id",
        "product_id",
    )
    purchases = past_lines.groupBy("client_id", "product_id").agg(
        F.count("*").alias("purchases")
    )
    purchases, metrics = materialize_with_metrics(purchases, pairs="count(*)")
    prior_score = PRIOR_PURCHASES * F.count("*") / metrics["pairs"]
    popularity = materialize(
        purchases.groupBy("product_id").agg(prior_score.alias("score"))
    )

    most_popular = (
        popularity.orderBy(*_ranking_order())
        .limit(top_n)
        .agg(_collect_candidates())
        .scalar()
    )
    fallback_candidates = "filter(popular, candidate -> NOT array_contains(own.product_id, candidate.product_id))"
    return (
        _get_top_purchased_products(purchases, popularity, top_n)
        .withColumn("popular", most_popular)
        .selectExpr(
            "client_id", f"sort_array(concat(own, {fallback_candidates})) AS candidates"
        )
        .selectExpr(
            "client_id",
            f"posexplode(slice(candidates, 1, {top_n})) AS (position, choice)",
        )
        .selectExpr(
            "client_id",
            "position + 1 AS place",
            "choice.product_id",
            "-choice.negated_score AS score",
        )
    )


def _get_top_purchased_products(
    purchases: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Collect each client's ``top_n`` purchased products as ``own``. Spark applies the limit per task before shuffling."""
    return (
        lookup_join(purchases, popularity, "product_id")
        .withColumn("score", F.col("purchases") - DISCOUNT + F.col("score"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("client_id").orderBy(*_ranking_order())
            ),
        )
        .filter(F.col("place") <= top_n)
        .groupBy("client_id")
        .agg(_collect_candidates().alias("own"))
    )


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("product_id")]


def _collect_candidates() -> Column:
    """Aggregate products into an array of structs whose sort order matches ``_ranking_order``."""
    return F.collect_list(F.expr("struct(-score AS negated_score, product_id)"))
