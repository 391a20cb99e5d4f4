"""Estimate the probability that a product is out of stock the next day from historical stockouts.

For an out-of-stock product, the risk is the rate at which stockouts of the same duration lasted another day. For an
in-stock product, it is the product's own stockout rate, shrunk towards the global mean. Both are derived from each
product's array of stockout periods, so no row per product and historical day is needed.

Days are expressed as offsets from the first forecast day, so past days are negative.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import truncate_to_day
from tillhouse.functions.totals import total
from tillhouse.marts.stock import find_stockout_periods
from tillhouse.storage.scratch import materialize

# Number of observations at which the rate for one stockout duration has the same weight as the overall rate.
PRIOR_WEIGHT = 50


def predict_stockouts(
    products: DataFrame, reports: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Predict each product's one-day-ahead stockout ``risk`` for ``days`` days from ``start_date``.

    The model is fitted on all days before ``start_date`` and no others. ``is_out`` and
    ``was_out`` hold the reported status for the target day and the previous day.
    """
    histories = materialize(_build_stockout_histories(products, reports, start_date))
    num_training_days = (
        reports.select(truncate_to_day("date"))
        .filter(F.col("date") < start_date)
        .distinct()
        .count()
    )

    def build_features(offset: Column) -> DataFrame:
        prior_periods = "filter(spells, spell -> spell.first < offset)"
        lengths = f"transform({prior_periods}, spell -> least(spell.last + 1, offset) - spell.first)"
        in_stock_days = f"{num_training_days} + offset - aggregate(lengths, 0, (sum, days) -> sum + days)"
        return histories.withColumn("offset", offset).selectExpr(
            "product_id",
            "offset",
            "exists(spells, spell -> spell.first <= offset AND offset <= spell.last) AS is_out",
            "exists(spells, spell -> spell.first < offset AND offset <= spell.last + 1) AS was_out",
            f"{lengths} AS lengths",
            f"greatest({in_stock_days}, size(lengths)) AS chances",
        )

    training_df = build_features(F.lit(0))
    forecast_df = build_features(F.expr(f"explode(sequence(0, {days - 1}))"))
    risk = F.when(
        F.col("was_out"), _estimate_continuation_probability(training_df)
    ).otherwise(_estimate_onset_probability(training_df))
    target_day = F.date_add(F.lit(start_date), "offset")
    return forecast_df.select(
        "product_id",
        target_day.alias("target_day"),
        "is_out",
        "was_out",
        risk.alias("risk"),
    )


def _build_stockout_histories(
    products: DataFrame, reports: DataFrame, start_date: date
) -> DataFrame:
    """Collect each known product's sorted stockout periods as ``spells``. The number of days bounds the array size."""
    period = F.struct(
        *(
            F.datediff(f"{bound}_day", F.lit(start_date)).alias(bound)
            for bound in ("first", "last")
        )
    )
    periods = (
        find_stockout_periods(reports)
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list(period)).alias("spells"))
    )
    product_ids = products.select("product_id").dropna().distinct()
    return product_ids.join(periods, "product_id", "left").withColumn(
        "spells", F.coalesce("spells", F.array())
    )


def _estimate_continuation_probability(training_df: DataFrame) -> Column:
    """Estimate the probability that the current stockout lasts another day, given its duration so far."""
    periods = training_df.select(
        "lengths", "was_out", F.posexplode("lengths").alias("no", "length")
    )
    # Safe to collect: at most two rows per calendar day.
    length_counts = (
        periods.groupBy("length", F.expr("was_out AND no = size(lengths) - 1"))
        .count()
        .collect()
    )
    continued, ended = Counter(), Counter()
    for length, is_ongoing, count in length_counts:
        continued.update(dict.fromkeys(range(1, length), count))
        ended[length] += 0 if is_ongoing else count
    overall_rate = (continued.total() + 1) / (continued.total() + ended.total() + 1)
    rates_by_length = [
        (continued[length] + PRIOR_WEIGHT * overall_rate)
        / (continued[length] + ended[length] + PRIOR_WEIGHT)
        for length in range(max(ended, default=0) + 1)
    ]
    return F.coalesce(
        F.get(F.lit(rates_by_length), F.try_element_at("lengths", F.lit(-1))),
        F.lit(overall_rate),
    )


def _estimate_onset_probability(training_df: DataFrame) -> Column:
    """Estimate a product's stockouts per day at risk, with more shrinkage towards the mean when products vary less."""
    onsets = F.size("lengths").cast("double")
    days_at_risk = F.col("chances").cast("double")
    sums = training_df.agg(
        *map(
            total,
            (
                onsets,
                days_at_risk,
                onsets * (onsets - 1),
                days_at_risk * (days_at_risk - 1),
            ),
        )
    ).first()
    mean, mean_square = (
        numerator / denominator if denominator else 0.0
        for numerator, denominator in (sums[:2], sums[2:])
    )
    variance = mean_square - mean**2
    if variance <= 0:
        return F.lit(mean)
    prior_strength = max(mean * (1 - mean) / variance - 1, 1.0)
    return (onsets + prior_strength * mean) / (days_at_risk + prior_strength)
