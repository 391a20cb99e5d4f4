"""Top-down forecasting of daily product demand.

Most products' sales are too sparse to show weekly seasonality or a trend, but both are clear at
chain level. Each forecast is therefore the chain-wide daily forecast multiplied by the product's
in-stock sales share, minus expected stockout losses.

Days are indexed by their ``offset`` from the forecast start date, so past days are negative.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import total
from tillhouse.marts.stock import combine_daily_sales_and_stockouts
from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Half-life of the exponential decay used to weight a product's sales share.
HALF_LIFE_DAYS = 28
BASELINE_DAYS = 28
MIN_WEEKS_FOR_TREND = 4
# Floor on the fraction of sales assumed to be retained, so long stockouts cannot over-inflate a product's share.
MIN_SALES_RETENTION = 0.1


@dataclass(frozen=True)
class _StockoutEffect:
    """The fraction of sales lost during a stockout, and the probability that a stockout lasts another day."""

    loss: float
    persistence: float


def forecast_demand(
    orders: DataFrame, reports: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily demand for ``horizon_days`` from ``start_date``, for every product sold before that date.

    The forecast uses all history before ``start_date`` and no later data. For evaluation, each row also includes
    the actual units recorded in ``orders`` and a baseline: the product's mean over the preceding 28 days.
    """
    daily_sales = materialize(
        combine_daily_sales_and_stockouts(orders, reports).withColumn(
            "offset", F.datediff("day", F.lit(start_date))
        )
    )
    chain_history = _collect_chain_history(daily_sales)
    product_histories, stockout_effect = _fit_stockout_effect(
        _build_product_histories(daily_sales, chain_history, horizon_days)
    )

    # The stockout probability decays from the last known state towards the product's base rate.
    base_rate = F.col("out_share")
    last_state = F.array_contains("out_offsets", -1).cast("double")
    stockout_probability = base_rate + (last_state - base_rate) * F.pow(
        F.lit(stockout_effect.persistence), F.col("offset") + 1
    )
    in_stock_share = F.col("share") / F.greatest(
        1 - stockout_effect.loss * base_rate, F.lit(MIN_SALES_RETENTION)
    )
    chain_forecast = F.posexplode(
        _double_array_literal(forecast_chain(chain_history, horizon_days))
    ).alias("offset", "chain_units")
    return product_histories.select("*", chain_forecast).select(
        "product_id",
        F.date_add(F.lit(start_date), F.col("offset")).alias("forecast_day"),
        F.expr("coalesce(try_element_at(actuals, offset), 0L) AS actual_units"),
        "baseline_units",
        (
            F.col("chain_units")
            * in_stock_share
            * (1 - stockout_effect.loss * stockout_probability)
        ).alias("forecast_units"),
    )


def forecast_chain(history: Sequence[float], horizon_days: int) -> list[float]:
    """Forecast daily totals from whole weeks of history, using a weekly Theil-Sen trend and day-of-week seasonality.

    Medians make both the trend and the seasonality robust to holiday outliers.
    """
    weeks = [history[start : start + 7] for start in range(0, len(history), 7)]
    active_weeks = {
        week_index: week for week_index, week in enumerate(weeks) if sum(week)
    }
    if not active_weeks:
        return [0.0] * horizon_days
    slopes = [
        (sum(active_weeks[j]) - sum(active_weeks[i])) / (j - i)
        for i, j in combinations(active_weeks, 2)
    ]
    slope = median(slopes) if len(active_weeks) >= MIN_WEEKS_FOR_TREND else 0.0
    intercept = median(
        sum(week) - slope * week_index for week_index, week in active_weeks.items()
    )
    seasonality = [
        median(week[weekday] / sum(week) for week in active_weeks.values())
        for weekday in range(7)
    ]
    seasonality = seasonality if any(seasonality) else [1.0] * 7
    return [
        max(0.0, intercept + slope * (len(weeks) + day // 7))
        * seasonality[day % 7]
        / sum(seasonality)
        for day in range(horizon_days)
    ]


def _collect_chain_history(daily_sales: DataFrame) -> list[float]:
    """Collect past daily chain totals since the first sale, padded to whole weeks. Bounded at one row per day."""
    units_by_offset = dict(
        daily_sales.filter("offset < 0 AND units > 0")
        .groupBy("offset")
        .sum("units")
        .collect()
    )
    return [
        float(units_by_offset.get(offset, 0))
        for offset in range(min(units_by_offset, default=0) // 7 * 7, 0)
    ]


def _build_product_histories(
    daily_sales: DataFrame, chain_history: Sequence[float], horizon_days: int
) -> DataFrame:
    """Return one row per product sold before the forecast start date.

    Three columns are recency-weighted fractions of the chain's historical units: ``share`` (the product's sales),
    ``share_when_out`` (its sales on stockout days) and ``out_share`` (chain-wide sales on its stockout days).
    """
    offset = F.col("offset")
    units = F.col("units")
    is_out = F.col("is_out")
    weight = F.col("weight")
    chain_units = F.col("chain_units")
    actuals_entry = F.when(offset.between(0, horizon_days - 1), F.struct(offset, units))
    # Shuffle without partial aggregation: each product has at most one row per day, and lists do not reduce the data.
    return (
        daily_sales.join(
            F.broadcast(_build_trading_days(daily_sales.sparkSession, chain_history)),
            "offset",
            "left",
        )
        .repartition("product_id")
        .groupBy("product_id")
        .agg(
            F.bool_or((offset < 0) & (units > 0)).alias("was_sold"),
            total(weight * units).alias("share"),
            total(weight * units, where=is_out).alias("share_when_out"),
            F.least(total(weight * chain_units, where=is_out), F.lit(1.0)).alias(
                "out_share"
            ),
            F.collect_list(F.when(is_out & (offset < 0), offset)).alias("out_offsets"),
            (
                total(units, where=offset.between(-BASELINE_DAYS, -1)) / BASELINE_DAYS
            ).alias("baseline_units"),
            F.map_from_entries(F.collect_list(actuals_entry)).alias("actuals"),
        )
        .filter("was_sold")
    )


def _build_trading_days(
    spark: SparkSession, chain_history: Sequence[float]
) -> DataFrame:
    """Return ``chain_units`` and a recency ``weight`` per day with sales, normalized so weighted units sum to 1."""
    units_by_offset = {
        offset: units
        for offset, units in enumerate(chain_history, -len(chain_history))
        if units
    }
    latest_offset = max(units_by_offset, default=0)
    recency_weights = {
        offset: 0.5 ** ((latest_offset - offset) / HALF_LIFE_DAYS)
        for offset in units_by_offset
    }
    weighted_total = sum(
        recency_weights[offset] * units for offset, units in units_by_offset.items()
    )
    rows = (
        (offset, units, recency_weights[offset] / weighted_total)
        for offset, units in units_by_offset.items()
    )
    return create_literal_df(
        spark, rows, "offset int, chain_units double, weight double"
    )


def _fit_stockout_effect(
    product_histories: DataFrame,
) -> tuple[DataFrame, _StockoutEffect]:
    """Materialize the product histories and estimate a stockout effect pooled across all products."""
    materialized_histories, metrics = materialize_with_metrics(
        product_histories,
        # Actual sales during stockouts, and expected sales at the in-stock rate.
        sold="sum(if(out_share < 1, share_when_out, 0))",
        due="sum(if(out_share < 1, (share - share_when_out) / (1 - out_share) * out_share, 0))",
        # Stockout days whose next day is observed, and those followed by another stockout day.
        out_days="sum(size(array_remove(out_offsets, -1)))",
        lasting_days="sum(size(array_intersect(out_offsets, transform(out_offsets, day -> day + 1))))",
    )
    return materialized_histories, _StockoutEffect(
        loss=max(0.0, 1 - metrics["sold"] / metrics["due"]) if metrics["due"] else 0.0,
        persistence=(
            metrics["lasting_days"] / metrics["out_days"]
            if metrics["out_days"]
            else 0.0
        ),
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
