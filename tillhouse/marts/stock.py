"""Stockouts and lost sales. A product is *out of stock* on any day for which it has a stockout report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_literal, truncate_to_day, truncate_to_week
from tillhouse.functions.totals import total
from tillhouse.marts.dimensions import deduplicate_dimension
from tillhouse.marts.sales import filter_sold_lines
from tillhouse.operators.frames import lookup_join, union_all
from tillhouse.operators.partitions import distinct_rows, repartition_by_keys


def get_stockout_days(reports: DataFrame) -> DataFrame:
    """Return the distinct (``product_id``, ``day``) pairs with a stockout report, at calendar-day grain."""
    valid_reports = reports.filter("product_id IS NOT NULL AND date IS NOT NULL")
    return distinct_rows(
        valid_reports.select("product_id", truncate_to_day("date").alias("day"))
    )


def combine_daily_sales_and_stockouts(
    orders: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return ``units`` and ``is_out`` for each ``product_id`` and ``day`` with a sale or a stockout."""
    lines = filter_sold_lines(orders, "product_id", "order_date")
    sales = lines.select(
        "product_id", truncate_to_day("order_date").alias("day"), "quantity"
    )
    # Most products sell only a few times a day, so partial aggregation would barely reduce the shuffle.
    return (
        repartition_by_keys(
            union_all([sales, get_stockout_days(reports)]), ["product_id", "day"]
        )
        .groupBy("product_id", "day")
        .agg(
            total("quantity").alias("units"),
            F.bool_or(F.isnull("quantity")).alias("is_out"),
        )
    )


def find_stockout_periods(reports: DataFrame) -> DataFrame:
    """Group each product's consecutive stockout days into periods. Those ending on the latest day overall are open."""
    stockout_days = get_stockout_days(reports)
    last_reported_day = stockout_days.agg(F.max("day")).scalar()
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    period_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("product_id").orderBy("day")
    )
    previous_end = F.lag("last_day").over(
        Window.partitionBy("product_id").orderBy("first_day")
    )
    return (
        stockout_days.withColumn("run", period_id)
        .groupBy("product_id", "run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .withColumn("out_days", F.datediff("last_day", "first_day") + 1)
        .withColumn("days_since_previous", F.datediff("first_day", previous_end) - 1)
        .withColumn("is_open", F.col("last_day") == last_reported_day)
        .drop("run")
    )


def compute_weekly_stockout_rates(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Return the share of product-days out of stock per department (including null) and week in the reports' range."""
    product_departments = deduplicate_dimension(products).select(
        "product_id", "department_id"
    )
    weeks = F.sequence(
        *_get_date_bounds(reports, truncate_to_week("date")), F.expr("INTERVAL 7 DAYS")
    )
    product_counts = product_departments.groupBy("department_id").agg(
        F.count("*").alias("product_count")
    )
    department_weeks = product_counts.withColumn("week_start", F.explode(weeks))
    stockout_days = get_stockout_days(reports).withColumn(
        "week_start", truncate_to_week("day")
    )
    weekly_stockouts = stockout_days.groupBy("product_id", "week_start").agg(
        F.count("*").alias("days")
    )
    return (
        union_all(
            [
                department_weeks,
                lookup_join(
                    weekly_stockouts, product_departments, "product_id", "inner"
                ),
            ]
        )
        .groupBy("department_id", "week_start")
        .agg(
            F.sum("product_count").alias("product_count"),
            total("days").alias("out_days"),
            F.count("days").alias("out_products"),
        )
        .withColumn("out_rate", F.col("out_days") / (7 * F.col("product_count")))
    )


def estimate_lost_sales(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimate lost units for each product with a stockout in the orders' date range, using its in-stock daily mean."""
    start_date, end_date = _get_date_bounds(orders, truncate_to_day("order_date"))
    is_out = F.col("is_out")
    shortfall_expr = "greatest(0, double(units_stocked) * out_days - double(units_out) * stocked_days)"
    daily_sales = combine_daily_sales_and_stockouts(
        orders, reports.filter(truncate_to_day("date").between(start_date, end_date))
    )
    return (
        repartition_by_keys(daily_sales, ["product_id"])
        .groupBy("product_id")
        .agg(
            F.count_if(is_out).cast("int").alias("out_days"),
            (F.datediff(end_date, start_date) + 1 - F.count_if(is_out))
            .cast("int")
            .alias("stocked_days"),
            total("units", where=is_out).alias("units_out"),
            total("units", where=~is_out).alias("units_stocked"),
        )
        .filter("out_days > 0")
        .withColumn("lost_units", F.expr(f"try_divide({shortfall_expr}, stocked_days)"))
    )


def _get_date_bounds(df: DataFrame, date_column: Column) -> list[Column]:
    """Return the minimum and maximum of ``date_column`` as literals, or nulls if there are no dates."""
    return [
        date_literal(bound)
        for bound in df.agg(F.min(date_column), F.max(date_column)).first()
    ]
