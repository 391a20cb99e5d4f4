"""Sales reports. A *line* is a distinct order row; a negative quantity is a return.

Deduplication shuffles on the full row, and every later shuffle is preceded by a partial
aggregation, so a skewed client, product, store or order key cannot exhaust a task's memory.
"""

from __future__ import annotations

from bisect import bisect_right
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    truncate_to_day,
    inclusive_date_range,
    truncate_to_month,
)
from tillhouse.functions.totals import total, sum_columns
from tillhouse.marts.dimensions import deduplicate_dimension
from tillhouse.operators.frames import create_literal_df, lookup_join
from tillhouse.operators.id_sets import (
    bitmap_agg,
    bitmap_word_index,
    bitmap_distinct_count,
)
from tillhouse.operators.partitions import distinct_rows
from tillhouse.operators.rows import deduplicate_by_key


def filter_sold_lines(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return distinct lines with a positive quantity and no nulls in ``required_columns``."""
    return distinct_rows(
        orders.filter(
            " AND ".join(
                ["quantity > 0", *(f"{name} IS NOT NULL" for name in required_columns)]
            )
        )
    )


def aggregate_daily_units(orders: DataFrame) -> DataFrame:
    """Sum ``units`` sold per ``product_id`` and ``order_day``. Days without sales are omitted."""
    lines = filter_sold_lines(orders, "product_id", "order_date")
    return lines.groupBy(
        "product_id", truncate_to_day("order_date").alias("order_day")
    ).agg(F.sum("quantity").alias("units"))


def aggregate_daily_store_sales(orders: DataFrame) -> DataFrame:
    """Count lines, orders, clients, units sold and units returned per store and day, including null-key groups."""
    keys = ["store_id", "order_day"]
    quantity = F.col("quantity")
    is_line = F.col("is_line")
    orders_with_day = orders.withColumn("order_day", truncate_to_day("order_date"))
    detail_columns = [name for name in orders_with_day.columns if name not in keys]

    def build_projection(selected_columns: list[str]) -> Column:
        fields = (
            F.when(F.lit(name in selected_columns), F.col(name)).alias(name)
            for name in detail_columns
        )
        return F.struct(
            *fields, F.lit(selected_columns == detail_columns).alias("is_line")
        )

    # Expand each row so that one scan and one shuffle deduplicate lines, orders and clients per store and day.
    expanded = orders_with_day.select(
        *keys,
        F.inline(
            F.array(
                build_projection(detail_columns),
                build_projection(["order_id"]),
                build_projection(["client_id"]),
            )
        ),
    )
    return (
        distinct_rows(expanded, fan_out=3)
        .groupBy(*keys)
        .agg(
            F.count_if(is_line).alias("line_count"),
            F.count(F.when(~is_line, F.col("order_id"))).alias("order_count"),
            F.count(F.when(~is_line, F.col("client_id"))).alias("client_count"),
            total(quantity, where=quantity > 0).alias("units_sold"),
            (-total(quantity, where=quantity < 0)).alias("units_returned"),
        )
    )


def build_monthly_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up dated lines by month, department and aisle. ``grain`` distinguishes subtotals from null IDs."""
    keys = ["month_start", "department_id", "aisle_id"]
    product_hierarchy = deduplicate_dimension(products).drop("product_name")
    lines = lookup_join(
        orders.filter("order_date IS NOT NULL").distinct(),
        product_hierarchy,
        "product_id",
    )
    grain = F.expr("""CASE
        WHEN grouping(aisle_id) = 0 THEN 'aisle'
        WHEN grouping(department_id) = 0 THEN 'department'
        WHEN grouping(month_start) = 0 THEN 'month'
        ELSE 'total'
    END AS grain""")
    return (
        lines.withColumn("month_start", truncate_to_month("order_date"))
        .groupBy(*keys, bitmap_word_index("order_id"))
        .agg(
            bitmap_agg("order_id"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
        )
        .groupingSets(
            [["word", *keys[:depth]] for depth in range(len(keys) + 1)], "word", *keys
        )
        .agg(
            grain,
            bitmap_distinct_count().alias("order_count"),
            *sum_columns("line_count", "units"),
        )
        .groupBy("grain", *keys)
        .agg(*sum_columns("line_count", "order_count", "units"))
    )


def aggregate_sales_by_historic_department(
    orders: DataFrame, snapshots: DataFrame, run_dates: list[date]
) -> DataFrame:
    """Aggregate daily sales by each product's department in the latest snapshot on or before the order day.

    ``listed`` is false for products missing from that snapshot. Mapping days to snapshots first allows an equi-join.
    """
    sorted_dates = sorted(run_dates)
    latest_date = max(run_dates, default=None)
    days = inclusive_date_range(sorted_dates[0], latest_date) if sorted_dates else []
    day_to_snapshot = [
        (day, sorted_dates[bisect_right(sorted_dates, day) - 1]) for day in days
    ]
    # Small enough to broadcast: at most one row per calendar day.
    calendar = F.broadcast(
        create_literal_df(
            orders.sparkSession, day_to_snapshot, "calendar_day date, ds date"
        )
    )
    products = deduplicate_by_key(snapshots, "ds", "product_id")
    product_departments = products.selectExpr(
        "ds", "product_id", "department_id", "true AS listed"
    )
    daily_sales = (
        orders.filter("order_date IS NOT NULL")
        .distinct()
        .groupBy(truncate_to_day("order_date").alias("order_day"), "product_id")
        .agg(F.count("*").alias("line_count"), total("quantity").alias("units"))
        .withColumn("calendar_day", F.least("order_day", F.lit(latest_date)))
        .join(calendar, "calendar_day", "left")
    )
    return (
        lookup_join(daily_sales, product_departments, ["ds", "product_id"])
        .groupBy(
            "order_day", F.col("listed").isNotNull().alias("listed"), "department_id"
        )
        .agg(F.sum("line_count").alias("line_count"), F.sum("units").alias("units"))
    )


def rank_best_sellers(
    orders: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by units per store area, with their unit share. Ties go to the lower product ID."""
    store_areas = (
        stores.groupBy("store_id")
        .agg(F.min("location_area_id").alias("location_area_id"))
        .dropna()
    )
    product_units = (
        lookup_join(
            filter_sold_lines(orders, "product_id"), store_areas, "store_id", "inner"
        )
        .groupBy("location_area_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    area_units = product_units.groupBy("location_area_id").agg(
        F.sum("units").alias("area_units")
    )
    # Spark applies the top-N limit within each task before shuffling by area.
    rank = F.row_number().over(
        Window.partitionBy("location_area_id").orderBy(F.desc("units"), "product_id")
    )
    return (
        product_units.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(area_units, "location_area_id")
        .selectExpr(
            "location_area_id",
            "place",
            "product_id",
            "units",
            "units / area_units AS unit_share",
        )
    )


def compute_rolling_demand(orders: DataFrame) -> DataFrame:
    """Extend ``aggregate_daily_units`` with 7- and 28-calendar-day and cumulative totals through the current day."""
    product_window = Window.partitionBy("product_id").orderBy("day_no")
    frame_starts = {
        "units_7d": -6,
        "units_28d": -27,
        "units_to_date": Window.unboundedPreceding,
    }
    return (
        aggregate_daily_units(orders)
        .withColumn("day_no", F.unix_date("order_day"))
        .withColumns(
            {
                name: F.sum("units").over(product_window.rangeBetween(start, 0))
                for name, start in frame_starts.items()
            }
        )
        .drop("day_no")
    )
