"""Sales aggregates and stockout alerts, updated incrementally from a stream of order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.datasets import INT, LONG, ORDERS, TIME, build_schema
from tillhouse.functions.calendar import truncate_to_day, truncate_to_hour
from tillhouse.functions.totals import total
from tillhouse.operators.frames import lookup_join, union_all
from tillhouse.session import run_concurrently
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.rewrites import growing
from tillhouse.storage.summary import IncrementalAggregate
from tillhouse.streaming.batches import for_each_batch

_PRODUCT_DAY_KEYS = ["product_id", "out_day"]


def hourly_sales(lake: Lake) -> IncrementalAggregate:
    """Return the aggregate of distinct order lines and units sold per store and clock hour."""
    summary_schema = build_schema(
        store_id=LONG, hour_start=TIME, line_count=LONG, units=LONG, hour_no=INT
    )
    return IncrementalAggregate(
        facts=lake.table(
            "order_lines_seen",
            StructType([*ORDERS.schema, summary_schema["hour_no"]]),
            "order_day",
        ),
        summary=lake.table("hourly_store_sales", summary_schema, "order_day"),
        period="hour_no",
        keys=["store_id", truncate_to_hour("order_date").alias("hour_start")],
        measures=[F.count("*").alias("line_count"), total("quantity").alias("units")],
    )


def stream_hourly_sales(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Update ``hourly_sales`` incrementally. Duplicate lines are ignored, and late lines update their event-time hour."""
    dated_df = orders.filter("order_date IS NOT NULL").withColumn(
        "order_day", truncate_to_day("order_date")
    )
    dated_df = dated_df.withColumn(
        "hour_no", 24 * F.unix_date("order_day") + F.hour("order_date")
    )
    return for_each_batch(
        dated_df,
        lake.stream_progress("hourly_store_sales"),
        hourly_sales(lake).add,
        every,
    )


def stockout_alerts(lake: Lake) -> DatePartitionedTable:
    """Return the table of order lines sold on a day when their product was reported out of stock."""
    return lake.table("stockout_alerts", ORDERS.schema, "out_day")


def stream_stockout_alerts(
    orders: DataFrame, reports: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append to ``stockout_alerts`` once an order line and a matching stock report have arrived, in either order."""
    alerts = stockout_alerts(lake)
    sales_state = lake.table("sales_awaiting_reports", ORDERS.schema, alerts.column)
    reports_state = lake.table(
        "reports_awaiting_sales", build_schema(product_id=LONG), alerts.column
    )

    def process_batch(events_df: DataFrame) -> None:
        dates = alerts.dates_in(events_df)
        with growing(dates, alerts, sales_state, reports_state):
            update_alerts_and_state(events_df, dates)

    def update_alerts_and_state(events_df: DataFrame, dates: list[date]) -> None:
        new_sales_df = events_df.filter("is_sale").drop("is_sale")
        new_reports_df = events_df.filter("NOT is_sale").select(*_PRODUCT_DAY_KEYS)
        all_reports_df = new_reports_df.unionByName(reports_state.read(dates))
        matched_new_sales_df = lookup_join(
            new_sales_df, all_reports_df.distinct(), _PRODUCT_DAY_KEYS, "left_semi"
        )
        matched_prior_sales_df = lookup_join(
            sales_state.read(dates),
            new_reports_df.distinct(),
            _PRODUCT_DAY_KEYS,
            "left_semi",
        )
        # A replayed batch appends duplicates to the state tables, but does not produce duplicate alerts.
        run_concurrently(
            lake.spark,
            lambda: alerts.append_new(
                matched_new_sales_df.unionByName(matched_prior_sales_df), dates
            ),
            lambda: sales_state.append(new_sales_df),
            lambda: reports_state.append(new_reports_df),
        )

    sales_df = orders.filter("quantity > 0").withColumns(
        {"out_day": truncate_to_day("order_date"), "is_sale": F.lit(True)}
    )
    stockouts_df = reports.select(
        "product_id",
        truncate_to_day("date").alias("out_day"),
        F.lit(False).alias("is_sale"),
    )
    combined_df = union_all([sales_df, stockouts_df]).dropna(subset=_PRODUCT_DAY_KEYS)
    return for_each_batch(
        combined_df, lake.stream_progress("stockout_alerts"), process_batch, every
    )
