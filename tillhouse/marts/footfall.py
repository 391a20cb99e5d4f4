"""Approximate distinct client counts for any set of stores and days, using bounded-size daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.datasets import DAY, LONG, build_schema
from tillhouse.functions.calendar import truncate_to_day, truncate_to_week
from tillhouse.quality.profiles import SKETCH_PRECISION
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.lake import Lake


def client_sketches_table(lake: Lake) -> DatePartitionedTable:
    """Return the table of HyperLogLog client sketches, one per store and day, partitioned by week."""
    schema = build_schema(store_id=LONG, order_day=DAY, clients=BinaryType())
    return lake.table("daily_client_sketches", schema, "week_start")


def write_client_sketches(lake: Lake, orders: DataFrame) -> None:
    """Overwrite the sketches for the weeks in ``orders``. Weeks must be complete; duplicate rows have no effect."""
    sketch_table = client_sketches_table(lake)
    daily_sketches = (
        orders.filter(
            "client_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("store_id", truncate_to_day("order_date").alias("order_day"))
        .agg(F.hll_sketch_agg("client_id", SKETCH_PRECISION).alias("clients"))
    )
    sketch_table.replace_dates_in(
        sketch_table.gathered(
            daily_sketches.withColumn(
                sketch_table.column, truncate_to_week("order_day")
            )
        )
    )


def estimate_weekly_clients(sketches: DataFrame) -> DataFrame:
    """Return active days and approximate distinct clients per week, at both ``store`` and ``chain`` grain."""
    return (
        sketches.groupingSets(
            [["week_start", "store_id"], ["week_start"]], "week_start", "store_id"
        )
        .agg(
            F.expr("if(grouping(store_id) = 0, 'store', 'chain') AS grain"),
            F.size(F.collect_set("order_day")).alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
        )
        .select("grain", "week_start", "store_id", "active_days", "client_estimate")
    )
