"""Queries that capture changes between run dates and maintain history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import CLIENTS, ORDERS
from tillhouse.operators.snapshots import compute_key_changes
from tillhouse.plans import incremental, star
from tillhouse.queries import inputs
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.stock_responses import build_response_feed
from tillhouse.storage.warehouse import StaleRunDateError


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products inserted, updated or deleted in each snapshot, with their old and new values."""
    snapshots = inputs.product_snapshots(spark, data_dir)
    aliases = {
        "product_name": "name",
        "aisle_id": "aisle_id",
        "department_id": "department_id",
    }
    value_exprs = [
        f"{side}.{column} AS {side}_{alias}"
        for side in ("old", "new")
        for column, alias in aliases.items()
    ]
    changes = compute_key_changes(
        snapshots, "product_id", inputs.collect_run_dates(snapshots)
    )
    return changes.selectExpr("ds", "product_id", "change_type", *value_exprs)


def product_history(
    spark: SparkSession, data_dir: str, table: str = "product_history"
) -> DataFrame:
    """Build the SCD Type 2 product history from earlier snapshots, merge in the latest one, and return the table."""
    warehouse = inputs.build_environment(spark, data_dir).warehouse
    snapshots = inputs.product_snapshots(spark, data_dir)
    run_dates = inputs.collect_run_dates(snapshots)
    latest_date = max(run_dates, default=None)
    incremental.rebuild_history(
        warehouse, table, snapshots, "product_id", run_dates[:-1], goal=latest_date
    )
    latest_snapshot = snapshots.filter(F.col("ds") == latest_date).drop("ds")
    if latest_date and not incremental.merge_snapshot_into_history(
        warehouse, table, latest_snapshot, "product_id", latest_date
    ):
        raise StaleRunDateError(f"another job has taken {table} past {latest_date}")
    return warehouse.read(table)


def clients_upsert(
    spark: SparkSession, data_dir: str, table: str = "all_clients"
) -> DataFrame:
    """Upsert the nightly client exports into one table by id, soft-deleting clients that no longer appear."""
    environment = inputs.build_environment(spark, data_dir)
    feed = inputs.get_landed_feed(spark, data_dir, CLIENTS)
    incremental.upsert_exports(environment.lake, environment.warehouse, table, feed)
    return environment.warehouse.read(table)


def orders_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order rows that changed between consecutive exports into the warehouse and return the changelog.

    The load runs twice; it is idempotent, so the second run is a no-op.
    """
    environment = inputs.build_environment(spark, data_dir, table_suffix="_by_changes")
    orders = environment.configured(ORDERS)
    feed = inputs.get_landed_feed(spark, data_dir, orders)
    for _ in range(2):
        incremental.load_changes(environment.lake, environment.warehouse, feed)
    changes = incremental.changelog_table(environment.lake, orders).read(feed.dates)
    return changes.select("ds", "change_type", *orders.columns)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema from earlier exports, add the latest, and return fact totals per dimension member."""
    warehouse = inputs.build_environment(spark, data_dir).warehouse
    landed = LandedRecords(inputs.landed_csv(spark, data_dir), star.STAR_DATASETS)
    feeds = {feed.dataset.name: feed for feed in landed.feeds()}
    run_dates = sorted({day for feed in feeds.values() for day in feed.dates})
    for batch_dates in (run_dates[:-1], run_dates[-1:]):
        star.load_star_schema(warehouse, feeds, batch_dates)
    return star.aggregate_facts_by_member(warehouse)


def out_of_stock_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stock responses into a cumulative history: earlier run dates, then the latest, then a replay of the latest."""
    lake = inputs.build_environment(spark, data_dir).lake
    feed = build_response_feed(inputs.stock_responses(spark, data_dir))
    is_latest = F.col("ds") == max(feed.dates, default=None)
    for batch_filter in (~is_latest, is_latest, is_latest):
        incremental.merge_stock_reports(lake, feed.rows().filter(batch_filter))
    return incremental.stock_history_table(lake).read()
