"""Data quality checks for the landed inputs and source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    ALL_DATASETS,
    FOREIGN_KEYS,
    ORDERS,
    OUT_OF_STOCK,
    SHOP_DATASETS,
)
from tillhouse.operators.frames import union_all
from tillhouse.plans.bronze import validate_responses, quarantine_responses
from tillhouse.quality import integrity, landings, profiles, repairs
from tillhouse.queries import inputs
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.stock_responses import parse_responses


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file's header, since mapping columns by position could silently misalign values."""
    return landings.validate_files(inputs.landed_csv(spark, data_dir), SHOP_DATASETS)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed records that fail schema validation, with their raw text and rejection reason."""
    lake = inputs.build_environment(spark, data_dir).lake
    landings.quarantine_records(
        lake, LandedRecords(inputs.landed_csv(spark, data_dir), SHOP_DATASETS)
    )
    return landings.read_quarantined_records(lake)


def csv_header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign files rejected only for reordered or extra columns so they can be loaded."""
    return repairs.realign_columns_by_name(
        inputs.landed_csv(spark, data_dir), SHOP_DATASETS
    )


def api_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stock API responses and quarantine those with errors or malformed bodies."""
    validated_df = validate_responses(inputs.stock_responses(spark, data_dir))
    quarantine_responses(inputs.build_environment(spark, data_dir).lake, validated_df)
    return validated_df.select("response_id", "ds", "verdict", "elements")


def api_element_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine individual invalid elements of accepted responses without affecting the valid ones."""
    lake = inputs.build_environment(spark, data_dir).lake
    landings.quarantine_elements(lake, inputs.stock_responses(spark, data_dir))
    rejected_df = lake.rejects(OUT_OF_STOCK).read()
    return rejected_df.selectExpr(
        "response_id", "element_no", "ds", "reason", "raw_text AS element"
    )


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in stock API responses, including when each first appeared."""
    return landings.profile_json_fields(inputs.stock_responses(spark, data_dir))


def input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all nine inputs for each run date have arrived and are usable."""
    records_df = inputs.landed_csv(spark, data_dir)
    responses_df = inputs.stock_responses(spark, data_dir)
    return landings.check_input_readiness(records_df, responses_df, SHOP_DATASETS)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed record counts in an audit table and report row count changes between nightly runs."""
    lake = inputs.build_environment(spark, data_dir).lake
    landings.audit_row_counts(lake, inputs.landed_csv(spark, data_dir), SHOP_DATASETS)
    return landings.read_audit_with_row_change(lake)


def duplicate_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order lines deduplicated in the silver layer and the excess units they would have added."""
    return integrity.find_duplicate_order_lines(inputs.table(spark, data_dir, ORDERS))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that remain non-unique after dropping exact duplicates and would cause join fan-out."""
    return union_all(
        integrity.find_conflicting_keys(
            inputs.table(spark, data_dir, dataset), dataset.key
        ).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset in SHOP_DATASETS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    return integrity.find_orphan_keys(
        inputs.tables(spark, data_dir, ALL_DATASETS), FOREIGN_KEYS
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reached the database after their order date was exported, requiring a report backfill."""
    feed = inputs.get_landed_feed(spark, data_dir, ORDERS)
    return integrity.find_late_arriving_orders(feed.rows(), feed.dates)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest landed orders with the source row by row, aggregated by day. Empty if none were landed."""
    feed = inputs.get_landed_feed(spark, data_dir, ORDERS)
    latest_run_date = max(feed.dates, default=None)
    landed_df = feed.rows().filter(F.col("ds") == latest_run_date).drop("ds")
    drift_df = integrity.compute_daily_order_drift(
        landed_df, inputs.table(spark, data_dir, ORDERS), latest_run_date
    )
    return drift_df.filter(F.lit(latest_run_date is not None))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the stockouts missed by nightly ingestion and those since retracted by the stock API."""
    ingested_df = parse_responses(inputs.stock_responses(spark, data_dir)).select(
        *OUT_OF_STOCK.columns
    )
    return integrity.compute_daily_stock_drift(
        ingested_df, inputs.table(spark, data_dir, OUT_OF_STOCK)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and string lengths for every column of the nine datasets."""
    return profiles.profile_columns(inputs.tables(spark, data_dir, ALL_DATASETS))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each column's cardinality for nightly monitoring and for choosing split keys."""
    return profiles.estimate_cardinalities(inputs.tables(spark, data_dir, ALL_DATASETS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients, products and stores that each account for at least 1% of order rows."""
    return profiles.find_heavy_hitters(
        inputs.table(spark, data_dir, ORDERS), ["client_id", "product_id", "store_id"]
    )
