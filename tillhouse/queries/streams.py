"""Streaming loads, each run until all available source files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    ORDERS,
    OUT_OF_STOCK,
    PRODUCT_SNAPSHOT_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    SHOP_DATASETS,
)
from tillhouse.plans.gold import warehouse_tables
from tillhouse.quality.profiles import union_snapshots, compute_snapshot_metrics
from tillhouse.queries.inputs import build_environment
from tillhouse.streaming import sales, silver, warehouse


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files into silver and return metrics for each non-empty snapshot."""
    environment = build_environment(spark, data_dir)
    records = environment.stored_tables.stream("landed_csv", RECORD_SCHEMA)
    silver.stream_exports(records, environment.lake, SHOP_DATASETS).awaitTermination()
    return compute_snapshot_metrics(
        {
            dataset.name: environment.lake.silver(dataset).read()
            for dataset in SHOP_DATASETS
        }
    )


def stream_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run date as soon as all nine datasets have arrived, and return the warehouse rows."""
    environment = build_environment(spark, data_dir, table_suffix="_streamed")
    records = environment.stored_tables.stream("landed_csv", RECORD_SCHEMA)
    responses = environment.stored_tables.stream("stock_responses", RESPONSE_SCHEMA)
    warehouse.stream_run_dates(records, responses, environment).awaitTermination()

    datasets = environment.datasets
    published_dates = environment.warehouse.run_dates()
    if datasets[0].warehouse_table not in published_dates:
        return union_snapshots(
            {
                dataset.name: environment.lake.silver(dataset).read([])
                for dataset in datasets
            }
        )
    tables = warehouse_tables(environment, datasets)
    snapshots = {
        d.name: tables[d.name].withColumn(
            "ds", F.lit(published_dates[d.warehouse_table])
        )
        for d in datasets
    }
    return union_snapshots(snapshots)


def stream_api_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new stock service report exactly once, and return all reports."""
    environment = build_environment(spark, data_dir)
    responses = environment.stored_tables.stream("stock_responses", RESPONSE_SCHEMA)
    silver.stream_stock_reports(responses, environment.lake).awaitTermination()
    return silver.stock_reports(environment.lake).read().select(*OUT_OF_STOCK.columns)


def stream_products_upsert(
    spark: SparkSession, data_dir: str, table: str = "newest_products"
) -> DataFrame:
    """Upsert the latest record for each product from snapshot rows that may arrive out of order."""
    environment = build_environment(spark, data_dir)
    snapshots = environment.stored_tables.stream(
        "product_snapshots", PRODUCT_SNAPSHOT_SCHEMA
    )
    lake = environment.lake
    warehouse = environment.warehouse
    silver.stream_latest_records(
        snapshots, "product_id", lake, warehouse, table
    ).awaitTermination()
    return warehouse.read(table)


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sales per store from order lines that may be duplicated or arrive late."""
    environment = build_environment(spark, data_dir)
    orders = environment.stored_tables.stream(ORDERS.source_table, ORDERS.schema)
    sales.stream_hourly_sales(orders, environment.lake).awaitTermination()
    return sales.hourly_sales(environment.lake).read()


def stream_stockout_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order lines sold on a day their product was reported out of stock, regardless of arrival order."""
    environment = build_environment(spark, data_dir)
    orders = environment.stored_tables.stream(ORDERS.source_table, ORDERS.schema)
    reports = environment.stored_tables.stream(
        OUT_OF_STOCK.source_table, OUT_OF_STOCK.schema
    )
    sales.stream_stockout_alerts(orders, reports, environment.lake).awaitTermination()
    return sales.stockout_alerts(environment.lake).read()
