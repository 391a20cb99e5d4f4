"""Full warehouse loads, from silver or end to end from the sources.

Each raises ``StaleRunDateError`` if its tables hold a later run date, instead of returning rows that it didn't load.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import ALL_DATASETS, ORDERS, PRODUCTS, Dataset
from tillhouse.environment import Environment
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.daily import count_rows_by_layer, run_day
from tillhouse.plans.gold import publish_run_date, verify_run_date, warehouse_tables
from tillhouse.plans.silver import MissingInputError, write_snapshot
from tillhouse.quality.profiles import compute_table_metrics
from tillhouse.queries import inputs
from tillhouse.session import map_concurrently
from tillhouse.storage.warehouse import StaleRunDateError

log = logging.getLogger(__name__)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the sources to the warehouse for one date, and return row counts per dataset and layer.

    If the stock service has no usable response, the run stops at bronze and the result is empty.
    """
    environment = inputs.build_environment(spark, data_dir)
    try:
        run_day(environment, environment.settings.run_date)
    except MissingInputError as error:
        log.warning("the run stopped at bronze: %s", error)
        metric_columns = [
            "bronze_rows",
            "silver_rows",
            "warehouse_rows",
            "null_cells",
            "text_chars",
        ]
        return create_literal_df(
            spark,
            [],
            ", ".join(["dataset string", *(f"{name} long" for name in metric_columns)]),
        )
    return count_rows_by_layer(
        environment, environment.datasets, environment.settings.run_date
    )


def orders_source_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders through all three layers and return the warehouse table."""
    return _run_source_to_warehouse(
        inputs.build_environment(spark, data_dir), ORDERS.source_table
    )


def new_table_onboarding(
    spark: SparkSession, data_dir: str, source_table: str = "events"
) -> DataFrame:
    """Load a table through all three layers given only its name, and return the warehouse table."""
    return _run_source_to_warehouse(
        inputs.build_environment(spark, data_dir), source_table
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine silver datasets twice, overwriting the first load, and return warehouse table metrics."""
    environment = inputs.build_environment(spark, data_dir)
    run_date = environment.settings.run_date
    datasets = _write_silver(environment, run_date)
    for _ in range(2):
        publish_run_date(environment, datasets, run_date)
    return compute_table_metrics(warehouse_tables(environment, datasets))


def warehouse_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine silver datasets and verify that each warehouse table matches silver exactly."""
    environment = inputs.build_environment(spark, data_dir)
    run_date = environment.settings.run_date
    datasets = _write_silver(environment, run_date)
    publish_run_date(environment, datasets, run_date)
    return verify_run_date(environment, datasets, run_date)


def warehouse_refresh_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the products table for each run date, with the latest rerun and the earliest arriving late.

    Returns the table with its final run date, which is the latest one.
    """
    environment = inputs.build_environment(spark, data_dir, table_suffix="_refreshed")
    products = environment.configured(PRODUCTS)
    snapshots = inputs.product_snapshots(spark, data_dir)
    run_dates = inputs.collect_run_dates(snapshots)
    if not run_dates:
        return snapshots
    for run_date in [*run_dates[1:], run_dates[-1], run_dates[0]]:
        write_snapshot(
            environment.lake,
            products,
            snapshots.filter(F.col("ds") == run_date),
            run_date,
        )
        try:
            publish_run_date(environment, [products], run_date)
        except StaleRunDateError as error:
            if run_date == run_dates[-1]:
                raise
            log.info("%s", error)
    warehouse = environment.warehouse
    table = products.warehouse_table
    return warehouse.read(table).withColumn("ds", F.lit(warehouse.run_dates()[table]))


def _run_source_to_warehouse(environment: Environment, source_table: str) -> DataFrame:
    dataset = environment.dataset_for(source_table)
    run_day(environment, environment.settings.run_date, [dataset])
    return environment.warehouse.read(dataset.warehouse_table)


def _write_silver(environment: Environment, run_date: date) -> list[Dataset]:
    """Deduplicate the nine stored tables and write them as the silver snapshots for ``run_date``."""

    def write_dataset(dataset: Dataset) -> Dataset:
        source_df = environment.stored_tables.read(dataset.source_table, dataset.schema)
        write_snapshot(environment.lake, dataset, source_df, run_date)
        return environment.configured(dataset)

    return map_concurrently(environment.spark, write_dataset, ALL_DATASETS)
