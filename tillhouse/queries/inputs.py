"""Readers for the input tables in a data directory, and default dates for the queries."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    PRODUCT_SNAPSHOT_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    SHOP_DATASETS,
    Dataset,
)
from tillhouse.environment import Environment
from tillhouse.session import run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.feed import Feed
from tillhouse.sources.stock_responses import build_response_feed
from tillhouse.sources.tables import ParquetTables
from tillhouse.storage.scratch import get_checkpoint_folder

FIRST_RUN_DATE = date(2021, 11, 19)
FIRST_FORECAST_DAY = date(2022, 2, 21)


def build_environment(
    spark: SparkSession, data_dir: str, table_suffix: str = ""
) -> Environment:
    """Build an environment from the session settings with a query lake, ``data_dir`` as the source, and a run date.

    ``table_suffix`` isolates the query's warehouse tables.
    """
    settings = Settings.from_session(spark)
    query_settings = replace(
        settings,
        lake_root=settings.query_lake
        or get_checkpoint_folder(spark).child_until_exit("lake").path,
        source_folder=data_dir,
        run_date=settings.run_date or FIRST_RUN_DATE,
        warehouse_suffix=settings.warehouse_suffix + table_suffix,
    )
    return Environment(spark, query_settings)


def table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the current state of a dataset's source table."""
    return ParquetTables(spark, data_dir).read(dataset.source_table, dataset.schema)


def tables(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset]
) -> dict[str, DataFrame]:
    """Read the source tables, keyed by dataset name."""
    return {dataset.name: table(spark, data_dir, dataset) for dataset in datasets}


def landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports from previous nightly runs, one row per record."""
    return ParquetTables(spark, data_dir).read("landed_csv", RECORD_SCHEMA)


def stock_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stock API responses, one row per request."""
    return ParquetTables(spark, data_dir).read("stock_responses", RESPONSE_SCHEMA)


def product_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full, typed product snapshots, each with its run date in ``ds``."""
    return ParquetTables(spark, data_dir).read(
        "product_snapshots", PRODUCT_SNAPSHOT_SCHEMA
    )


def collect_run_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``ds`` values. Collecting is safe because there is at most one per day."""
    return sorted(run_date for (run_date,) in df.select("ds").distinct().collect())


def get_landed_feed(spark: SparkSession, data_dir: str, dataset: Dataset) -> Feed:
    """Return a feed of all previously landed exports of a CSV dataset."""
    return LandedRecords(landed_csv(spark, data_dir), [dataset]).feed(dataset)


def get_landed_feeds(
    spark: SparkSession, data_dir: str, run_dates: list[date]
) -> list[Feed]:
    """Return feeds for all nine datasets, filtered to the data landed on ``run_dates``."""
    run_date_filter = F.col("ds").isin(run_dates)
    csv_feeds, stock_feed = run_concurrently(
        spark,
        lambda: LandedRecords(
            landed_csv(spark, data_dir).filter(run_date_filter), SHOP_DATASETS
        ).feeds(),
        lambda: build_response_feed(
            stock_responses(spark, data_dir).filter(run_date_filter)
        ),
    )
    return [*csv_feeds, stock_feed]
