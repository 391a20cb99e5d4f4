"""Queries that build typed, deduplicated silver snapshots from previously landed data."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    ALL_DATASETS,
    CLIENTS,
    LOOKUP_DATASETS,
    ORDERS,
    OUT_OF_STOCK,
    PRODUCTS,
    TEXT,
    Dataset,
)
from tillhouse.functions.totals import total
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans import silver
from tillhouse.quality.profiles import compute_snapshot_metrics
from tillhouse.queries import inputs
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.stock_responses import build_response_feed
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)


def silver_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run date's nine datasets and return load metrics. If any has no usable input, none is loaded."""
    environment = inputs.build_environment(spark, data_dir)
    run_dates = [environment.settings.run_date]
    try:
        loads = silver.load_silver(
            environment.lake,
            inputs.get_landed_feeds(spark, data_dir, run_dates),
            run_dates,
        )
    except silver.MissingInputError as error:
        log.warning("nothing was loaded: %s", error)
        loads = {}
    counts = [
        (name, load.typed_rows, load.malformed_rows) for name, load in loads.items()
    ]
    counts_df = create_literal_df(
        spark, counts, "dataset string, typed_rows long, malformed_rows long"
    )
    return counts_df.join(
        _compute_silver_metrics(environment.lake, run_dates).drop("ds"),
        "dataset",
        "left",
    ).fillna(0)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every landed date that has all nine inputs, rerun the earliest, and return silver row counts."""
    lake = inputs.build_environment(spark, data_dir).lake
    run_dates = inputs.collect_run_dates(inputs.landed_csv(spark, data_dir))
    feeds = inputs.get_landed_feeds(spark, data_dir, run_dates)
    loaded_dates = silver.backfill_silver(lake, feeds, run_dates)
    silver.backfill_silver(lake, feeds, run_dates[:1])

    expected = [
        (day, dataset.name, day in loaded_dates)
        for day in run_dates
        for dataset in ALL_DATASETS
    ]
    return (
        create_literal_df(spark, expected, "ds date, dataset string, is_loaded boolean")
        .join(_compute_silver_metrics(lake, loaded_dates), ["ds", "dataset"], "left")
        .selectExpr(
            "ds",
            "dataset",
            "if(is_loaded, 'loaded', 'skipped') AS outcome",
            "coalesce(silver_rows, CASE WHEN is_loaded THEN 0 END) AS silver_rows",
        )
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed order export to silver, typed and deduplicated, and return the rows with their run date."""
    return _load_exports(spark, data_dir, [ORDERS])[0]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed product export to silver, typed and deduplicated, preserving quoted free text."""
    return _load_exports(spark, data_dir, [PRODUCTS])[0]


def silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each landed client export to silver, typed and deduplicated, leaving client names unchanged."""
    return _load_exports(spark, data_dir, [CLIENTS])[0]


def silver_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five lookups with their own schemas, and return their union as ``id``, ``name`` and foreign keys."""

    def to_common_schema(dataset: Dataset, df: DataFrame) -> DataFrame:
        renames = {
            field.name: "name" for field in dataset.schema if field.dataType == TEXT
        }
        return df.withColumnsRenamed({dataset.columns[0]: "id", **renames}).withColumn(
            "dataset", F.lit(dataset.name)
        )

    lookups_df = union_all(
        map(
            to_common_schema,
            LOOKUP_DATASETS,
            _load_exports(spark, data_dir, LOOKUP_DATASETS),
        )
    )
    return lookups_df.select(
        "dataset", "ds", "id", "name", "location_area_id", "store_type_id"
    )


def silver_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run date's stock reports to silver, typed and deduplicated, and return them with that date."""
    lake = inputs.build_environment(spark, data_dir).lake
    feed = build_response_feed(inputs.stock_responses(spark, data_dir))
    silver.conform(lake, feed)
    return (
        lake.silver(OUT_OF_STOCK).read(feed.dates).select("ds", *OUT_OF_STOCK.columns)
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2022, 1, 1)
) -> DataFrame:
    """Write the product snapshots to silver and return the latest one as of ``day``."""
    lake = inputs.build_environment(spark, data_dir).lake
    silver.write_snapshots(lake, PRODUCTS, inputs.product_snapshots(spark, data_dir))
    return silver.read_snapshot_as_of(lake, PRODUCTS, day)


def orders_day_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct orders partitioned by order day, overwrite only the last day, and return partition metrics."""
    lake = inputs.build_environment(spark, data_dir).lake
    orders = inputs.table(spark, data_dir, ORDERS)
    days = silver.overwrite_order_partitions(lake, orders)
    if days:
        silver.overwrite_order_partition(lake, orders, max(days))
    stored_df = (
        silver.orders_by_day(lake).read().withColumn("file", F.input_file_name())
    )
    return stored_df.groupBy("order_day").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.count_distinct("file").alias("file_count"),
    )


def _load_exports(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset]
) -> list[DataFrame]:
    lake = inputs.build_environment(spark, data_dir).lake
    feeds = LandedRecords(inputs.landed_csv(spark, data_dir), datasets).feeds()
    silver.conform_datasets(lake, feeds)
    return [
        lake.silver(feed.dataset).read(feed.dates).select("ds", *feed.dataset.columns)
        for feed in feeds
    ]


def _compute_silver_metrics(lake: Lake, run_dates: Collection[date]) -> DataFrame:
    return compute_snapshot_metrics(
        {dataset.name: lake.silver(dataset).read(run_dates) for dataset in ALL_DATASETS}
    )
