"""Queries that ingest raw source data into the bronze layer."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import CLIENTS, LONG, ORDERS, PRODUCTS
from tillhouse.functions.values import from_text
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.bronze import (
    export_tables,
    land_responses,
    build_landing_report,
    pull_stock,
)
from tillhouse.quality.profiles import measure_partition_sizes, compute_table_metrics
from tillhouse.queries import inputs
from tillhouse.sources.csv_files import read_records
from tillhouse.sources.exports import read_export, read_exports, write_exports
from tillhouse.sources.key_ranges import (
    compute_quantile_boundaries,
    compute_equal_width_boundaries,
)


def bronze_api_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull the stock service response for the run date and return the landed documents."""
    environment = inputs.build_environment(spark, data_dir)
    run_date = environment.settings.run_date
    landed_dates = pull_stock(environment, run_date, run_date)
    return (
        environment.lake.documents()
        .read(landed_dates)
        .select("response_id", "ds", "body")
    )


def bronze_api_backfill(
    spark: SparkSession, data_dir: str, last: date | None = None
) -> DataFrame:
    """Backfill from the run date through ``last`` (default: the latest recorded date) and report any gaps."""
    environment = inputs.build_environment(spark, data_dir)
    first = environment.settings.run_date
    last = (
        last
        or inputs.stock_responses(spark, data_dir).agg(F.max("ds")).first()[0]
        or first - timedelta(1)
    )
    responses = environment.service.responses(first, last)
    landed_dates = land_responses(environment.lake, responses)
    return build_landing_report(
        responses, environment.lake.documents().read(landed_dates), first, last
    )


def bronze_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every configured table to CSV and return file metrics for verifying that no data was lost."""
    environment = inputs.build_environment(spark, data_dir)
    run_date = environment.settings.run_date
    exported = export_tables(environment, environment.table_datasets, run_date)
    exports = {name: read_export(environment.lake, name, run_date) for name in exported}
    # The column names can stand in for the header, since reading fails on any file with a different one.
    headers = [(name, ",".join(df.columns)) for name, df in exports.items()]
    metrics = create_literal_df(spark, headers, "dataset string, header string").join(
        compute_table_metrics(exports), "dataset"
    )
    return metrics.drop("min_id", "max_id")


def bronze_orders_as_text(
    spark: SparkSession, data_dir: str, source_table: str = ORDERS.source_table
) -> DataFrame:
    """Export one table, log the number of rows written, and return the stored rows with every column as a string."""
    environment = inputs.build_environment(spark, data_dir)
    dataset = environment.dataset_for(source_table)
    run_date = environment.settings.run_date
    export_tables(environment, [dataset], run_date)
    return read_export(environment.lake, dataset.name, run_date, typed=False)


def bronze_clients_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clients and return each record's id and raw CSV text."""
    environment = inputs.build_environment(spark, data_dir)
    run_date = environment.settings.run_date
    export_tables(environment, [environment.configured(CLIENTS)], run_date)
    folder = environment.lake.exports(CLIENTS.name).folder_of(run_date)
    records = read_records(folder, CLIENTS.name, run_date).filter("record_no > 0")
    records_with_id = records.withColumn(
        "id_text", F.substring_index("raw_text", ",", 1)
    )
    return records_with_id.select(from_text("id_text", LONG).alias("id"), "raw_text")


def products_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product snapshots to one CSV folder per run date and read them back unchanged."""
    lake = inputs.build_environment(spark, data_dir).lake
    write_exports(lake, PRODUCTS.name, inputs.product_snapshots(spark, data_dir))
    return read_exports(lake, PRODUCTS.name, PRODUCTS.schema)


def source_parallel_scan(
    spark: SparkSession, data_dir: str, source_table: str = ORDERS.source_table
) -> DataFrame:
    """Read a large table in the configured number of key ranges, returning each row once with its range index."""
    environment = inputs.build_environment(spark, data_dir)
    dataset = environment.dataset_for(source_table)
    partition_col = dataset.split_column or dataset.columns[0]
    return environment.source.read_slices(
        source_table, partition_col, environment.settings.source_slices
    )


def source_slice_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows each connection would read with equal-width and with quantile-based key ranges."""
    environment = inputs.build_environment(spark, data_dir)
    partition_col = environment.configured(ORDERS).split_column
    num_partitions = environment.settings.source_slices
    orders = inputs.table(spark, data_dir, ORDERS)
    key_range = orders.agg(F.min(partition_col), F.max(partition_col)).first()
    boundaries = {
        "equal_width": compute_equal_width_boundaries(*key_range, num_partitions),
        "equal_rows": compute_quantile_boundaries(
            orders, partition_col, num_partitions
        ),
    }
    return measure_partition_sizes(orders, partition_col, boundaries)
