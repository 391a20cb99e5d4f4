"""Test each stream with randomly split input increments, a restart between them, and one crash before commit."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.made_up_shop import SCHEMAS, generate_edge_case_rows, write_table
from tests.support import (
    FRIDAY,
    assert_matches_sql,
    to_multiset,
    create_df,
    run_duckdb_query,
)
from tillhouse.datasets import AISLES, OUT_OF_STOCK, SHOP_DATASETS
from tillhouse.environment import Environment
from tillhouse.plans.gold import warehouse_tables
from tillhouse.plans.silver import write_snapshot
from tillhouse.quality.landings import read_quarantined_records
from tillhouse.quality.profiles import union_snapshots, compute_snapshot_metrics
from tillhouse.queries import inputs_sql, quality_sql, silver_sql, streams_sql
from tillhouse.settings import Settings
from tillhouse.sources.tables import ParquetTables
from tillhouse.storage.stored_warehouse import FileWarehouse
from tillhouse.streaming import sales, silver
from tillhouse.streaming import warehouse as run_dates
from tillhouse.streaming.arrivals import add_to_silver
from tillhouse.streaming.batches import for_each_batch

NUM_INCREMENTS = 3


def crash_after_loading(stream, progress, load, every):
    def load_and_crash(batch_df):
        load(batch_df)
        raise OSError("made-up crash")

    return for_each_batch(stream, progress, load_and_crash, every)


@pytest.fixture
def run_in_instalments(spark, tmp_path, monkeypatch):
    """Return a runner that calls ``start_query`` with one stream per table for each increment of edge-case rows."""
    rng = random.Random(5)
    rows_by_table = generate_edge_case_rows()
    input_dir = tmp_path / "inbox"

    def run(start_query, *tables):
        increments = defaultdict(list)
        for table in tables:
            for row in rows_by_table[table]:
                increments[table, rng.randrange(NUM_INCREMENTS)].append(row)

        def process_available_data():
            start_query(
                *(
                    ParquetTables(spark, input_dir).stream(table, SCHEMAS[table])
                    for table in tables
                )
            ).awaitTermination()

        for index in range(NUM_INCREMENTS):
            for table in tables:
                write_table(
                    input_dir / f"{table}.parquet" / f"{index}.parquet",
                    table,
                    increments[table, index],
                )
            if index != 1:
                process_available_data()
                continue
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                for module in (sales, silver, run_dates):
                    patch.setattr(module, "for_each_batch", crash_after_loading)
                process_available_data()

    return run


def test_streams_exports_to_silver_and_quarantines_invalid_records(
    lake, run_in_instalments, awkward_tables
):
    run_in_instalments(
        lambda records_df: silver.stream_exports(records_df, lake, SHOP_DATASETS),
        "landed_csv",
    )
    metrics_df = compute_snapshot_metrics(
        {dataset.name: lake.silver(dataset).read() for dataset in SHOP_DATASETS}
    )
    assert_matches_sql(metrics_df, streams_sql.SNAPSHOT_METRICS, awkward_tables)
    assert_matches_sql(
        read_quarantined_records(lake), quality_sql.INVALID_RECORDS, awkward_tables
    )


def test_marks_ready_run_dates_complete_and_publishes_latest_to_warehouse(
    lake, run_in_instalments, awkward_tables
):
    environment = Environment(lake.spark, Settings(lake_root=lake.root.path))
    run_in_instalments(
        lambda *streams: run_dates.stream_run_dates(*streams, environment),
        "landed_csv",
        "stock_responses",
    )

    ready_dates_sql = f"WITH {inputs_sql.TYPED_ROWS} FROM {silver_sql.READY_DATES}"
    ready_dates = sorted(
        day for (day,) in run_duckdb_query(ready_dates_sql, awkward_tables)
    )
    assert (
        list(filter(lake.silver(AISLES).is_sealed, lake.silver(AISLES).dates()))
        == ready_dates
    )
    assert set(environment.warehouse.run_dates().values()) == {ready_dates[-1]}
    tables = warehouse_tables(environment, environment.datasets)
    published_df = union_snapshots(
        {
            name: df.withColumn("ds", F.lit(ready_dates[-1]))
            for name, df in tables.items()
        }
    )
    assert_matches_sql(published_df, streams_sql.LATEST_READY_ROWS, awkward_tables)


def test_late_rows_mark_completed_snapshot_incomplete(spark, lake):
    write_snapshot(lake, AISLES, create_df(spark, [(1, "tea")], AISLES.schema), FRIDAY)
    add_to_silver(
        lake,
        AISLES,
        create_df(spark, [(2, "jam", FRIDAY)], "aisle_id long, aisle string, ds date"),
        [FRIDAY],
    )
    assert not lake.silver(AISLES).is_sealed(FRIDAY)
    lake.silver(AISLES).seal([FRIDAY], attempt=2)
    assert lake.silver(AISLES).receipt(FRIDAY) == {"attempt": 2}


def test_micro_batches_are_bounded_and_read_once(spark, lake, tmp_path):
    for index in range(3):
        write_table(
            tmp_path / "shop_aisles.parquet" / f"{index}.parquet",
            "shop_aisles",
            [(index, "tea")] * 5,
        )
    stream = ParquetTables(spark, tmp_path).stream(
        "shop_aisles", AISLES.schema, bytes_per_batch=1
    )
    query = for_each_batch(
        stream,
        lake.stream_progress("probe"),
        lambda batch_df: batch_df.union(batch_df).collect(),
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [5, 5, 5]


def test_streams_stock_reports_and_quarantines_invalid_responses(
    lake, run_in_instalments, awkward_tables
):
    run_in_instalments(
        lambda responses_df: silver.stream_stock_reports(responses_df, lake),
        "stock_responses",
    )
    reports_df = silver.stock_reports(lake).read().select(*OUT_OF_STOCK.columns)
    assert_matches_sql(reports_df, streams_sql.DISTINCT_STOCK_REPORTS, awkward_tables)
    quarantined_df = lake.refused_responses().read().select("response_id", "verdict")
    rejected_sql = f"SELECT response_id, verdict FROM ({quality_sql.RESPONSE_VERDICTS}) WHERE verdict != 'accepted'"
    assert to_multiset(quarantined_df) == to_multiset(
        run_duckdb_query(rejected_sql, awkward_tables)
    )


def test_latest_products_match_reference_sql(lake, run_in_instalments, awkward_tables):
    warehouse = FileWarehouse(lake.warehouse_folder())
    run_in_instalments(
        lambda df: silver.stream_latest_records(
            df, "product_id", lake, warehouse, "newest"
        ),
        "product_snapshots",
    )
    assert_matches_sql(
        warehouse.read("newest"), streams_sql.LATEST_PRODUCTS, awkward_tables
    )


def test_hourly_sales_match_reference_sql(lake, run_in_instalments, awkward_tables):
    run_in_instalments(
        lambda orders_df: sales.stream_hourly_sales(orders_df, lake), "shop_orders"
    )
    assert_matches_sql(
        sales.hourly_sales(lake).read(), streams_sql.HOURLY_SALES, awkward_tables
    )


def test_stockout_alerts_match_reference_sql(lake, run_in_instalments, awkward_tables):
    run_in_instalments(
        lambda *streams: sales.stream_stockout_alerts(*streams, lake),
        "shop_orders",
        "out_of_stock",
    )
    assert_matches_sql(
        sales.stockout_alerts(lake).read(),
        streams_sql.LINES_SOLD_DURING_STOCKOUT,
        awkward_tables,
    )


def test_micro_batches_enable_aqe_to_split_skewed_date_partitions(
    spark, lake, awkward_tables
):
    aqe_settings = []
    stream = ParquetTables(spark, awkward_tables).stream(
        "shop_aisles", SCHEMAS["shop_aisles"]
    )

    def record_aqe_setting(batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    for_each_batch(
        stream, lake.stream_progress("probe"), record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]
