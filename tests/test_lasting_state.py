"""Tests for write queries against a lake and warehouse that persist state between runs."""

from datetime import datetime

import pytest

from tests.made_up_shop import write_tables
from tests.support import (
    FRIDAY,
    SATURDAY,
    assert_matches_sql,
    create_df,
    session_settings,
)
from tests.test_queries_against_sql import SQL_REFERENCE_CASES
from tillhouse.datasets import ORDERS
from tillhouse.queries import (
    bronze,
    history,
    quality,
    silver,
    silver_sql,
    streams,
    upkeep,
    warehouse,
    warehouse_sql,
)
from tillhouse.session import map_concurrently
from tillhouse.storage.stored_warehouse import FileWarehouse
from tillhouse.storage.warehouse import StaleRunDateError

# Queries within a group share target tables, so they run sequentially. The groups run concurrently.
PUBLISH_QUERIES = [
    [
        warehouse.daily_run,
        warehouse.orders_source_to_warehouse,
        warehouse.warehouse_load,
        warehouse.warehouse_verification,
        warehouse.warehouse_refresh_newest,
        history.orders_incremental_load,
    ],
    [
        warehouse.new_table_onboarding,
        history.product_history,
        history.clients_upsert,
        streams.stream_products_upsert,
    ],
    [
        history.out_of_stock_accumulate,
        streams.stream_hourly_store_sales,
        streams.stream_stockout_order_alerts,
    ],
]
LAKE_WRITE_QUERIES = [
    [
        silver.silver_orders,
        silver.silver_products,
        silver.silver_clients,
        silver.silver_lookups,
        quality.csv_rejects,
    ],
    [
        bronze.bronze_export_tables,
        bronze.bronze_orders_as_text,
        bronze.bronze_clients_csv_dialect,
    ],
    [
        bronze.bronze_api_pull,
        bronze.bronze_api_backfill,
        silver.silver_out_of_stock,
        quality.api_response_check,
        quality.api_element_rejects,
        streams.stream_api_to_silver,
    ],
    [quality.row_count_audit],
]
FULL_RUN_QUERIES = [
    [streams.stream_csv_to_silver, streams.stream_to_warehouse, silver.silver_backfill]
]
FULL_HISTORY_QUERIES = [
    [upkeep.client_erasure],
    [silver.snapshot_as_of, bronze.products_csv_round_trip],
]


@pytest.fixture(autouse=True)
def lasting_warehouse(spark, lake):
    with session_settings(spark, {"spark.tillhouse.query.lake": lake.root.path}):
        yield FileWarehouse(lake.warehouse_folder())


def run_forward_and_reverse(spark, query_groups, data_dir):
    def run_group(queries):
        for query in [*queries, *reversed(queries)]:
            assert_matches_sql(
                query(spark, data_dir), dict(SQL_REFERENCE_CASES)[query], data_dir
            )

    map_concurrently(spark, run_group, query_groups)


def test_publishing_is_idempotent_and_order_independent(
    spark, lasting_warehouse, awkward_tables
):
    run_forward_and_reverse(spark, PUBLISH_QUERIES, awkward_tables)
    latest_export_sql = f"SELECT * EXCLUDE ds FROM ({silver_sql.TYPED_ORDERS}) QUALIFY ds = max(ds) OVER ()"
    assert_matches_sql(
        lasting_warehouse.read("orders_by_changes"), latest_export_sql, awkward_tables
    )
    assert_matches_sql(
        lasting_warehouse.read("orders"), warehouse_sql.DISTINCT_ORDERS, awkward_tables
    )
    assert_matches_sql(
        lasting_warehouse.read("products"),
        "SELECT DISTINCT * FROM shop_products",
        awkward_tables,
    )


@pytest.mark.parametrize(
    "lists",
    [LAKE_WRITE_QUERIES, FULL_RUN_QUERIES, FULL_HISTORY_QUERIES],
    ids=["parts", "nights", "histories"],
)
def test_lake_loads_are_idempotent_and_order_independent(spark, awkward_tables, lists):
    run_forward_and_reverse(spark, lists, awkward_tables)


def test_load_counts_exclude_other_run_dates(spark, awkward_tables):
    with session_settings(spark, {"spark.tillhouse.runDate": SATURDAY.isoformat()}):
        assert silver.silver_daily_load(spark, awkward_tables).count() == 9
    assert_matches_sql(
        silver.silver_daily_load(spark, awkward_tables),
        silver_sql.LOAD_COUNTS,
        awkward_tables,
    )


def test_failed_api_pull_returns_no_rows_and_preserves_landed_data(
    spark, lake, tmp_path
):
    for status, expected_count in [(200, 1), (503, 0)]:
        response = (1, FRIDAY, datetime(2021, 12, 1), status, "[]")
        data_dir = write_tables(tmp_path / "shop", {"stock_responses": [response]})
        assert bronze.bronze_api_pull(spark, data_dir).count() == expected_count
    assert lake.documents().read().count() == 1


def test_rejected_load_raises_instead_of_returning_stale_rows(
    spark, lasting_warehouse, empty_tables
):
    lasting_warehouse.publish({"orders": create_df(spark, [], ORDERS.schema)}, SATURDAY)
    with pytest.raises(StaleRunDateError):
        warehouse.orders_source_to_warehouse(spark, empty_tables)
