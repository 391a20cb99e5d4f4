"""Compare each query expressible in SQL with its reference SQL on sample, edge-case and empty data."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries import (
    bronze,
    bronze_sql,
    history,
    history_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    warehouse,
    warehouse_sql,
)
from tillhouse.session import map_concurrently

SQL_REFERENCE_CASES = [
    (bronze.bronze_api_pull, bronze_sql.LANDED_DOCUMENTS),
    (bronze.bronze_api_backfill, bronze_sql.PULL_OUTCOMES),
    (bronze.bronze_export_tables, bronze_sql.EXPORT_METRICS),
    (bronze.bronze_orders_as_text, bronze_sql.ORDERS_AS_TEXT),
    (bronze.bronze_clients_csv_dialect, bronze_sql.CLIENT_RECORDS),
    (bronze.products_csv_round_trip, bronze_sql.PRODUCT_SNAPSHOTS),
    (silver.silver_daily_load, silver_sql.LOAD_COUNTS),
    (silver.silver_backfill, silver_sql.EXPECTED_BACKFILL_OUTCOMES),
    (silver.silver_orders, silver_sql.TYPED_ORDERS),
    (silver.silver_products, silver_sql.TYPED_PRODUCTS),
    (silver.silver_clients, silver_sql.TYPED_CLIENTS),
    (silver.silver_lookups, silver_sql.TYPED_LOOKUPS),
    (silver.silver_out_of_stock, silver_sql.TYPED_STOCK_REPORTS),
    (silver.snapshot_as_of, silver_sql.PRODUCTS_AS_OF_NEW_YEAR),
    (warehouse.daily_run, warehouse_sql.ROWS_PER_LAYER),
    (warehouse.orders_source_to_warehouse, warehouse_sql.DISTINCT_ORDERS),
    (warehouse.new_table_onboarding, warehouse_sql.DISTINCT_EVENTS),
    (warehouse.warehouse_load, warehouse_sql.TABLE_METRICS),
    (warehouse.warehouse_verification, warehouse_sql.VERIFIED_TABLES),
    (warehouse.warehouse_refresh_newest, warehouse_sql.LATEST_PRODUCT_SNAPSHOT),
    (history.product_snapshot_diff, history_sql.PRODUCT_CHANGES),
    (history.product_history, history_sql.PRODUCT_VERSIONS),
    (history.clients_upsert, history_sql.MERGED_CLIENTS),
    (history.orders_incremental_load, history_sql.ORDER_CHANGES),
    (history.out_of_stock_accumulate, history_sql.STOCK_HISTORY),
    (upkeep.client_erasure, upkeep_sql.ERASED_AND_REMAINING),
    (quality.csv_header_check, quality_sql.HEADER_VERDICTS),
    (quality.csv_rejects, quality_sql.INVALID_RECORDS),
    (quality.csv_header_repair, quality_sql.REALIGNED_RECORDS),
    (quality.api_response_check, quality_sql.RESPONSE_VERDICTS),
    (quality.api_element_rejects, quality_sql.INVALID_ELEMENTS),
    (quality.api_schema_drift, quality_sql.JSON_FIELD_PROFILES),
    (quality.input_readiness, quality_sql.INPUT_STATES),
    (quality.row_count_audit, quality_sql.ROW_COUNT_AUDIT),
    (quality.duplicate_orders_report, quality_sql.DUPLICATE_ORDER_LINES),
    (quality.key_conflicts, quality_sql.CONFLICTING_KEYS),
    (quality.orphan_references, quality_sql.ORPHAN_KEYS),
    (quality.late_orders, quality_sql.LATE_ORDERS),
    (quality.source_reconciliation, quality_sql.DAILY_ORDER_DRIFT),
    (quality.stock_reconciliation, quality_sql.DAILY_STOCK_DRIFT),
    (quality.column_profile, quality_sql.COLUMN_PROFILES),
    (marts.product_dimension, marts_sql.ENRICHED_PRODUCTS),
    (marts.order_facts, marts_sql.DENORMALIZED_ORDER_LINES),
    (marts.client_identity_clusters, marts_sql.CLIENT_IDENTITIES),
    (marts.daily_store_sales, marts_sql.DAILY_STORE_SALES),
    (marts.department_sales_rollup, marts_sql.MONTHLY_ROLLUP),
    (marts.sales_by_historic_department, marts_sql.HISTORIC_DEPARTMENT_SALES),
    (marts.top_products_per_area, marts_sql.BEST_SELLERS),
    (marts.client_activity, marts_sql.CLIENT_SUMMARIES),
    (marts.product_moving_demand, marts_sql.ROLLING_DEMAND),
    (marts.basket_pairs, marts_sql.PRODUCT_PAIRS),
    (marts.frequent_itemsets, marts_sql.PRODUCT_SETS),
    (marts.stockout_spells, marts_sql.STOCKOUT_PERIODS),
    (marts.stockout_rate_by_department, marts_sql.WEEKLY_STOCKOUT_RATES),
    (marts.lost_sales_estimate, marts_sql.LOST_SALES),
    (streams.stream_csv_to_silver, streams_sql.SNAPSHOT_METRICS),
    (streams.stream_to_warehouse, streams_sql.LATEST_READY_ROWS),
    (streams.stream_api_to_silver, streams_sql.DISTINCT_STOCK_REPORTS),
    (streams.stream_products_upsert, streams_sql.LATEST_PRODUCTS),
    (streams.stream_hourly_store_sales, streams_sql.HOURLY_SALES),
    (streams.stream_stockout_order_alerts, streams_sql.LINES_SOLD_DURING_STOCKOUT),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_REFERENCE_CASES,
    ids=[query.__name__ for query, _ in SQL_REFERENCE_CASES],
)
def test_query_matches_reference_sql(
    spark, query, sql, sample_tables, awkward_tables, empty_tables
):
    data_dirs = [sample_tables, awkward_tables, empty_tables]
    map_concurrently(
        spark,
        lambda data_dir: assert_matches_sql(query(spark, data_dir), sql, data_dir),
        data_dirs,
    )
