"""Tests that incremental merges are idempotent and produce the same tables as a full load."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.made_up_shop import SNAPSHOT_DATES
from tests.support import (
    FRIDAY,
    SATURDAY,
    SUNDAY,
    assert_matches_sql,
    to_multiset,
    create_df,
    make_landed_feed,
)
from tillhouse.datasets import AISLES, CLIENTS, ORDERS
from tillhouse.plans import incremental
from tillhouse.queries import history_sql, inputs
from tillhouse.sources.stock_responses import build_response_feed
from tillhouse.storage.lake import Lake
from tillhouse.storage.stored_warehouse import FileWarehouse
from tillhouse.storage.warehouse import StaleRunDateError


@pytest.fixture
def warehouse(lake):
    return FileWarehouse(lake.warehouse_folder())


def test_table_matches_latest_export_after_each_incremental_load(
    spark, lake, warehouse, awkward_tables
):
    feed = inputs.get_landed_feed(spark, awkward_tables, ORDERS)
    run_dates = sorted(feed.dates)
    for landed_dates in (run_dates[:2], run_dates[:3], run_dates, run_dates):
        incremental.load_changes(
            lake, warehouse, replace(feed, dates=frozenset(landed_dates))
        )
        latest_df = (
            feed.rows().filter(F.col("ds") == landed_dates[-1]).drop("ds").distinct()
        )
        assert to_multiset(warehouse.read("orders")) == to_multiset(latest_df)
    changes_df = (
        incremental.changelog_table(lake, ORDERS)
        .read()
        .select("ds", "change_type", *ORDERS.columns)
    )
    assert_matches_sql(changes_df, history_sql.ORDER_CHANGES, awkward_tables)


def test_incremental_load_fails_without_baseline_export(spark, lake, warehouse):
    incremental.load_changes(
        lake, warehouse, make_landed_feed(spark, AISLES, {FRIDAY: ["1,tea"]})
    )
    with pytest.raises(ValueError, match="whose export is needed"):
        incremental.load_changes(
            lake, warehouse, make_landed_feed(spark, AISLES, {SATURDAY: ["2,jam"]})
        )


def test_table_written_by_another_load_is_rebuilt_unless_newer(spark, lake, warehouse):
    feed = make_landed_feed(
        spark, AISLES, {FRIDAY: ["1,tea"], SATURDAY: ["1,tea", "2,jam"]}
    )
    other_load_tables = {
        "aisles": create_df(spark, [(2, "jam"), (3, "soap")], AISLES.schema)
    }
    for run_date in (FRIDAY, SATURDAY):
        warehouse.publish(other_load_tables, run_date)
        incremental.load_changes(lake, warehouse, feed)
        assert to_multiset(warehouse.read("aisles")) == to_multiset(
            [(1, "tea"), (2, "jam")]
        )
    warehouse.publish(other_load_tables, SUNDAY)
    with pytest.raises(StaleRunDateError):
        incremental.load_changes(lake, warehouse, feed)


def test_new_lake_backfills_changelog_without_rewriting_current_table(
    spark, lake, warehouse
):
    feed = make_landed_feed(spark, AISLES, {FRIDAY: ["1,tea"], SATURDAY: ["2,jam"]})
    new_lake = Lake(lake.root / "new")
    incremental.load_changes(lake, warehouse, feed)
    original_files = warehouse.read("aisles").inputFiles()
    incremental.load_changes(new_lake, warehouse, feed)
    assert incremental.changelog_table(new_lake, AISLES).read().count() == 3
    assert warehouse.read("aisles").inputFiles() == original_files


def test_upsert_applies_corrected_export_for_same_date(spark, lake, warehouse):
    for name in ("Ann", "Zoe"):
        incremental.upsert_exports(
            lake,
            warehouse,
            "clients",
            make_landed_feed(spark, CLIENTS, {FRIDAY: [f"1,{name},5"]}),
        )
    assert to_multiset(warehouse.read("clients")) == to_multiset(
        [(1, "Zoe", 5, FRIDAY, FRIDAY, False)]
    )


def test_upsert_restores_soft_deleted_client(spark, lake, warehouse):
    def upsert_and_read(exports):
        incremental.upsert_exports(
            lake, warehouse, "clients", make_landed_feed(spark, CLIENTS, exports)
        )
        return to_multiset(warehouse.read("clients"))

    expected_after_delete = [
        (1, "Ann", 5, FRIDAY, FRIDAY, True),
        (2, None, None, FRIDAY, SATURDAY, False),
    ]
    assert upsert_and_read(
        {FRIDAY: ["1,Ann,5", "2,Bo,6", ",Nobody,7"], SATURDAY: ["2,,"]}
    ) == to_multiset(expected_after_delete)
    expected_after_restore = [
        (1, "Ann", 8, FRIDAY, SUNDAY, False),
        (2, None, None, FRIDAY, SATURDAY, True),
    ]
    for _ in range(2):
        assert upsert_and_read({SUNDAY: ["1,,1", "1,Ann,8", "1,ann,2"]}) == to_multiset(
            expected_after_restore
        )
    assert to_multiset(
        incremental.null_key_rejects_table(lake, CLIENTS).read()
    ) == to_multiset([(None, "Nobody", 7, FRIDAY)])


def test_incrementally_merged_history_matches_full_rebuild(
    spark, warehouse, awkward_tables
):
    snapshots_df = inputs.product_snapshots(spark, awkward_tables)

    def merge_snapshot(run_date) -> bool:
        snapshot_df = snapshots_df.filter(F.col("ds") == run_date).drop("ds")
        return incremental.merge_snapshot_into_history(
            warehouse, "history", snapshot_df, "product_id", run_date
        )

    incremental.rebuild_history(warehouse, "history", snapshots_df, "product_id", [])
    assert all(map(merge_snapshot, [*SNAPSHOT_DATES, SNAPSHOT_DATES[-1]]))
    assert not merge_snapshot(SNAPSHOT_DATES[0])
    assert_matches_sql(
        warehouse.read("history"), history_sql.PRODUCT_VERSIONS, awkward_tables
    )


def test_stock_reports_can_be_merged_out_of_order(spark, lake, awkward_tables):
    reports_df = build_response_feed(
        inputs.stock_responses(spark, awkward_tables)
    ).rows()
    for date_filter in (F.col("ds") >= SUNDAY, F.col("ds") <= SUNDAY):
        incremental.merge_stock_reports(lake, reports_df.filter(date_filter))
    assert_matches_sql(
        incremental.stock_history_table(lake).read(),
        history_sql.STOCK_HISTORY,
        awkward_tables,
    )
