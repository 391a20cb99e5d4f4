"""Tests for failure handling in the daily run: missing inputs, crashes, reruns and out-of-order run dates."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from tests.made_up_shop import write_tables
from tests.support import (
    FRIDAY,
    SATURDAY,
    to_multiset,
    list_data_files,
    create_df,
    make_landed_feed,
)
from tillhouse.datasets import AISLES, CLIENTS, OUT_OF_STOCK, STORES
from tillhouse.environment import Environment
from tillhouse.plans import silver
from tillhouse.plans.daily import count_rows_by_layer, run_day, run_landed_day
from tillhouse.plans.gold import publish_run_date, verify_run_date
from tillhouse.settings import Settings
from tillhouse.sources.database import Database
from tillhouse.storage.warehouse import StaleRunDateError


@pytest.fixture
def open_shop(spark, tmp_path):
    """Return a factory that overwrites the source tables and creates a fresh Environment with no cached state."""

    def create_environment(
        aisle: str = "tea", status: int = 200, **overrides
    ) -> Environment:
        responses = [
            (day.day, day, datetime(2021, 12, 1), status, '[{"product_id": 7}]')
            for day in (FRIDAY, SATURDAY)
        ]
        rows = {
            "shop_aisles": [(1, aisle)] * 2,
            "shop_stores": [(1, 2, 3)],
            "stock_responses": responses,
        }
        default_settings = Settings(
            lake_root=str(tmp_path / "lake"),
            source_folder=write_tables(tmp_path / "shop", rows),
            tables=("shop_aisles", "shop_stores"),
        )
        return Environment(spark, replace(default_settings, **overrides))

    return create_environment


def test_missing_stock_response_stops_run_at_bronze_and_retry_reuses_exports(open_shop):
    environment = open_shop(status=503)
    with pytest.raises(silver.MissingInputError, match="out_of_stock"):
        run_day(environment, FRIDAY)
    assert environment.lake.silver(AISLES).dates() == []
    export_files = list_data_files(environment.lake.exports(AISLES.name).folder)

    environment = open_shop()
    assert run_day(environment, FRIDAY).keys() == {"aisles", "stores", "out_of_stock"}
    assert list_data_files(environment.lake.exports(AISLES.name).folder) == export_files
    assert to_multiset(environment.warehouse.read("outOfStock")) == to_multiset(
        [(7, None)]
    )


def test_silver_crash_publishes_nothing_and_restart_skips_completed_datasets(
    open_shop, monkeypatch
):
    original_conform = silver.conform

    def crash_during_aisles_load(lake, feed, *args):
        if feed.dataset != AISLES:
            return original_conform(lake, feed, *args)
        lake.silver(AISLES).replace_date(FRIDAY, feed.rows())
        raise OSError("made-up crash")

    environment = open_shop()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(silver, "conform", crash_during_aisles_load)
        run_day(environment, FRIDAY)
    with pytest.raises(silver.MissingInputError, match="aisles"):
        publish_run_date(environment, environment.datasets, FRIDAY)
    assert environment.warehouse.run_dates() == {}
    stores_files = list_data_files(environment.lake.silver(STORES).folder)

    environment = open_shop()
    assert run_day(environment, FRIDAY).keys() == {"aisles"}
    assert list_data_files(environment.lake.silver(STORES).folder) == stores_files
    assert to_multiset(environment.warehouse.read("aisles")) == to_multiset(
        [(1, "tea")]
    )
    assert environment.warehouse.run_dates() == dict.fromkeys(
        ["aisles", "stores", "outOfStock"], FRIDAY
    )
    expected_counts = [
        ("aisles", 2, 1, 1, 0, 3),
        ("stores", 1, 1, 1, 0, 0),
        ("out_of_stock", 1, 1, 1, 1, 0),
    ]
    assert to_multiset(
        count_rows_by_layer(environment, environment.datasets, FRIDAY)
    ) == to_multiset(expected_counts)


def test_failed_pull_does_not_fall_back_to_previous_response(open_shop):
    run_day(open_shop(), FRIDAY, [OUT_OF_STOCK])
    with pytest.raises(silver.MissingInputError, match="out_of_stock"):
        run_day(open_shop(status=503), FRIDAY, [OUT_OF_STOCK])


def test_rerun_overwrites_partition_and_stale_date_leaves_warehouse_unchanged(
    open_shop,
):
    for aisle, day in [("tea", SATURDAY), ("jam", SATURDAY)]:
        run_day(open_shop(aisle), day, [AISLES])
    for aisle in ("early", "late"):
        with pytest.raises(StaleRunDateError):
            run_day(environment := open_shop(aisle), FRIDAY, [AISLES])
    assert to_multiset(environment.lake.silver(AISLES).read()) == to_multiset(
        [(1, "late", FRIDAY), (1, "jam", SATURDAY)]
    )
    assert to_multiset(environment.warehouse.read("aisles")) == to_multiset(
        [(1, "jam")]
    )
    assert to_multiset(verify_run_date(environment, [AISLES], FRIDAY)) == to_multiset(
        [("aisles", 1, 1, False)]
    )


def test_run_landed_day_can_treat_missing_input_as_empty(spark, open_shop):
    environment = open_shop()
    feeds = [make_landed_feed(spark, AISLES, {SATURDAY: ["1,tea"]})]
    with pytest.raises(silver.MissingInputError, match="aisles"):
        run_landed_day(environment, feeds, FRIDAY)
    run_landed_day(environment, feeds, FRIDAY, missing_is_empty=True)
    assert environment.warehouse.read("aisles").isEmpty()


def test_failed_export_does_not_block_other_tables(open_shop):
    environment = open_shop()
    with pytest.raises(Exception, match="no_such_table"):
        run_day(
            environment, FRIDAY, [replace(STORES, source_table="no_such_table"), AISLES]
        )
    assert environment.lake.exports(AISLES.name).receipt(FRIDAY)["rows"] == 2


def test_jdbc_to_jdbc_run_handles_table_without_declared_schema(
    spark, open_shop, jdbc_options
):
    database = Database(spark, jdbc_options)
    clients = [(i % 20 or None, f'"{i % 20}",\n', None) for i in range(30)]
    vouchers = [(Decimal("12.50"), True, FRIDAY), (None, None, None)]
    database.append(
        "shop.clients",
        create_df(spark, clients, "id int, fullname string, location_area_id int"),
    )
    database.append(
        "shop.vouchers",
        create_df(
            spark, vouchers * 2, "worth decimal(6, 2), is_used boolean, issued date"
        ),
    )
    environment = open_shop(
        tables=("shop.clients", "shop.vouchers"),
        require_databases=True,
        source_jdbc=jdbc_options,
        source_slices=3,
        warehouse_jdbc=jdbc_options,
        warehouse_tables={CLIENTS.name: "dwh.customers"},
    )
    for day in (FRIDAY, SATURDAY):
        run_day(environment, day)
        assert (
            len(list_data_files(environment.lake.exports(CLIENTS.name).folder_of(day)))
            == 3
        )

    assert to_multiset(database.read("dwh.customers")) == to_multiset(set(clients))
    assert to_multiset(database.read("vouchers")) == to_multiset(vouchers)
    assert to_multiset(database.read(OUT_OF_STOCK.warehouse_table)) == to_multiset(
        [(7, None)]
    )
    assert (
        verify_run_date(environment, environment.datasets, SATURDAY)
        .filter("NOT is_equal")
        .isEmpty()
    )
