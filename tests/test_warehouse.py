"""Contract tests for both warehouse backends: loads are atomic, and stale run dates are rejected."""

from datetime import datetime
from threading import Event

import pytest
from pyspark.sql import functions as F

from tests.made_up_shop import NAMES, TIMES
from tests.support import FRIDAY, SATURDAY, SUNDAY, to_multiset, create_df
from tillhouse.datasets import CLIENTS, OUT_OF_STOCK
from tillhouse.quality.integrity import reconcile_copies
from tillhouse.sources.database import Database
from tillhouse.storage.database_warehouse import DatabaseWarehouse
from tillhouse.storage.scratch import materialize
from tillhouse.storage.stored_warehouse import FileWarehouse
from tillhouse.storage.warehouse import WriteMode, TableExistsError

MONDAY_NOON = datetime(2021, 11, 15, 12)
TUESDAY_NOON = datetime(2021, 11, 16, 12)


@pytest.fixture(params=["stored", "database"])
def warehouse(request, spark, lake, jdbc_options):
    if request.param == "stored":
        return FileWarehouse(lake.warehouse_folder())
    return DatabaseWarehouse(Database(spark, jdbc_options))


def ids(spark, *values):
    return create_df(spark, ([value] for value in values), "id long")


def read_table_ids(warehouse, table) -> list:
    return sorted(row.id for row in warehouse.read(table).collect())


def create_changes_df(spark, inserts=(), deletes=()):
    rows = [("insert", *row) for row in inserts] + [("delete", *row) for row in deletes]
    return create_df(
        spark, rows, "change_type string, product_id long, date timestamp_ntz"
    )


def test_publish_preserves_edge_case_values_and_types(spark, warehouse):
    tables = {
        "clients": create_df(
            spark, [(2**63 - 1, name, None) for name in NAMES], CLIENTS.schema
        ),
        "outOfStock": create_df(
            spark, [(None, timestamp) for timestamp in TIMES], OUT_OF_STOCK.schema
        ),
    }
    warehouse.publish(tables, FRIDAY)
    for table, df in warehouse.read_together(tables).items():
        assert df.dtypes == tables[table].dtypes
        assert to_multiset(df) == to_multiset(tables[table])


def test_publish_overwrites_unless_run_date_is_stale(spark, warehouse):
    assert warehouse.publish({"stores": ids(spark, 1, 2)}, SATURDAY)
    assert warehouse.publish({"stores": ids(spark, 2, 3)}, SATURDAY)
    assert not warehouse.publish(
        {"stores": ids(spark, 9), "aisles": ids(spark, 9)}, FRIDAY
    )
    assert read_table_ids(warehouse, "stores") == [2, 3]
    assert warehouse.publish({"stores": ids(spark)}, SUNDAY)
    assert read_table_ids(warehouse, "stores") == []
    assert warehouse.run_dates() == {"stores": SUNDAY}


def test_append_is_idempotent_per_run_date(spark, warehouse):
    loads = [(1, FRIDAY), (2, SATURDAY), (2, SATURDAY)]
    assert [
        warehouse.publish({"stores": ids(spark, store_id)}, run_date, WriteMode.APPEND)
        for store_id, run_date in loads
    ] == [True, True, False]
    assert read_table_ids(warehouse, "stores") == [1, 2]


def test_error_mode_fails_if_any_table_exists(spark, warehouse):
    warehouse.publish({"stores": ids(spark, 1)}, FRIDAY, WriteMode.ERROR)
    with pytest.raises(TableExistsError, match="stores"):
        warehouse.publish(
            {"aisles": ids(spark, 2), "stores": ids(spark, 2)},
            SATURDAY,
            WriteMode.ERROR,
        )
    assert not warehouse.has_table("aisles")


def test_failed_publish_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.publish({"stores": ids(spark, 1), "aisles": ids(spark, 1)}, FRIDAY)
    failing_df = spark.range(3).filter(
        F.assert_true(F.col("id") < 2, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish({"stores": ids(spark, 2), "aisles": failing_df}, SATURDAY)
    assert warehouse.run_dates() == {"stores": FRIDAY, "aisles": FRIDAY}
    assert (
        read_table_ids(warehouse, "stores")
        == read_table_ids(warehouse, "aisles")
        == [1]
    )


def test_apply_changes_uses_null_safe_full_row_match_and_is_idempotent(
    spark, warehouse
):
    retained_rows = [(1, MONDAY_NOON), (2, None)]
    deleted_rows = [(1, None), (None, None), (1, TUESDAY_NOON)]
    warehouse.apply_changes(
        "reports", create_changes_df(spark, retained_rows + deleted_rows), None, FRIDAY
    )
    changes_df = create_changes_df(spark, [(None, MONDAY_NOON)], deleted_rows)
    assert warehouse.apply_changes("reports", changes_df, FRIDAY, SATURDAY)
    assert not warehouse.apply_changes("reports", changes_df, FRIDAY, SATURDAY)
    assert to_multiset(warehouse.read("reports")) == to_multiset(
        [*retained_rows, (None, MONDAY_NOON)]
    )
    with pytest.raises(ValueError, match="changes since"):
        warehouse.apply_changes("reports", changes_df, FRIDAY, SUNDAY)


def test_upsert_replaces_rows_by_key_and_preserves_run_date(spark, warehouse):
    min_long = -(2**63)
    warehouse.publish(
        {
            "clients": create_df(
                spark, [(1, "Ann", 1), (min_long, "Bo", 1)], CLIENTS.schema
            )
        },
        FRIDAY,
    )
    for rows in ([(1, None, 2), (2, "Cy", 2)], [(2, "Di", 3)], []):
        warehouse.upsert("clients", create_df(spark, rows, CLIENTS.schema), "id")
    assert to_multiset(warehouse.read("clients")) == to_multiset(
        [(1, None, 2), (2, "Di", 3), (min_long, "Bo", 1)]
    )
    assert warehouse.run_dates() == {"clients": FRIDAY}


@pytest.mark.parametrize(
    ("column", "near", "far"), [("id long", 1, 2**40), ("id string", "a", "b")]
)
def test_file_warehouse_upsert_skips_files_outside_key_range(
    spark, lake, column, near, far
):
    warehouse = FileWarehouse(lake.warehouse_folder())
    warehouse.publish({"stores": create_df(spark, [(near,)], column)})
    warehouse.upsert("stores", create_df(spark, [(far,)], column), "id")
    files_before = set(warehouse.read("stores").inputFiles())
    warehouse.upsert("stores", create_df(spark, [(near,)], column), "id")
    assert to_multiset(
        spark.read.parquet(*files_before & set(warehouse.read("stores").inputFiles()))
    ) == to_multiset([(far,)])
    assert to_multiset(warehouse.read("stores")) == to_multiset([(near,), (far,)])


def test_file_warehouse_reads_have_snapshot_isolation(spark, lake):
    warehouse = FileWarehouse(lake.warehouse_folder())
    warehouse.publish({"stores": ids(spark, 1)}, FRIDAY)
    snapshot_df = warehouse.read("stores")
    warehouse.publish({"stores": ids(spark, 2)}, SATURDAY)
    assert to_multiset(snapshot_df) == to_multiset([(1,)])
    assert read_table_ids(warehouse, "stores") == [2]


def test_multi_table_read_is_consistent_during_concurrent_publish(
    spark, warehouse, monkeypatch
):
    warehouse.publish({"stores": ids(spark, 1), "aisles": ids(spark, 1)}, FRIDAY)
    stores_read = Event()
    republished = Event()
    original_read = warehouse.read

    def republish_once():
        if not republished.is_set():
            republished.set()
            warehouse.publish(
                {"stores": ids(spark, 2), "aisles": ids(spark, 2)}, FRIDAY
            )

    def read_with_concurrent_publish(table):
        if table == "aisles":
            assert stores_read.wait(120)
            republish_once()
        df = materialize(original_read(table))
        stores_read.set()
        return df

    monkeypatch.setattr(warehouse, "read", read_with_concurrent_publish)
    tables = warehouse.read_together(["stores", "aisles"])
    store_rows = to_multiset(tables["stores"])
    republish_once()
    assert to_multiset(tables["aisles"]) == store_rows


def test_file_warehouse_allows_only_additive_schema_evolution(spark, lake):
    warehouse = FileWarehouse(lake.warehouse_folder())
    warehouse.publish({"stores": ids(spark, 1)}, FRIDAY)
    warehouse.publish(
        {"stores": create_df(spark, [(2, "kiosk")], "id long, type string")},
        SATURDAY,
        WriteMode.APPEND,
    )
    with pytest.raises(ValueError, match="lack id, type"):
        warehouse.publish({"stores": create_df(spark, [("3",)], "id string")}, SUNDAY)
    assert to_multiset(warehouse.read("stores")) == to_multiset(
        [(1, None), (2, "kiosk")]
    )


def test_file_warehouse_apply_changes_rewrites_only_affected_partitions(spark, lake):
    warehouse = FileWarehouse(lake.warehouse_folder())
    warehouse.apply_changes(
        "reports", create_changes_df(spark, [(1, MONDAY_NOON), (2, None)]), None, FRIDAY
    )
    warehouse.apply_changes(
        "reports", create_changes_df(spark, [(3, TUESDAY_NOON)]), FRIDAY, SATURDAY
    )
    files_before = set(warehouse.read("reports").inputFiles())
    warehouse.apply_changes(
        "reports",
        create_changes_df(spark, [(4, TUESDAY_NOON)], [(2, None)]),
        SATURDAY,
        SUNDAY,
    )

    unchanged_files = files_before & set(warehouse.read("reports").inputFiles())
    assert to_multiset(spark.read.parquet(*unchanged_files)) == to_multiset(
        [(1, MONDAY_NOON)]
    )
    assert to_multiset(warehouse.read("reports")) == to_multiset(
        [(1, MONDAY_NOON), (3, TUESDAY_NOON), (4, TUESDAY_NOON)]
    )


@pytest.mark.parametrize("truncate", ["false", "true"])
def test_database_publish_preserves_table_definition_and_rolls_back_on_failure(
    spark, jdbc_options, truncate
):
    database = Database(spark, {**jdbc_options, "truncate": truncate})
    database.transact(['CREATE TABLE stores ("id" BIGINT PRIMARY KEY)'])
    warehouse = DatabaseWarehouse(database)
    for run_date in (FRIDAY, SATURDAY):
        warehouse.publish(
            {"aisles": ids(spark, run_date.day), "stores": ids(spark, run_date.day)},
            run_date,
        )
    with pytest.raises(Exception, match="duplicate key"):
        warehouse.publish({"aisles": ids(spark, 2), "stores": ids(spark, 2, 2)}, SUNDAY)

    assert (
        read_table_ids(warehouse, "stores")
        == read_table_ids(warehouse, "aisles")
        == [SATURDAY.day]
    )
    assert database.query(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE '%STAGE%'"
    ).isEmpty()


def test_duplicates_from_task_retry_are_not_published(spark, jdbc_options, monkeypatch):
    database = Database(spark, jdbc_options)

    def append_with_duplicate(table, df):
        monkeypatch.undo()
        database.append(table, df)
        database.append(table, ids(spark, 1))

    monkeypatch.setattr(database, "append", append_with_duplicate)
    warehouse = DatabaseWarehouse(database)
    warehouse.publish({"stores": ids(spark, 1, 2)}, FRIDAY)
    assert read_table_ids(warehouse, "stores") == [1, 2]


def test_reconciliation_ignores_row_order_but_detects_data_changes(spark):
    original = [(1, "a", None), (2, "", 5)]
    copies = {
        "reordered": original[::-1],
        "emptied": [],
        "doubled": original * 2,
        "text_nulled": [(1, "a", None), (2, None, 5)],
        "null_moved": [(None, "a", 1), (2, "", 5)],
        "values_swapped": [(2, "a", None), (1, "", 5)],
    }

    def create_tables(rows_by_name):
        return {
            name: create_df(spark, rows, CLIENTS.schema)
            for name, rows in {**rows_by_name, "both_empty": []}.items()
        }

    matching_df = reconcile_copies(
        create_tables(dict.fromkeys(copies, original)), create_tables(copies)
    ).filter("is_equal")
    assert {row.dataset for row in matching_df.collect()} == {"reordered", "both_empty"}
