"""Test database reads partitioned by key range."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up_shop import write_tables
from tests.support import assert_matches_sql, to_multiset, create_df, run_duckdb_query
from tillhouse.queries.bronze import source_parallel_scan, source_slice_balance
from tillhouse.sources.database import Database
from tillhouse.sources.key_ranges import compute_equal_width_boundaries
from tillhouse.sources.tables import DatabaseTables
from tillhouse.storage.database_warehouse import DatabaseWarehouse


def create_df_with_keys(spark, keys, key_type="long"):
    return create_df(
        spark, [(key, 1) for key in keys], f"`the key` {key_type}, quantity int"
    )


def create_table_with_keys(
    spark, jdbc_options, keys, key_type="long"
) -> DatabaseTables:
    database = Database(spark, jdbc_options)
    database.append("sales", create_df_with_keys(spark, keys, key_type))
    return DatabaseTables(database)


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    ("bounds", "slices", "cuts"),
    [
        ((None, None), 4, []),
        ((5, 5), 4, []),
        ((1, 100), 1, []),
        ((1, 2), 16, [2]),
        ((0, 99), 4, [25, 50, 75]),
        ((-(2**63), 2**63 - 1), 2, [0]),
    ],
)
def test_computes_equal_width_boundaries(bounds, slices, cuts):
    assert compute_equal_width_boundaries(*bounds, slices) == cuts


@pytest.mark.parametrize(
    ("key_type", "keys", "slices_used"),
    [
        ("long", [], 0),
        ("long", [None, None], 1),
        ("long", [None, 3, 3, *range(-20, 20)], 4),
        ("long", [-(2**63), None, 0, 2**63 - 1], 3),
        ("date", [None, *(date(2021, 11, day) for day in range(1, 10))], 4),
        (
            "timestamp_ntz",
            [
                None,
                *(
                    datetime(2021, 11, day, hour)
                    for day in range(1, 10)
                    for hour in (0, 23)
                ),
            ],
            4,
        ),
    ],
)
def test_each_row_is_read_once_by_its_jdbc_partition(
    spark, jdbc_options, key_type, keys, slices_used
):
    partitioned_df = create_table_with_keys(
        spark, jdbc_options, keys, key_type
    ).read_slices("sales", "the key", 4)
    rows = partitioned_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset((key, 1) for key in keys)
    assert all(row.task == row.slice_no for row in rows)
    assert len({row.slice_no for row in rows}) == slices_used


@pytest.mark.parametrize("earlier_keys", [[], range(390)])
def test_outlier_key_does_not_skew_partitions_on_initial_or_later_loads(
    spark, jdbc_options, earlier_keys
):
    keys = [None, -5, *range(400), 2**40]
    source = create_table_with_keys(spark, jdbc_options, keys)
    balanced_df = source.read_in_parallel(
        "sales", "the key", 4, create_df_with_keys(spark, earlier_keys)
    )
    assert max(count_rows_per_partition(balanced_df)) < 115
    assert to_multiset(balanced_df) == to_multiset((key, 1) for key in keys)


def test_outlier_keys_do_not_skew_warehouse_read(spark, jdbc_options):
    keys = [*range(1580), *(2**power for power in range(40, 60))]
    warehouse = DatabaseWarehouse(Database(spark, jdbc_options))
    warehouse.publish({"sales": create_df_with_keys(spark, keys)})
    assert max(count_rows_per_partition(warehouse.read("sales"))) <= 2 * len(keys) / 16


@pytest.mark.parametrize(
    ("ids", "most"), [([*range(1599), 2**40], 200), ([*range(15), *[99] * 1585], 1585)]
)
def test_parallel_scan_is_as_balanced_as_key_distribution_allows(
    spark, tmp_path, ids, most
):
    data_dir = write_tables(
        tmp_path, {"shop_orders": [(order_id, 1, 1, 1, 1, None) for order_id in ids]}
    )
    assert (
        max(
            count
            for _, count in source_parallel_scan(spark, data_dir)
            .groupBy("slice_no")
            .count()
            .collect()
        )
        <= most
    )


def test_parallel_scan_returns_each_row_once_in_ascending_key_ranges(spark, data_dir):
    misplaced_rows_sql = """
        SELECT * FROM (SELECT DISTINCT order_id, slice_no FROM scanned)
        QUALIFY slice_no NOT BETWEEN 0 AND 15 OR order_id IS NULL AND slice_no > 0
            OR slice_no < lag(slice_no) OVER (ORDER BY order_id NULLS FIRST, slice_no DESC)
    """
    scanned_df = source_parallel_scan(spark, data_dir)
    assert_matches_sql(
        scanned_df.drop("slice_no"), "SELECT * FROM shop_orders", data_dir
    )
    assert run_duckdb_query(misplaced_rows_sql, data_dir, scanned=scanned_df) == []


def test_rejects_sql_injection_in_table_name(spark, jdbc_options):
    with pytest.raises(ValueError, match="not a plain table name"):
        Database(spark, jdbc_options).read("sales; DROP TABLE sales")


def test_slice_balance_counts_every_row_for_both_partitioning_methods(spark, data_dir):
    count_mismatches_sql = """
        SELECT * FROM balance WHERE row_count != (
            SELECT count(*) FROM shop_orders
            WHERE order_id BETWEEN min_key AND max_key OR order_id IS NULL AND slice_no = 0
        )
    """
    balance_df = source_slice_balance(spark, data_dir)
    assert run_duckdb_query(count_mismatches_sql, data_dir, balance=balance_df) == []
    totals_sql = "SELECT unnest(['equal_width', 'equal_rows']), count(*) FROM shop_orders HAVING count(*) > 0"
    assert to_multiset(balance_df.groupBy("method").sum("row_count")) == to_multiset(
        run_duckdb_query(totals_sql, data_dir)
    )
