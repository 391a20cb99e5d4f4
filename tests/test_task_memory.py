"""Tests that no task holds a large share of a table in memory, even if the table is a single file split."""

from contextlib import contextmanager

import pytest

from tests import made_up_shop
from tests.support import (
    FRIDAY,
    assert_matches_sql,
    to_multiset,
    session_settings,
    task_metrics,
)
from tillhouse.datasets import OUT_OF_STOCK
from tillhouse.marts.baskets import find_frequent_product_pairs
from tillhouse.marts.stock import estimate_lost_sales
from tillhouse.operators import partitions
from tillhouse.operators.frames import streamed_lookup_join
from tillhouse.plans.silver import write_snapshot
from tillhouse.queries import (
    marts,
    marts_sql,
    models,
    quality,
    quality_sql,
    silver,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

LINES = 100_000
FEW_ROWS = LINES // 5
# Peak execution memory stays below this for tasks that stream rows or aggregate them into few groups.
STREAMING_BYTES = 3 * 2**20

SMALL_TASK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.minPartitionNum": "32",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write synthetic single-file tables. One client has a third of the order lines, and a few are duplicated."""
    folder = tmp_path_factory.mktemp("one_split")
    empty_dir = made_up_shop.write_tables(tmp_path_factory.mktemp("no_rows"), {})
    ids_df = spark.range(0, LINES + 100, 1, 1).selectExpr(f"id % {LINES} AS id")
    ts_expr = "timestampadd(MINUTE, int(id DIV 10), TIMESTAMP_NTZ'2022-02-16')"
    populated_tables = {
        "shop_orders": ids_df.selectExpr(
            "id DIV 4",
            "id % 97",
            "if(id % 3 = 0, 0, id % 5000)",
            "id % 7",
            "2",
            ts_expr,
        ),
        "out_of_stock": ids_df.selectExpr("id % 20000", ts_expr),
        "shop_clients": spark.range(0, 10_000, 1, 1).selectExpr(
            "id", "md5(string(id))", "id % 5"
        ),
    }
    for table in made_up_shop.SCHEMAS:
        empty_df = spark.read.parquet(f"{empty_dir}/{table}.parquet")
        populated_tables.get(table, empty_df).toDF(*empty_df.columns).write.parquet(
            f"{folder}/{table}.parquet"
        )
    return str(folder)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the size thresholds so the synthetic tables are planned like gigabyte-scale ones."""
    monkeypatch.setattr(partitions, "BYTES_PER_TASK", 32 * 2**10)
    with session_settings(spark, SMALL_TASK_CONF):
        yield


@contextmanager
def rows_held_by_tasks(spark, folder):
    """Yield a list, filled on exit from Spark's event log, of rows read per task (0 if it only streamed them)."""
    buffered_counts = []
    with task_metrics(spark, folder) as tasks:
        yield buffered_counts
    for task in tasks:
        rows_read = (
            task["Input Metrics"]["Records Read"]
            + task["Shuffle Read Metrics"]["Total Records Read"]
        )
        buffered_counts.append(
            rows_read if task["Peak Execution Memory"] > STREAMING_BYTES else 0
        )


def test_deduplication_partition_count_scales_with_input_size(spark, shop):
    orders_df = spark.read.parquet(f"{shop}/shop_orders.parquet")
    baseline_df, tripled_df = map(
        partitions.distinct_rows,
        [orders_df, orders_df.union(orders_df).union(orders_df)],
    )
    assert baseline_df.count() == tripled_df.count() == LINES
    assert baseline_df.rdd.getNumPartitions() > 10
    assert tripled_df.rdd.getNumPartitions() == pytest.approx(
        3 * baseline_df.rdd.getNumPartitions(), abs=2
    )


def test_deduplication_uses_session_shuffle_partitions_when_size_is_unknown(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1, None), (None, 1)] * 2, 1),
        "`a.b` int, c int",
    )
    distinct_df = partitions.distinct_rows(df)
    assert to_multiset(distinct_df) == to_multiset([(1, None), (None, 1)])
    assert distinct_df.rdd.getNumPartitions() <= 32


def test_demand_forecast_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert len(models.demand_forecast(spark, shop).collect()) == 97 * 14
    assert max(buffered_counts) < FEW_ROWS


def test_lost_sales_estimate_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            marts.lost_sales_estimate(spark, shop), marts_sql.LOST_SALES, shop
        )
    assert max(buffered_counts) < FEW_ROWS


def test_lost_sales_estimate_bounds_task_memory_with_one_shuffle_partition(
    spark, tmp_path
):
    # 1,000 products each sell 2 units a day for 100 days, except on day one, when they are out of stock and sell 1.
    ts_expr = (
        "timestampadd(DAY, int(id % 100), TIMESTAMP_NTZ'2022-02-16') AS order_date"
    )
    columns = [
        "id AS order_id",
        "id DIV 100 AS product_id",
        "if(id % 100 = 0, 1, 2) AS quantity",
        ts_expr,
    ]
    spark.range(0, LINES, 1, 1).selectExpr(*columns).write.parquet(f"{tmp_path}/orders")
    orders_df = spark.read.parquet(f"{tmp_path}/orders")
    reports_df = spark.range(1000).selectExpr(
        "id AS product_id", "TIMESTAMP_NTZ'2022-02-16' AS date"
    )
    one_partition = session_settings(spark, {"spark.sql.shuffle.partitions": "1"})
    with one_partition, rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert to_multiset(estimate_lost_sales(orders_df, reports_df)) == to_multiset(
            (product_id, 1, 99, 1, 198, 1.0) for product_id in range(1000)
        )
    assert max(buffered_counts) < FEW_ROWS


def test_order_facts_bounds_task_memory_with_skewed_client_key(spark, shop, tmp_path):
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            marts.order_facts(spark, shop), marts_sql.DENORMALIZED_ORDER_LINES, shop
        )
    assert max(buffered_counts) < FEW_ROWS


def test_streamed_lookup_join_with_small_table_does_not_shuffle_facts(spark, capsys):
    streamed_lookup_join(
        spark.range(LINES), spark.range(10).selectExpr("id", "-id AS value"), "id"
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_warehouse_load_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            warehouse.warehouse_load(spark, shop), warehouse_sql.TABLE_METRICS, shop
        )
    assert max(buffered_counts) < FEW_ROWS


def test_daily_store_sales_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            marts.daily_store_sales(spark, shop), marts_sql.DAILY_STORE_SALES, shop
        )
    assert max(buffered_counts) < FEW_ROWS


def test_duplicate_orders_report_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            quality.duplicate_orders_report(spark, shop),
            quality_sql.DUPLICATE_ORDER_LINES,
            shop,
        )
    assert max(buffered_counts) < FEW_ROWS


def test_client_activity_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            marts.client_activity(spark, shop), marts_sql.CLIENT_SUMMARIES, shop
        )
    assert max(buffered_counts) < FEW_ROWS


def test_basket_pairs_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            marts.basket_pairs(spark, shop), marts_sql.PRODUCT_PAIRS, shop
        )
    assert max(buffered_counts) < FEW_ROWS


def test_frequent_product_pairs_bounds_task_memory_with_high_fan_out(spark, tmp_path):
    # Each row, column and diagonal of a 47x47 product grid is an order. The 6,627 lines yield 152,421 distinct pairs.
    order_id_expr = "explode(array(id DIV 47, 100 + id % 47, 200 + (id DIV 47 + id) % 47)) AS order_id"
    grid_df = spark.range(47 * 47).selectExpr(
        order_id_expr, "id AS product_id", "1 AS quantity"
    )
    extra_orders_df = spark.range(4).selectExpr("300 + id DIV 2", "id % 2", "1")
    two_partitions = session_settings(spark, {"spark.sql.shuffle.partitions": "2"})
    with two_partitions, rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert to_multiset(
            find_frequent_product_pairs(grid_df.union(extra_orders_df))
        ) == to_multiset([(0, 1, 3, 5, 5, 3 / 5, 3 * 143 / 25)])
    assert max(buffered_counts) < FEW_ROWS


def test_warehouse_verification_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            warehouse.warehouse_verification(spark, shop),
            warehouse_sql.VERIFIED_TABLES,
            shop,
        )
    assert max(buffered_counts) < FEW_ROWS


def test_write_snapshot_bounds_task_memory_with_highly_compressed_input(
    spark, lake, tmp_path
):
    # Sorted by product and day, the reports compress to less than one byte per row.
    ts_expr = "timestampadd(DAY, int(id % 1000), TIMESTAMP_NTZ'2019-02-16') AS date"
    spark.range(0, LINES, 1, 1).selectExpr(
        "id DIV 1000 AS product_id", ts_expr
    ).write.parquet(f"{tmp_path}/reports")
    reports_df = spark.read.parquet(f"{tmp_path}/reports")
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        write_snapshot(lake, OUT_OF_STOCK, reports_df.union(reports_df), FRIDAY)
    assert to_multiset(lake.silver(OUT_OF_STOCK).read_date(FRIDAY)) == to_multiset(
        reports_df
    )
    assert max(buffered_counts) < FEW_ROWS


def test_hourly_sales_stream_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert_matches_sql(
            streams.stream_hourly_store_sales(spark, shop),
            streams_sql.HOURLY_SALES,
            shop,
        )
    assert max(buffered_counts) < FEW_ROWS


def test_orders_day_layout_bounds_task_memory(spark, shop, tmp_path):
    with rows_held_by_tasks(spark, tmp_path) as buffered_counts:
        assert (
            sum(
                row.line_count
                for row in silver.orders_day_layout(spark, shop).collect()
            )
            == LINES
        )
    assert max(buffered_counts) < FEW_ROWS
