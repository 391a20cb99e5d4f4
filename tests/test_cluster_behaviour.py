"""Tests for cluster-specific behaviour: data skew, task retries, scan efficiency and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    FRIDAY,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    create_df,
    session_settings,
)
from tillhouse.datasets import LONG, ORDERS, STORES, build_schema
from tillhouse.operators.frames import lookup_join
from tillhouse.operators.rows import deduplicate_by_key
from tillhouse.plans.silver import LoadCounts, conform
from tillhouse.queries import (
    inputs,
    marts,
    marts_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tillhouse.sources.exports import read_export_feed, write_export
from tillhouse.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
    temporary_table,
)

# Lower the thresholds so that Spark plans a few thousand rows as it would terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skewed_join_key_is_split_across_tasks_even_between_aggregations_on_that_key(
    spark,
):
    facts_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = deduplicate_by_key(
        spark.range(90_000).selectExpr("id DIV 2 AS key", "id AS value"), "key"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        grouped = lookup_join(facts_df, lookup_df, "key").groupBy(
            "key", F.spark_partition_id()
        )
        group_counts = grouped.agg(
            F.count("*").alias("rows"), F.max("payload"), F.max("value")
        ).collect()
    assert sum(group.rows for group in group_counts) == 90_000
    assert max(group.rows for group in group_counts) < 9_000


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake):
    table = lake.table("skewed", build_schema(id=LONG), "ds")
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", f"date_add(DATE'{FRIDAY}', if(id < 10, 1, 0)) AS ds"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        table.replace_dates_in(table.gathered(df))
    assert len(list_data_files(table.folder_of(FRIDAY))) >= 6


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(silver.silver_orders, silver_sql.TYPED_ORDERS, id="silver_orders"),
        pytest.param(
            marts.order_facts, marts_sql.DENORMALIZED_ORDER_LINES, id="order_facts"
        ),
        pytest.param(
            streams.stream_stockout_order_alerts,
            streams_sql.LINES_SOLD_DURING_STOCKOUT,
            id="alerts",
        ),
    ],
)
def test_results_are_unchanged_with_auto_broadcast_disabled(
    spark, awkward_tables, query, sql
):
    with session_settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)


def test_dataset_and_date_filters_are_pushed_down_and_records_are_parsed_once(
    spark, sample_tables, capsys
):
    orders_df = inputs.get_landed_feed(spark, sample_tables, ORDERS).rows()
    plan = get_query_plan(
        orders_df.filter(F.col("ds") == FRIDAY).filter("order_id > 0"), capsys
    )
    assert "EqualTo(dataset,orders)" in plan
    assert "EqualTo(ds,2021-11-19)" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (marts.client_activity, 4),
        (marts.daily_store_sales, 2),
        (marts.department_sales_rollup, 5),
    ],
)
def test_aggregate_queries_scan_orders_once(
    spark, sample_tables, capsys, query, shuffles
):
    plan = get_query_plan(query(spark, sample_tables), capsys)
    assert plan.count("shop_orders.parquet") == 1
    assert plan.count("hashpartitioning") <= shuffles


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    stores_df = (
        spark.range(0, 60_000, 1, 2)
        .selectExpr("id DIV 2", "1L", "2L")
        .toDF(*STORES.columns)
    )
    flaky_df = stores_df.mapInArrow(fail_at_end_of_first_attempt, stores_df.schema)
    assert write_export(lake, STORES.name, flaky_df, FRIDAY) == 60_000
    assert conform(lake, read_export_feed(lake, STORES, FRIDAY)) == LoadCounts(
        60_000, 0, 30_000, 0
    )


def test_append_ignores_temporary_files_from_killed_job(spark, lake):
    table = lake.table("seen", build_schema(id=LONG), "ds")
    df = create_df(spark, [(1, FRIDAY)], "id long, ds date")
    # Simulate an application that crashed after a task commit but before the job commit.
    df.drop("ds").write.parquet(
        f"{table.folder.path}/_temporary/0/task_1_0001_m_000000/ds={FRIDAY}"
    )
    table.append_new(df, [FRIDAY])
    assert to_multiset(table.read()) == to_multiset(df)


def test_intermediate_results_are_stored_in_checkpoint_folder(spark):
    checkpoint_folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    assert all(
        str(checkpoint_folder) in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    paths_before = set(checkpoint_folder.iterdir())
    with temporary_table(spark.range(3)) as df:
        assert df.count() == 3
        assert len(set(checkpoint_folder.iterdir()) - paths_before) == 1
    assert set(checkpoint_folder.iterdir()) == paths_before


def test_checkpoint_folder_is_required_on_a_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(fake_spark)
