"""Test reruns and backfills of the silver layer. The malformed records are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import (
    FRIDAY,
    SATURDAY,
    SUNDAY,
    to_multiset,
    list_data_files,
    create_df,
    make_landed_feed,
)
from tillhouse.datasets import AISLES, DEPARTMENTS, ORDERS, RECORD_SCHEMA
from tillhouse.plans import silver
from tillhouse.quality.repairs import realign_columns_by_name
from tillhouse.sources.csv_records import LandedRecords


def test_deduplicates_after_casting_and_writes_malformed_rows_to_silver_and_rejects(
    spark, lake
):
    records = [
        "8,tea",
        "+8,tea",
        '008,"tea"',
        "8,Tea",
        "8,tea ",
        ",",
        ",",
        "x,jam",
        "y,jam",
    ]
    counts = silver.conform(lake, make_landed_feed(spark, AISLES, {FRIDAY: records}))
    assert counts == silver.LoadCounts(
        typed_rows=9, malformed_rows=2, silver_rows=5, rejects=2
    )
    expected = [(8, "tea"), (8, "Tea"), (8, "tea "), (None, None), (None, "jam")]
    assert to_multiset(lake.silver(AISLES).read_date(FRIDAY)) == to_multiset(expected)
    assert to_multiset(
        lake.rejects(AISLES).read().select("record_no", "raw_text")
    ) == to_multiset([(8, "x,jam"), (9, "y,jam")])


def test_rerun_overwrites_only_its_partitions_even_with_empty_input(spark, lake):
    silver.conform(
        lake,
        make_landed_feed(
            spark, AISLES, dict.fromkeys([FRIDAY, SATURDAY, SUNDAY], ["x,tea"])
        ),
    )
    sunday_files = list_data_files(lake.silver(AISLES).folder_of(SUNDAY))
    silver.conform(
        lake, make_landed_feed(spark, AISLES, {FRIDAY: [], SATURDAY: ["1,jam"]})
    )

    assert to_multiset(lake.silver(AISLES).read()) == to_multiset(
        [(1, "jam", SATURDAY), (None, "tea", SUNDAY)]
    )
    assert to_multiset(lake.rejects(AISLES).read().select("ds")) == to_multiset(
        [(SUNDAY,)]
    )
    assert list_data_files(lake.silver(AISLES).folder_of(SUNDAY)) == sunday_files
    assert lake.silver(AISLES).is_sealed(FRIDAY)
    assert (
        spark.read.parquet(lake.silver(AISLES).folder_of(FRIDAY).path).schema
        == AISLES.schema
    )


def test_writes_nothing_for_date_with_missing_input(spark, lake):
    feeds = [
        make_landed_feed(spark, AISLES, {FRIDAY: ["1,a"], SATURDAY: ["x,a"]}),
        make_landed_feed(spark, DEPARTMENTS, {FRIDAY: []}),
    ]
    with pytest.raises(silver.MissingInputError, match="departments on 2021-11-20"):
        silver.load_silver(lake, feeds, [FRIDAY, SATURDAY])
    assert not lake.root.exists()

    assert silver.backfill_silver(lake, feeds, [FRIDAY, SATURDAY]) == {FRIDAY}
    assert lake.silver(AISLES).dates() == lake.silver(DEPARTMENTS).dates() == [FRIDAY]
    assert lake.rejects(AISLES).dates() == []


def test_as_of_read_returns_latest_complete_snapshot_even_if_empty(spark, lake):
    aisles_df = create_df(spark, [(1, "tea")], AISLES.schema)
    assert silver.read_snapshot_as_of(lake, AISLES, SUNDAY).isEmpty()
    silver.write_snapshot(lake, AISLES, aisles_df, FRIDAY)
    lake.silver(AISLES).replace_date(SUNDAY, aisles_df)

    as_of_sunday_df = silver.read_snapshot_as_of(lake, AISLES, SUNDAY)
    assert to_multiset(as_of_sunday_df) == to_multiset([(1, "tea", FRIDAY)])
    assert all("ds=2021-11-19" in file for file in as_of_sunday_df.inputFiles())
    silver.write_snapshot(lake, AISLES, aisles_df.limit(0), SATURDAY)
    assert silver.read_snapshot_as_of(lake, AISLES, SUNDAY).isEmpty()


def test_overwriting_one_order_partition_leaves_others_untouched(spark, lake):
    friday_order, saturday_order, undated_order = (
        (1, 1, 1, 1, 1, day and datetime(2021, 11, day, 23)) for day in (19, 20, None)
    )
    silver.overwrite_order_partitions(
        lake,
        create_df(
            spark,
            [friday_order, friday_order, saturday_order, undated_order],
            ORDERS.schema,
        ),
    )
    orders_table = silver.orders_by_day(lake)
    other_partition_files = list_data_files(orders_table.folder) - list_data_files(
        orders_table.folder_of(SATURDAY)
    )

    corrected_order = (2, *saturday_order[1:])
    silver.overwrite_order_partition(
        lake,
        create_df(
            spark,
            [corrected_order, corrected_order, (3, *friday_order[1:])],
            ORDERS.schema,
        ),
        SATURDAY,
    )
    assert to_multiset(orders_table.read()) == to_multiset(
        [(*friday_order, FRIDAY), (*corrected_order, SATURDAY), (*undated_order, None)]
    )
    assert other_partition_files < list_data_files(orders_table.folder)


@pytest.mark.parametrize("day", [date.min, date.max])
def test_sentinel_date_is_written_as_regular_partition(spark, lake, day):
    orders_df = create_df(
        spark,
        [(1, 1, 1, 1, 1, datetime(day.year, day.month, day.day, 12))],
        ORDERS.schema,
    )
    assert silver.overwrite_order_partitions(lake, orders_df) == {day}
    silver.overwrite_order_partition(lake, orders_df, day)
    assert to_multiset(
        silver.orders_by_day(lake).read().select("order_id", "order_day")
    ) == to_multiset([(1, day)])


def test_loads_file_with_columns_realigned_by_name(spark, lake):
    lines = ["AISLE,shelf,aisle_id", '"tea, ""green""",top,1', ",low,", "short,2"]
    records_df = create_df(
        spark,
        [
            (1, "aisles", FRIDAY, record_no, line)
            for record_no, line in enumerate(lines)
        ],
        RECORD_SCHEMA,
    )
    silver.conform(
        lake,
        LandedRecords(realign_columns_by_name(records_df, [AISLES]), [AISLES]).feed(
            AISLES
        ),
    )
    assert to_multiset(lake.silver(AISLES).read_date(FRIDAY)) == to_multiset(
        [(1, 'tea, "green"'), (None, None)]
    )
