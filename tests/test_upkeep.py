"""Tests for partition rewrites, compaction, retention and erasure in the lake. All personal data is synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FRIDAY,
    SATURDAY,
    SUNDAY,
    to_multiset,
    list_data_files,
    create_df,
    count_input_records,
    task_metrics,
)
from tillhouse.datasets import (
    AISLES,
    CLIENTS,
    DEPARTMENTS,
    LONG,
    ORDERS,
    RECORD_SCHEMA,
    build_schema,
)
from tillhouse.plans.bronze import land_records
from tillhouse.plans.erasure import erase_deleted_clients, find_unerased_copies
from tillhouse.plans.maintenance import maintain_silver
from tillhouse.plans.silver import conform, write_snapshot
from tillhouse.queries.upkeep import client_erasure
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.exports import read_export, write_export
from tillhouse.storage import rewrites
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake


def test_next_writer_completes_rewrite_interrupted_after_delete(
    spark, lake, monkeypatch
):
    def clear_partition_and_fail(table, df):
        table.empty([FRIDAY])
        raise OSError("made-up crash")

    table = lake.table("seen", build_schema(id=LONG), "ds")
    table.append(
        create_df(spark, [(1, FRIDAY), (2, FRIDAY), (1, None)], "id long, ds date")
    )
    table.seal([FRIDAY], attempt=4)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(
            DatePartitionedTable, "replace_dates_in", clear_partition_and_fail
        )
        rewrites.rewrite_partitions(
            table, [FRIDAY, None], lambda df: df.filter("id = 2")
        )
    rewrites.append_incremental(
        table, create_df(spark, [(3, SATURDAY)], "id long, ds date")
    )
    assert to_multiset(table.read()) == to_multiset([(2, FRIDAY), (3, SATURDAY)])
    assert table.receipt(FRIDAY) == {"attempt": 4}


def test_rewrite_scans_table_and_staging_copy_once_each_with_one_shuffle(
    spark, lake, tmp_path
):
    table = lake.table("seen", build_schema(id=LONG), "ds")
    table.append(
        spark.range(1010).selectExpr(
            "id", f"date_add(DATE'{FRIDAY}', int(id >= 1000)) AS ds"
        )
    )
    table.seal([FRIDAY, SATURDAY], attempt=4)
    with task_metrics(spark, tmp_path) as tasks:
        rewrites.rewrite_partitions(
            table, [FRIDAY, SATURDAY], lambda df: df.filter("id DIV 1000 = 0")
        )
    assert count_input_records(tasks) == 1010 + 1000
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        == 1000
    )
    assert to_multiset(table.read()) == to_multiset(
        (row_id, FRIDAY) for row_id in range(1000)
    )
    assert table.receipt(FRIDAY) == table.receipt(SATURDAY) == {"attempt": 4}


def test_failed_rewrite_leaves_no_partial_staging_copy(spark, lake):
    write_snapshot(
        lake, CLIENTS, create_df(spark, [(7, "Quirin", 2)], CLIENTS.schema), FRIDAY
    )
    with pytest.raises(Exception, match="made-up crash"):
        rewrites.rewrite_partitions(
            lake.silver(CLIENTS),
            [FRIDAY],
            lambda df: df.filter("raise_error('made-up crash') = id"),
        )
    assert (find_unerased_copies(lake), lake.silver(CLIENTS).read().count()) == ([], 1)


def test_staging_copy_of_crashed_rewrite_is_reported_only_after_recovery(
    spark, lake, monkeypatch
):
    def simulate_crash(table):
        raise OSError("made-up crash")

    write_snapshot(
        lake, CLIENTS, create_df(spark, [(7, "Quirin", 2)], CLIENTS.schema), FRIDAY
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(rewrites, "_put_in_place", simulate_crash)
        rewrites.rewrite_partitions(lake.silver(CLIENTS), [FRIDAY], lambda df: df)
    assert find_unerased_copies(lake) == []
    discarded_folders = []
    maintain_silver(lake, [CLIENTS], discarded_folders.append)
    (staging_copy,) = find_unerased_copies(lake)
    assert [folder.path for folder in discarded_folders] == [staging_copy.path]


def test_incremental_appends_compact_small_files(spark, lake, monkeypatch):
    monkeypatch.setattr(rewrites, "SPARE_FILES", 2)
    table = lake.table("seen", build_schema(id=LONG), "ds")
    for row_id in range(5):
        rewrites.append_incremental(
            table, create_df(spark, [(row_id, FRIDAY)], "id long, ds date")
        )
    assert to_multiset(table.read_date(FRIDAY)) == to_multiset(zip(range(5)))
    assert len(list_data_files(table.folder)) == 2


def test_maintenance_retains_latest_and_last_complete_dates_and_compacts_to_target_size(
    spark, tmp_path
):
    root = Folder(spark, tmp_path).new_child("lake")
    lake = Lake(root)
    df = spark.range(0, 20_000, 1, 40).selectExpr(
        "id AS aisle_id", "md5(string(id)) AS aisle"
    )
    aisles = lake.silver(AISLES)
    for run_date in (FRIDAY, SATURDAY, SUNDAY):
        aisles.replace_date(run_date, df if run_date == SUNDAY else df.limit(1))
        aisles.seal([run_date])
    write_snapshot(
        lake, DEPARTMENTS, create_df(spark, [], DEPARTMENTS.schema), SATURDAY
    )

    files_per_run = []
    for _ in range(2):
        maintain_silver(lake, [AISLES, DEPARTMENTS], root.remove, file_bytes=300_000)
        files_per_run.append(list_data_files(lake.root))
    assert (
        list(filter(aisles.is_sealed, aisles.dates()))
        == aisles.dates()
        == [SATURDAY, SUNDAY]
    )
    assert to_multiset(aisles.read_date(SUNDAY)) == to_multiset(df)
    assert (len(list_data_files(aisles.folder_of(SUNDAY))), files_per_run[0]) == (
        3,
        files_per_run[1],
    )
    with pytest.raises(ValueError, match="doesn't lie in"):
        root.remove(Folder(spark, tmp_path))


def test_erasure_removes_client_name_from_all_lake_files(spark, lake):
    standard_csv = ["id,fullname,location_area_id", "1,Ann,2", "+7,Quirin,x"]
    files = [standard_csv, ["FULLNAME,ID", "Quirin,7", "7,1"], ["7,Quirin"]]
    records = [
        (file_id, "clients", FRIDAY, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines)
    ]
    records = create_df(spark, records, RECORD_SCHEMA)
    clients = [(1, "", None), (7, "Quirin", 2), (None, "a\nb", 7)]
    land_records(lake, records, [CLIENTS])
    conform(lake, LandedRecords(records, [CLIENTS]).feed(CLIENTS))
    write_export(
        lake, CLIENTS.name, create_df(spark, clients, CLIENTS.schema), SATURDAY
    )
    order_lines = [
        (7, 7, client_id, 7, 7, datetime(2021, 11, 19))
        for client_id in (1, 7, None, 99)
    ]
    write_snapshot(lake, ORDERS, create_df(spark, order_lines, ORDERS.schema), SUNDAY)

    current_df = create_df(spark, clients[:1], CLIENTS.schema)
    assert to_multiset(erase_deleted_clients(lake, current_df)) == to_multiset(
        [("clients", FRIDAY, 1, 3, 1), ("orders", SUNDAY, 0, 0, 1)]
    )
    for path in list_data_files(lake.root):
        assert "Quirin" not in (
            path.read_text()
            if path.suffix == ".csv"
            else str(pq.read_table(path).to_pylist())
        )
    assert to_multiset(lake.rejects(CLIENTS).read().select("raw_text")) == to_multiset(
        [("7,1",)]
    )
    assert to_multiset(read_export(lake, CLIENTS.name, SATURDAY)) == to_multiset(
        clients[::2]
    )
    assert lake.exports(CLIENTS.name).receipt(SATURDAY)["rows"] == 2
    assert erase_deleted_clients(lake, current_df).isEmpty()


def test_header_lookup_in_landed_records_skips_other_datasets_and_data_rows(
    spark, lake, tmp_path
):
    dataset_expr = "if(id < 100000, 'clients', 'orders')"
    df = spark.range(200_000).selectExpr(
        "id DIV 1000", dataset_expr, f"DATE'{FRIDAY}'", "id % 1000", "string(id)"
    )
    landed_df = land_records(
        lake, df.toDF(*RECORD_SCHEMA.fieldNames()), [CLIENTS, ORDERS]
    )
    with task_metrics(spark, tmp_path) as tasks:
        assert (
            len(landed_df.filter("dataset = 'clients' AND record_no = 0").collect())
            == 100
        )
    assert count_input_records(tasks) < 50_000


def test_erasure_handles_duplicate_blank_null_and_undated_records_and_emptied_partition(
    spark, tmp_path
):
    header = ",".join(CLIENTS.columns)
    files = {
        FRIDAY: [header, "1,Ann,2", "7,Quirin,2", "7,Quirin,2", ",Nobody,2", " ", None],
        SATURDAY: [header, "7,Quirin,2"],
        None: [header, "7,Quirin,2", "1,Ann,2"],
    }
    records = [
        (1, "clients", run_date, *line)
        for run_date, lines in files.items()
        for line in enumerate(lines)
    ]
    create_df(spark, records, RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/landed_csv.parquet"
    )
    current_clients = [(1, "Ann", 2), (1, "Ann", 3), (None, "Nobody", 2)]
    create_df(spark, current_clients, CLIENTS.schema).write.parquet(
        f"{tmp_path}/shop_clients.parquet"
    )
    assert to_multiset(client_erasure(spark, str(tmp_path))) == to_multiset(
        [
            ("clients", FRIDAY, 1, 2, 1, 2, 2),
            ("clients", SATURDAY, 1, 1, 1, 0, 0),
            ("clients", None, 1, 1, 0, 1, 0),
        ]
    )
