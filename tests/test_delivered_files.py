"""Tests for ingesting externally delivered files. All file contents, valid or malformed, are synthetic."""

from datetime import datetime

import pytest

from tests.made_up_shop import NAMES, csv_record
from tests.support import (
    FRIDAY,
    SATURDAY,
    to_multiset,
    count_input_records,
    session_settings,
    task_metrics,
)
from tillhouse.datasets import CLIENTS, OUT_OF_STOCK
from tillhouse.plans.silver import load_inbox_files
from tillhouse.sources.csv_files import read_csv_feed, read_records
from tillhouse.sources.deliveries import read_delivered_feeds
from tillhouse.storage.folders import Folder

HEADER = "id,fullname,location_area_id"

# Each case is (raw CSV record, expected typed row, expected reject reason or None).
CLIENT_RECORDS = [
    ("1,plain,10", (1, "plain", 10), None),
    ("2,,11", (2, None, 11), None),
    ('3,"",12', (3, "", 12), None),
    ('4,"a, ""b"", c",13', (4, 'a, "b", c', 13), None),
    ('5,"line1\nline2",14', (5, "line1\nline2", 14), None),
    ("x,badint,15", (None, "badint", 15), "bad_value"),
    ("7,short", (7, "short", None), "too_few_fields"),
    ("8,extra,16,99", (8, "extra", 16), "too_many_fields"),
    ("9,back\\slash,17", (9, "back\\slash", 17), None),
    ('10," lead ",18', (10, " lead ", 18), None),
    ('11,\\N,""', (11, "\\N", None), "bad_value"),
    (",,", (None, None, None), None),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_input_splits(spark, tmp_path, line_end):
    records = [
        HEADER,
        *(csv_record([i, name and name[:400], i]) for i, name in enumerate(NAMES * 2)),
    ]
    (tmp_path / "clients.csv").write_bytes(line_end.join(records).encode())
    conf = {
        "spark.sql.files.maxPartitionBytes": "61",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, conf):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        records_df = read_records(Folder(spark, tmp_path), "clients", FRIDAY)
        assert to_multiset(records_df.select("record_no", "raw_text")) == to_multiset(
            enumerate(records)
        )


def test_fields_are_cast_by_position_and_rejects_keep_raw_text(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        "\n".join([HEADER.upper(), *(text for text, _, _ in CLIENT_RECORDS), "", " "])
    )
    (tmp_path / "swapped.csv").write_text("fullname,id,location_area_id\nAnn,1,2\n")
    feed = read_csv_feed(Folder(spark, tmp_path), CLIENTS, FRIDAY)
    assert to_multiset(feed.rows().drop("ds")) == to_multiset(
        row for _, row, _ in CLIENT_RECORDS
    )
    expected_rejects = [(text, reason) for text, _, reason in CLIENT_RECORDS if reason]
    assert to_multiset(feed.rejects().select("raw_text", "reason")) == to_multiset(
        [*expected_rejects, ("Ann,1,2", "bad_header")]
    )


def test_headers_are_validated_separately_for_files_with_the_same_name(spark, tmp_path):
    for shard, content in {
        "a": f"{HEADER}\n1,Ann,2\n",
        "b": f"{HEADER}\n3,Bo,4\n",
        "c": "who,what\n5,6\n",
    }.items():
        (tmp_path / f"shard={shard}").mkdir()
        (tmp_path / f"shard={shard}" / "data.csv").write_text(content)
    feed = read_csv_feed(Folder(spark, tmp_path), CLIENTS, FRIDAY)
    assert to_multiset(feed.rows().drop("ds")) == to_multiset(
        [(1, "Ann", 2), (3, "Bo", 4)]
    )
    assert to_multiset(feed.rejects().select("raw_text", "reason")) == to_multiset(
        [("5,6", "bad_header")]
    )


def test_inbox_load_infers_partitions_from_paths_and_maps_reordered_columns_by_name(
    spark, lake, tmp_path
):
    (tmp_path / "clients").mkdir()
    (tmp_path / "clients" / "2021-11-31.csv").write_text(f"{HEADER}\n5,Cy,6\n")
    for friday_csv in (f"{HEADER}\n1,Ann,2\n", f"{HEADER}\n"):
        files = {
            "2021-11-19.csv": friday_csv,
            "2021-11-20": "fullname,location_area_id,id\nBo,4,3\n7,8\n",
            "notes": "x",
        }
        for name, content in files.items():
            (tmp_path / "clients" / name).write_text(content)
        loaded_dates = load_inbox_files(
            lake, Folder(spark, tmp_path), [CLIENTS, OUT_OF_STOCK]
        )
    assert loaded_dates == {"clients": {FRIDAY, SATURDAY}, "out_of_stock": set()}
    assert to_multiset(lake.silver(CLIENTS).read()) == to_multiset(
        [(3, "Bo", 4, SATURDAY)]
    )
    assert to_multiset(
        lake.rejects(CLIENTS).read().select("raw_text", "reason")
    ) == to_multiset([("7,8", "bad_header")])


def test_valid_delivery_is_loaded_in_fewer_than_four_scans(spark, lake, tmp_path):
    lines = [HEADER, *(f"{client_id},Ann,2" for client_id in range(200_000))]
    (tmp_path / "clients").mkdir()
    (tmp_path / "clients" / "2021-11-19").write_text("\n".join(lines))
    with task_metrics(spark, tmp_path) as tasks:
        load_inbox_files(lake, Folder(spark, tmp_path), [CLIENTS])
    assert lake.silver(CLIENTS).read().count() == 200_000
    assert count_input_records(tasks) < 4 * len(lines)


@pytest.mark.parametrize("batch_size", ["1", "1000"])
def test_field_spanning_splits_loads_with_null_blank_and_duplicate_records(
    spark, lake, tmp_path, batch_size
):
    name = "\n".join(["a,b", ""] * 40)
    files = {
        "2021-11-19": f'{HEADER}\n1,"{name}",2\n\n,,\n1,Ann,2\n1,Ann,2\nx,"",\n',
        "2021-11-20": f'"{name}",fullname,location_area_id,id\n,"{name}",4,3\n,,,\n7,8\n',
        "2021-11-21": "",
    }
    (tmp_path / "clients").mkdir()
    for run_date, content in files.items():
        (tmp_path / "clients" / run_date).write_text(content)
    conf = {
        "spark.sql.files.maxPartitionBytes": "61",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
    }
    with session_settings(spark, conf):
        assert load_inbox_files(lake, Folder(spark, tmp_path), [CLIENTS]) == {
            "clients": {FRIDAY, SATURDAY}
        }
    silver = lake.silver(CLIENTS)
    null_row = (None, None, None)
    assert to_multiset(silver.read_date(FRIDAY)) == to_multiset(
        [(1, name, 2), null_row, (1, "Ann", 2), (None, "", None)]
    )
    assert to_multiset(silver.read_date(SATURDAY)) == to_multiset(
        [(3, name, 4), null_row]
    )
    rejects_df = lake.rejects(CLIENTS).read().select("record_no", "raw_text", "reason")
    assert to_multiset(rejects_df) == to_multiset(
        [(6, 'x,"",', "bad_value"), (3, "7,8", "bad_header")]
    )


def test_unterminated_quoted_field_fails_the_job(spark, tmp_path):
    (tmp_path / "clients.csv").write_text(f'{HEADER}\n1,"never\nclosed')
    with pytest.raises(Exception, match="ends inside quotes"):
        read_records(Folder(spark, tmp_path), "clients", FRIDAY).collect()


def test_folder_with_uncommitted_write_returns_no_records(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(f"{HEADER}\n1,Ann,2\n")
    (tmp_path / "_temporary").mkdir()
    assert read_records(Folder(spark, tmp_path), "clients", FRIDAY).isEmpty()


def test_dated_files_are_resolved_by_path_template(spark, tmp_path):
    files = {
        "clients/2021-11-19": f"{HEADER}\n1,Ann,2\n",
        "stock.json/2021-11-19": '[\n  {"product_id": 7,\n   "date": "2021-11-18"}\n]',
        "stock.json/2021-11-20": '{"message": "no data for this date"}',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    datasets = [CLIENTS, OUT_OF_STOCK]
    templates = (f"{tmp_path}/{{dataset}}/{{ds}}", f"{tmp_path}/stock.json/{{ds}}")

    clients_feed, stock_feed = read_delivered_feeds(spark, datasets, FRIDAY, *templates)
    assert to_multiset(clients_feed.rows()) == to_multiset([(FRIDAY, 1, "Ann", 2)])
    assert to_multiset(stock_feed.rows()) == to_multiset(
        [(FRIDAY, 7, datetime(2021, 11, 18))]
    )
    assert not any(
        feed.dates
        for feed in read_delivered_feeds(spark, datasets, SATURDAY, *templates)
    )
