"""Tests for the CLI, run in-process on the shared test SparkSession."""

from datetime import datetime

import pytest

from tests.made_up_shop import write_tables
from tests.support import FRIDAY, SATURDAY, to_multiset, session_settings
from tillhouse.cli import main
from tillhouse.datasets import AISLES
from tillhouse.session import SESSION_DEFAULTS
from tillhouse.storage.stored_warehouse import FileWarehouse


@pytest.fixture(autouse=True)
def small_shop(spark, lake, tmp_path):
    rows = {
        "shop_aisles": [(1, "tea")] * 2,
        "stock_responses": [(1, FRIDAY, datetime(2021, 11, 20), 200, "[]")],
    }
    settings = {
        "spark.tillhouse.lake": lake.root.path,
        "spark.tillhouse.source.folder": write_tables(tmp_path / "shop", rows),
        "spark.tillhouse.tables": "shop_aisles",
    }
    with session_settings(spark, SESSION_DEFAULTS | settings):
        yield


def test_running_steps_individually_populates_warehouse(lake, capsys):
    assert main(["publish", "--date", "2021-11-19"]) == 1
    for step in ("export", "pull", "silver", "publish", "verify"):
        assert main([step, "--date", "2021-11-19"]) == 0
    assert "aisles: equal, 1 and 1 rows" in capsys.readouterr().out
    assert FileWarehouse(lake.warehouse_folder()).run_dates() == {
        "aisles": FRIDAY,
        "outOfStock": FRIDAY,
    }


def test_missing_stock_response_fails_unless_dataset_is_excluded(lake):
    assert main(["pull", "--date", "2021-11-19", "--through", "2021-11-20"]) == 1
    assert lake.documents().dates() == [FRIDAY]
    assert main(["run", "--date", "2021-11-20"]) == 1
    assert main(["run", "--date", "2021-11-20", "--only", "aisles"]) == 0
    assert main(["run", "--date", "2021-11-19", "--only", "aisles"]) == 3


def test_inbox_loads_files_and_maintain_lists_expired_snapshots(lake, tmp_path, capsys):
    (tmp_path / "aisles").mkdir()
    for day in (FRIDAY, SATURDAY):
        (tmp_path / "aisles" / f"{day}.csv").write_text("aisle_id,aisle\n2,jam\n")
    assert main(["inbox", str(tmp_path)]) == main(["maintain"]) == 0
    assert capsys.readouterr().out.split() == [
        lake.silver(AISLES).folder_of(FRIDAY).path
    ]
    assert lake.silver(AISLES).dates() == [FRIDAY, SATURDAY]


def test_adopt_ingests_only_dates_with_delivered_files(lake, tmp_path):
    (tmp_path / "aisles-2021-11-20.csv").write_text("aisle_id,aisle\n2,jam\n2,jam\n")
    path_args = [
        "--exports",
        f"{tmp_path}/{{dataset}}-{{ds}}.csv",
        "--documents",
        f"{tmp_path}/{{ds}}.json",
    ]
    assert (
        main(
            [
                "adopt",
                "--date",
                "2021-11-19",
                "--through",
                "2021-11-20",
                *path_args,
                "--only",
                "aisles",
            ]
        )
        == 1
    )
    assert to_multiset(lake.silver(AISLES).read()) == to_multiset(
        [(2, "jam", SATURDAY)]
    )
    assert to_multiset(
        FileWarehouse(lake.warehouse_folder()).read("aisles")
    ) == to_multiset([(2, "jam")])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run"], "give the run date"),
        (["run", "--date", "2021-11-19", "--only", "isles"], "no such dataset: isles"),
    ],
)
def test_run_rejects_missing_date_or_unknown_dataset(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)


def test_queries_are_listed_and_run_by_name(spark, awkward_tables, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "stockout_spells" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "stockout_spells",
                "--data",
                awkward_tables,
                "--out",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()
