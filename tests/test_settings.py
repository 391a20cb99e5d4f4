"""Test configuring the sources, lake and warehouse from properties. Hosts and credentials are fake."""

from dataclasses import replace
from pathlib import Path

import pytest

from tillhouse.cli import parse_properties
from tillhouse.datasets import ALL_DATASETS
from tillhouse.environment import Environment
from tillhouse.settings import PREFIX, Settings
from tillhouse.sources.tables import ParquetTables
from tillhouse.storage.stored_warehouse import FileWarehouse

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "tillhouse.properties"


def test_example_config_is_valid_and_configures_all_datasets(spark):
    settings = Settings.from_properties(
        parse_properties(EXAMPLE_CONFIG_PATH.read_text().splitlines())
    )
    assert settings.warehouse_jdbc["url"].endswith("?reWriteBatchedInserts=true")
    assert "change-me" not in repr(settings)
    configured = [
        (dataset.name, dataset.warehouse_table)
        for dataset in Environment(spark, settings).datasets
    ]
    assert configured == [
        (dataset.name, dataset.warehouse_table) for dataset in ALL_DATASETS
    ]


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("lakes", "/lake"),
        ("runDate", "today"),
        ("requireDatabases", "yes"),
        ("source.slices", "0"),
        ("warehouse.mode", "ignore"),
    ],
)
def test_invalid_setting_raises_value_error(name, value):
    with pytest.raises(ValueError):
        Settings.from_properties({PREFIX + name: value})


def test_unreachable_database_falls_back_to_files_unless_required(spark, tmp_path):
    unreachable_jdbc = {"url": "jdbc:derby:memory:never_created"}
    settings = Settings(
        lake_root=str(tmp_path),
        source_folder="shop",
        source_jdbc=unreachable_jdbc,
        warehouse_jdbc=unreachable_jdbc,
    )
    assert isinstance(Environment(spark, settings).source, ParquetTables)
    assert isinstance(Environment(spark, settings).warehouse, FileWarehouse)
    with pytest.raises(ConnectionError, match="out of reach"):
        Environment(
            spark, replace(settings, require_databases=True)
        ).warehouse.run_dates()


@pytest.mark.parametrize("tables", [("orders", "archive.shop_orders"), ("../orders",)])
def test_rejects_table_name_collisions_and_path_traversal(spark, tmp_path, tables):
    with pytest.raises(ValueError):
        list(
            Environment(
                spark, Settings(lake_root=str(tmp_path), tables=tables)
            ).datasets
        )
