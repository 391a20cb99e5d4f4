"""Configuration, read from the session's ``spark.tillhouse.*`` properties."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.datasets import OUT_OF_STOCK, SHOP_DATASETS
from tillhouse.storage.warehouse import WriteMode

PREFIX = "spark.tillhouse."


@dataclass(frozen=True)
class Settings:
    """Everything that differs between installations; ``conf/tillhouse.properties`` explains each entry."""

    run_date: date | None = None
    lake_root: str | None = None
    query_lake: str | None = None
    tables: tuple[str, ...] = tuple(dataset.source_table for dataset in SHOP_DATASETS)
    require_databases: bool = False
    source_folder: str | None = None
    source_slices: int = 16
    split_columns: Mapping[str, str] = field(default_factory=dict)
    source_jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)
    service_file: str = OUT_OF_STOCK.name
    service_http: Mapping[str, str] = field(default_factory=dict, repr=False)
    warehouse_mode: WriteMode = WriteMode.OVERWRITE
    warehouse_tables: Mapping[str, str] = field(default_factory=dict)
    warehouse_suffix: str = ""
    warehouse_jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        return cls.from_properties(spark.conf.getAll)

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> Settings:
        """Parse the properties that start with ``PREFIX``. Unknown keys raise, so typos don't fall back to defaults."""
        values: dict = {}
        for key, text in properties.items():
            if not key.startswith(PREFIX):
                continue
            name = key.removeprefix(PREFIX)
            group_prefix = next(
                (prefix for prefix in _PREFIXED_PROPERTIES if name.startswith(prefix)),
                None,
            )
            if group_prefix:
                values.setdefault(_PREFIXED_PROPERTIES[group_prefix], {})[
                    name.removeprefix(group_prefix)
                ] = text
            elif name in _SCALAR_PROPERTIES:
                attribute, parse = _SCALAR_PROPERTIES[name]
                values[attribute] = parse(text)
            else:
                raise ValueError(f"unknown setting {key}")
        return cls(**values)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ValueError(f"expected a positive number, not {text!r}")
    return int(text)


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


_SCALAR_PROPERTIES = {
    "runDate": ("run_date", date.fromisoformat),
    "lake": ("lake_root", str),
    "query.lake": ("query_lake", str),
    "tables": ("tables", _parse_names),
    "requireDatabases": ("require_databases", _parse_bool),
    "source.folder": ("source_folder", str),
    "source.slices": ("source_slices", _parse_positive_int),
    "service.file": ("service_file", str),
    "warehouse.mode": ("warehouse_mode", WriteMode),
    "warehouse.suffix": ("warehouse_suffix", str),
}
_PREFIXED_PROPERTIES = {
    "source.split.": "split_columns",
    "source.jdbc.": "source_jdbc",
    "service.http.": "service_http",
    "warehouse.table.": "warehouse_tables",
    "warehouse.jdbc.": "warehouse_jdbc",
}
