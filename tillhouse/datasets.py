"""Dataset definitions for the retail chain. Each dataset is defined once and shared by every layer."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()

SHOP_PREFIX = "shop_"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*(\.[A-Za-z][A-Za-z0-9_]*)*")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is safe in SQL and paths (e.g. ``orders``, ``sales.orders``), or raise ``ValueError``."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def get_dataset_name(source_table: str) -> str:
    """Return the dataset name for a source table: ``public.shop_orders`` and ``orders`` both map to ``orders``."""
    return (
        validate_table_name(source_table).rpartition(".")[2].removeprefix(SHOP_PREFIX)
    )


@dataclass(frozen=True)
class Dataset:
    """Definition of a table loaded from a source into the warehouse.

    ``key`` is the logical primary key. No source enforces it, so loads never rely on it.
    ``split_column`` is the integer, date or timestamp column used to range-partition parallel
    JDBC reads; small tables don't need one.
    """

    name: str
    schema: StructType
    source_table: str
    warehouse_table: str
    key: tuple[str, ...] = ()
    split_column: str | None = None

    def __post_init__(self) -> None:
        for name in (self.name, self.source_table, self.warehouse_table):
            validate_table_name(name)
        if "ds" in (column.lower() for column in self.columns):
            raise ValueError(
                f"{self.name} has a column named ds, which is reserved for the run date"
            )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_from_service(self) -> bool:
        """Whether the dataset is pulled from the stock service instead of being exported from the database."""
        return self.name == OUT_OF_STOCK.name


def _make_shop_dataset(
    name: str, schema: StructType, key_columns: int = 1, split_column: str | None = None
) -> Dataset:
    key = tuple(schema.fieldNames()[:key_columns])
    return Dataset(name, schema, SHOP_PREFIX + name, name, key, split_column)


ORDERS = _make_shop_dataset(
    "orders",
    build_schema(
        order_id=LONG,
        product_id=LONG,
        client_id=LONG,
        store_id=LONG,
        quantity=INT,
        order_date=TIME,
    ),
    key_columns=2,
    split_column="order_id",
)
PRODUCTS = _make_shop_dataset(
    "products",
    build_schema(product_id=LONG, product_name=TEXT, aisle_id=LONG, department_id=LONG),
    split_column="product_id",
)
CLIENTS = _make_shop_dataset(
    "clients",
    build_schema(id=LONG, fullname=TEXT, location_area_id=LONG),
    split_column="id",
)
STORES = _make_shop_dataset(
    "stores", build_schema(store_id=LONG, location_area_id=LONG, store_type_id=LONG)
)
AISLES = _make_shop_dataset("aisles", build_schema(aisle_id=LONG, aisle=TEXT))
DEPARTMENTS = _make_shop_dataset(
    "departments", build_schema(department_id=LONG, department=TEXT)
)
LOCATION_AREAS = _make_shop_dataset(
    "location_areas", build_schema(area_id=LONG, area=TEXT)
)
STORE_TYPES = _make_shop_dataset(
    "store_types", build_schema(store_type_id=LONG, type=TEXT)
)
OUT_OF_STOCK = Dataset(
    "out_of_stock",
    build_schema(product_id=LONG, date=TIME),
    "out_of_stock",
    "outOfStock",
)

LOOKUP_DATASETS = (STORES, AISLES, DEPARTMENTS, LOCATION_AREAS, STORE_TYPES)
SHOP_DATASETS = (ORDERS, PRODUCTS, CLIENTS, *LOOKUP_DATASETS)
ALL_DATASETS = (*SHOP_DATASETS, OUT_OF_STOCK)

# Each foreign key is (child, column, parent); the column references the parent's first column.
FOREIGN_KEYS = (
    (ORDERS, "product_id", PRODUCTS),
    (ORDERS, "client_id", CLIENTS),
    (ORDERS, "store_id", STORES),
    (PRODUCTS, "aisle_id", AISLES),
    (PRODUCTS, "department_id", DEPARTMENTS),
    (CLIENTS, "location_area_id", LOCATION_AREAS),
    (STORES, "location_area_id", LOCATION_AREAS),
    (STORES, "store_type_id", STORE_TYPES),
    (OUT_OF_STOCK, "product_id", PRODUCTS),
)

# Schemas for data written by earlier runs: raw CSV export records, raw service responses and typed snapshots.
RECORD_SCHEMA = build_schema(
    file_id=LONG, dataset=TEXT, ds=DAY, record_no=LONG, raw_text=TEXT
)
RESPONSE_SCHEMA = build_schema(
    response_id=LONG, ds=DAY, fetched_at=TIME, status=INT, body=TEXT
)
PRODUCT_SNAPSHOT_SCHEMA = StructType([*PRODUCTS.schema, StructField("ds", DAY)])
