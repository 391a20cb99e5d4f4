"""Build the sources, lake and warehouse for a pipeline run from the settings."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import SparkSession

from tillhouse.datasets import (
    OUT_OF_STOCK,
    RESPONSE_SCHEMA,
    SHOP_DATASETS,
    Dataset,
    get_dataset_name,
    build_schema,
)
from tillhouse.settings import PREFIX, Settings
from tillhouse.sources.database import Database
from tillhouse.sources.key_ranges import infer_split_column
from tillhouse.sources.stock_service import LiveService, RecordedService, StockService
from tillhouse.sources.tables import DatabaseTables, ParquetTables, TableSource
from tillhouse.storage.database_warehouse import DatabaseWarehouse
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.stored_warehouse import FileWarehouse
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Environment:
    """Sources and sinks for a pipeline run, connected lazily on first access.

    Falls back to file-based tables when a database or service is not configured. An unreachable
    database triggers the same fallback with a warning, unless the settings require the databases.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        if not settings.lake_root:
            raise ValueError(f"{PREFIX}lake is not set")
        self.spark = spark
        self.settings = settings
        self.lake = Lake(Folder(spark, settings.lake_root), settings.service_file)

    @cached_property
    def stored_tables(self) -> ParquetTables:
        """The Parquet tables used as a fallback for the sources."""
        if not self.settings.source_folder:
            raise ValueError(
                f"a source is neither configured and reachable, nor is {PREFIX}source.folder set"
            )
        return ParquetTables(self.spark, self.settings.source_folder)

    @cached_property
    def source(self) -> TableSource:
        """The shop's source tables, read over JDBC or from the Parquet fallback."""
        database = self._reachable("source", self.settings.source_jdbc)
        return DatabaseTables(database) if database else self.stored_tables

    @cached_property
    def service(self) -> StockService:
        """The live stock service if configured, otherwise its recorded responses."""
        if self.settings.service_http:
            return LiveService(self.spark, self.settings.service_http)
        return RecordedService(
            self.stored_tables.read("stock_responses", RESPONSE_SCHEMA)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse database if available, otherwise file-based tables in the lake."""
        database = self._reachable("warehouse", self.settings.warehouse_jdbc)
        return (
            DatabaseWarehouse(database)
            if database
            else FileWarehouse(self.lake.warehouse_folder())
        )

    @cached_property
    def table_datasets(self) -> list[Dataset]:
        """A dataset for each configured source table."""
        datasets = [self.dataset_for(table) for table in self.settings.tables]
        names = [dataset.name for dataset in (*datasets, OUT_OF_STOCK)]
        if len(set(names)) < len(names):
            raise ValueError(
                f"two of the tables {self.settings.tables} and the stock service feed the same dataset"
            )
        return datasets

    @property
    def datasets(self) -> list[Dataset]:
        """All datasets to process, shared by every pipeline layer."""
        return [*self.table_datasets, self.configured(OUT_OF_STOCK)]

    def dataset_for(self, source_table: str) -> Dataset:
        """Return the dataset for a source table, inferring the schema from the source if none is declared."""
        name = get_dataset_name(source_table)
        for dataset in SHOP_DATASETS:
            if dataset.name == name:
                return self.configured(replace(dataset, source_table=source_table))
        schema = build_schema(
            **{
                field.name: field.dataType
                for field in self.source.read(source_table).schema
            }
        )
        return self.configured(
            Dataset(
                name,
                schema,
                source_table,
                name,
                split_column=infer_split_column(schema),
            )
        )

    def configured(self, dataset: Dataset) -> Dataset:
        """Return the dataset with the warehouse table and split column settings applied."""
        table = self.settings.warehouse_tables.get(
            dataset.name, dataset.warehouse_table
        )
        suffix = self.settings.warehouse_suffix
        return replace(
            dataset,
            warehouse_table=table.removesuffix(suffix) + suffix,
            split_column=self.settings.split_columns.get(
                dataset.name, dataset.split_column
            ),
        )

    def _reachable(self, role: str, jdbc_options: Mapping[str, str]) -> Database | None:
        database = Database(self.spark, jdbc_options) if jdbc_options else None
        if database and database.is_reachable():
            return database
        if self.settings.require_databases:
            raise ConnectionError(
                f"the {role} database is required, but {'out of reach' if database else 'not set'}"
            )
        if database:
            log.warning(
                "the %s database is out of reach; stored tables are used instead", role
            )
        return None
