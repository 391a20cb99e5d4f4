"""Warehouse implementation backed by a JDBC database."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted
from tillhouse.session import map_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.key_ranges import infer_id_column
from tillhouse.sources.tables import DatabaseTables
from tillhouse.storage.scratch import materialize, temporary_table
from tillhouse.storage.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

LOADS_TABLE = "tillhouse_loads"
MAX_STAGING_ATTEMPTS = 3
MAX_READ_ATTEMPTS = 3


class DatabaseWarehouse(Warehouse):
    """JDBC warehouse that writes staging tables in parallel, then loads the target tables in one transaction.

    Target tables are never dropped, which preserves their definitions, indexes, grants and views.
    """

    def __init__(self, database: Database):
        self._database = database

    def loads(self) -> dict[str, Load]:
        if not self.has_table(LOADS_TABLE):
            return {}
        # Safe to collect: there is one row per table.
        entries = self._database.read(LOADS_TABLE).collect()
        return {
            table: Load(run_date and date.fromisoformat(run_date), stamp)
            for table, run_date, stamp in entries
        }

    def has_table(self, table: str) -> bool:
        return self._database.has_table(table)

    def read(self, table: str) -> DataFrame:
        tables = DatabaseTables(self._database)
        df = tables.read(table)
        id_column = infer_id_column(df.schema)
        return (
            tables.read_in_parallel(table, id_column, self._database.connections)
            if id_column
            else df
        )

    def read_together(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Return a consistent snapshot of ``tables``.

        Connections don't share a transaction, so materialize the tables and retry if a load commits during the read.
        """
        for _ in range(MAX_READ_ATTEMPTS):
            loads_before = self.loads()
            snapshots = map_concurrently(
                self._database.spark,
                lambda table: materialize(self.read(table)),
                tables,
            )
            loads_after = self.loads()
            if all(
                loads_before.get(table) == loads_after.get(table) for table in tables
            ):
                return dict(zip(tables, snapshots))
        raise RuntimeError(
            f"the tables were loaded while they were read, {MAX_READ_ATTEMPTS} times"
        )

    def _load(self, tables: Mapping[str, DataFrame], load: Load, append: bool) -> None:
        with self._staged(list(tables.values())) as staging_tables:
            self._create_missing(tables)
            statements = (
                [] if append else [self._database.emptying(table) for table in tables]
            )
            for (table, df), staging_table in zip(tables.items(), staging_tables):
                statements += [
                    self._insertion(table, staging_table, df.columns),
                    *_build_record_load_statements(table, load),
                ]
            self._database.transact(statements)

    def _change(
        self, table: str, deletes_df: DataFrame, inserts_df: DataFrame, load: Load
    ) -> None:
        # Databases can't hash join on null-safe equality, so issue one DELETE per combination of null columns.
        null_patterns = (
            deletes_df.select(*(F.isnull(quoted(name)) for name in deletes_df.columns))
            .distinct()
            .collect()
        )
        with self._staged([deletes_df, inserts_df]) as (deletes_table, inserts_table):
            statements = [
                self._deletion(
                    table, deletes_table, dict(zip(deletes_df.columns, pattern))
                )
                for pattern in null_patterns
            ]
            statements += [
                self._insertion(table, inserts_table, inserts_df.columns),
                *_build_record_load_statements(table, load),
            ]
            self._database.transact(statements)

    @contextmanager
    def _staged(self, dfs: Sequence[DataFrame]) -> Iterator[list[str]]:
        """Write each DataFrame to a new staging table, yield the table names, and drop the tables on exit."""
        created_tables: list[str] = []

        def materialize_and_stage(df: DataFrame) -> str:
            if _is_file_scan(df):
                return self._stage(df, created_tables)
            # Materialize first so the few tasks holding JDBC connections don't also have to compute the rows.
            with temporary_table(df) as materialized_df:
                return self._stage(materialized_df, created_tables)

        try:
            yield map_concurrently(self._database.spark, materialize_and_stage, dfs)
        finally:
            self._database.transact(
                [
                    f"DROP TABLE {staging_table}"
                    for staging_table in created_tables
                    if self.has_table(staging_table)
                ]
            )

    def _stage(self, df: DataFrame, created_tables: list[str]) -> str:
        # Verify the row count: if an executor is lost just after a commit, the retried task inserts duplicates.
        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"tillhouse_stage_{uuid.uuid4().hex[:12]}"
            created_tables.append(staging_table)
            self._database.append(staging_table, df)
            (actual_count,) = self._database.query(
                f"SELECT COUNT(*) AS arrived FROM {staging_table}"
            ).first()
            if actual_count == expected_count:
                return staging_table
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"the row count of a staging table was wrong {MAX_STAGING_ATTEMPTS} times"
        )

    def _create_missing(self, tables: Mapping[str, DataFrame]) -> None:
        if not self.has_table(LOADS_TABLE):
            columns_ddl = (
                "table_name VARCHAR(255), run_date VARCHAR(10), stamp VARCHAR(64)"
            )
            self._database.transact([f"CREATE TABLE {LOADS_TABLE} ({columns_ddl})"])
        for table, df in tables.items():
            if not self.has_table(table):
                self._database.append(table, df.limit(0))

    def _insertion(self, table: str, staging_table: str, columns: Sequence[str]) -> str:
        columns_sql = ", ".join(map(self._database.quote, columns))
        return f"INSERT INTO {table} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"

    def _deletion(
        self, table: str, staging_table: str, null_pattern: Mapping[str, bool]
    ) -> str:
        conditions = []
        for column, is_null in null_pattern.items():
            target_col, staging_col = (
                f"{qualifier}.{self._database.quote(column)}"
                for qualifier in (table, staging_table)
            )
            conditions.append(
                f"{target_col} IS NULL AND {staging_col} IS NULL"
                if is_null
                else f"{target_col} = {staging_col}"
            )
        return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {' AND '.join(conditions)})"


def _is_file_scan(df: DataFrame) -> bool:
    return df._jdf.queryExecution().optimizedPlan().children().isEmpty() and bool(
        df.inputFiles()
    )


def _build_record_load_statements(table: str, load: Load) -> list[str]:
    run_date_sql = f"'{load.run_date.isoformat()}'" if load.run_date else "NULL"
    escaped_stamp = load.stamp.replace("'", "''")
    return [
        f"DELETE FROM {LOADS_TABLE} WHERE table_name = '{table}'",
        f"INSERT INTO {LOADS_TABLE} VALUES ('{table}', {run_date_sql}, '{escaped_stamp}')",
    ]
