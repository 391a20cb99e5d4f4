"""Warehouse interface with atomic table updates and protection against stale run dates."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.datasets import validate_table_name


class WriteMode(StrEnum):
    """How to publish to an existing table: overwrite it, append to it, or raise an error."""

    OVERWRITE = "overwrite"
    APPEND = "append"
    ERROR = "error"


class TableExistsError(RuntimeError):
    """Raised when publishing with ``WriteMode.ERROR`` to a table that already exists."""


class StaleRunDateError(RuntimeError):
    """Raised when a load is rejected because the warehouse already holds a later run date."""


class Load(NamedTuple):
    """Metadata for a table load. ``stamp`` is a unique load ID, unless the caller supplies a content identifier."""

    run_date: date | None
    stamp: str

    @classmethod
    def of(cls, run_date: date | None, stamp: str | None = None) -> Load:
        return cls(run_date, stamp or uuid.uuid4().hex)


class Warehouse(ABC):
    """Base class for warehouses that track each table's latest load. Assumes one application writes a table at a time."""

    @abstractmethod
    def loads(self) -> dict[str, Load]:
        """Return the latest load of each published table."""

    @abstractmethod
    def has_table(self, table: str) -> bool:
        """Return whether the table exists, even if it was created externally."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def read_together(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Return a consistent snapshot of ``tables``, even if a load commits during the read."""

    @abstractmethod
    def _load(self, tables: Mapping[str, DataFrame], load: Load, append: bool) -> None:
        """Stage the rows without exposing them to readers, then commit all tables and their run dates atomically."""

    @abstractmethod
    def _change(
        self, table: str, deletes_df: DataFrame, inserts_df: DataFrame, load: Load
    ) -> None:
        """Atomically delete rows matching ``deletes_df`` on its columns, insert ``inserts_df``, and record the load."""

    def run_dates(self) -> dict[str, date | None]:
        """Return the current run date of each published table."""
        return {table: load.run_date for table, load in self.loads().items()}

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        run_date: date | None = None,
        mode: WriteMode = WriteMode.OVERWRITE,
    ) -> bool:
        """Load all ``tables`` atomically, creating any that are missing.

        Return False without writing if any table holds a later run date, or if the same run date
        would be appended twice, which would duplicate its rows.
        """
        table_names = [validate_table_name(table) for table in tables]
        if mode == WriteMode.ERROR and (
            existing_tables := [table for table in table_names if self.has_table(table)]
        ):
            raise TableExistsError(
                f"the warehouse already has {', '.join(existing_tables)}"
            )
        latest_date = self._newest(table_names)
        if (
            run_date
            and latest_date
            and (
                latest_date >= run_date
                if mode == WriteMode.APPEND
                else latest_date > run_date
            )
        ):
            return False
        self._load(tables, Load.of(run_date), append=mode == WriteMode.APPEND)
        return True

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        run_date: date | None,
        goal: date | None = None,
        stamp: str | None = None,
    ) -> None:
        """Overwrite all ``tables`` atomically, or raise ``StaleRunDateError`` if any holds a later run date.

        An incremental rebuild may load an earlier run date, provided no table is past ``goal``, the rebuild's target date.
        """
        latest_date = self._newest([validate_table_name(table) for table in tables])
        goal = goal or run_date
        if latest_date and (goal is None or latest_date > goal):
            raise StaleRunDateError(
                f"{', '.join(tables)} can't go back from run date {latest_date} to {goal}"
            )
        self._load(tables, Load.of(run_date, stamp), append=False)

    def upsert(self, table: str, df: DataFrame, key_column: str) -> None:
        """Upsert ``df`` into an existing table, matching rows on ``key_column``."""
        self._change(
            table, df.select(key_column), df, Load.of(self.run_dates().get(table))
        )

    def apply_changes(
        self,
        table: str,
        changes_df: DataFrame,
        since: date | None,
        run_date: date,
        stamp: str | None = None,
    ) -> bool:
        """Apply a change set to advance a table from run date ``since`` (None for an empty table) to ``run_date``.

        ``changes_df`` has the table's columns plus ``change_type``, which is ``insert`` or ``delete``.
        Return False without writing if the table is already at or past ``run_date``.
        """
        current_run_date = self.run_dates().get(table)
        if current_run_date and current_run_date >= run_date:
            return False
        if current_run_date != since:
            raise ValueError(
                f"{table} holds run date {current_run_date}, but these are the changes since {since}"
            )
        inserts_df = changes_df.filter("change_type = 'insert'").drop("change_type")
        deletes_df = changes_df.filter("change_type = 'delete'").drop("change_type")
        if since is None:
            self.replace({table: inserts_df}, run_date, stamp=stamp)
        else:
            self._change(table, deletes_df, inserts_df, Load.of(run_date, stamp))
        return True

    def _newest(self, tables: Collection[str]) -> date | None:
        return max(filter(None, map(self.run_dates().get, tables)), default=None)
