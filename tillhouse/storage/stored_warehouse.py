"""Warehouse implementation backed by Parquet files, for deployments without a database."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import DAY, TIME
from tillhouse.functions.sql_text import quoted
from tillhouse.operators.frames import no_rows, observe_metrics
from tillhouse.operators.rows import anti_join_rows
from tillhouse.session import map_concurrently
from tillhouse.sources.key_ranges import infer_id_column
from tillhouse.storage.folders import Folder, Journal
from tillhouse.storage.warehouse import Load, Warehouse

_PART, _COPY = "table_part", "part_copy"

# Consecutive IDs tend to arrive together, so partition by ID range.
_IDS_PER_RANGE = 1_000_000
_NUM_ID_PARTITIONS = 1000


class FileWarehouse(Warehouse):
    """Parquet warehouse in which each table partition has two slots: a blue and a green folder.

    A load overwrites the inactive slots, then activates them with one atomic journal update. Reads
    started before the switch remain valid until the next load begins. An overwritten table has a single
    partition; a table that receives incremental changes is partitioned so that most of it isn't rewritten.

    Schema evolution is additive: a load may add columns, but can't drop them or change their types.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._folder = folder
        self._journal = Journal(folder / "_journal")

    def loads(self) -> dict[str, Load]:
        return {
            table: Load(
                entry["run_date"] and date.fromisoformat(entry["run_date"]),
                entry.get("stamp", ""),
            )
            for table, entry in self._journal.state().items()
        }

    def has_table(self, table: str) -> bool:
        return table in self._journal.state()

    def read(self, table: str) -> DataFrame:
        return self.read_together([table])[table]

    def read_together(self, tables: Collection[str]) -> dict[str, DataFrame]:
        entries = self._journal.state()
        return {
            table: self._read_parts(table, entries[table], entries[table]["parts"])
            for table in tables
        }

    def _load(self, tables: Mapping[str, DataFrame], load: Load, append: bool) -> None:
        entries = self._journal.state()
        for table in tables.keys() & entries.keys():
            _require_columns(
                table, StructType.fromJson(entries[table]["schema"]), tables[table]
            )

        def write_table(table: str) -> tuple[str, dict]:
            active_slots = entries[table]["parts"] if table in entries else {}
            retained_slots, part = (
                (active_slots, f"added-{len(active_slots)}")
                if append
                else ({}, "whole")
            )
            slot = "green" if active_slots.get(part) == "blue" else "blue"
            tables[table].write.mode("overwrite").parquet(self._path(table, part, slot))
            return table, _build_journal_entry(
                tables[table].schema, load, {**retained_slots, part: slot}
            )

        self._journal.update(dict(map_concurrently(self._spark, write_table, tables)))

    def _change(
        self, table: str, deletes_df: DataFrame, inserts_df: DataFrame, load: Load
    ) -> None:
        entry = self._journal.state()[table]
        prefix, partition_expr = _choose_partitioning(deletes_df.schema)
        active_slots, retained_slots = entry["parts"], {}
        # A table that doesn't use this partitioning yet needs a one-time full rewrite.
        if all(part.startswith(prefix) for part in active_slots):
            affected_partitions_df = (
                deletes_df.select(partition_expr)
                .union(inserts_df.select(partition_expr))
                .distinct()
            )
            affected_partitions = {part for (part,) in affected_partitions_df.collect()}
            retained_slots = {
                part: slot
                for part, slot in active_slots.items()
                if part not in affected_partitions
            }

        existing_df = self._read_parts(
            table, entry, active_slots.keys() - retained_slots.keys()
        )
        merged_df = (
            anti_join_rows(existing_df, deletes_df)
            .unionByName(inserts_df)
            .withColumn(_PART, partition_expr)
        )
        written_slots = self._write_spare_copies(table, merged_df, active_slots)
        self._journal.update(
            {
                table: _build_journal_entry(
                    existing_df.schema, load, retained_slots | written_slots
                )
            }
        )

    def _write_spare_copies(
        self, table: str, df: DataFrame, active_slots: Mapping[str, str]
    ) -> dict[str, str]:
        """Write each table partition in ``df`` to its inactive slot, and return the written slots by partition."""
        is_blue = F.col(_PART).isin(
            [part for part, slot in active_slots.items() if slot == "blue"]
        )
        output_df = df.withColumn(
            _COPY, F.when(is_blue, "green").otherwise("blue")
        ).hint("rebalance", _PART)
        output_df, observation = observe_metrics(
            output_df, parts=f"collect_set(struct({_PART}, {_COPY}))"
        )
        writer = output_df.write.partitionBy(_PART, _COPY).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet((self._folder / table).path)
        return dict(observation.get["parts"])

    def _read_parts(
        self, table: str, entry: dict, partitions: Collection[str]
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        paths = [self._path(table, part, entry["parts"][part]) for part in partitions]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else no_rows(self._spark, schema)
        )

    def _path(self, table: str, part: str, slot: str) -> str:
        return (self._folder / table / f"{_PART}={part}" / f"{_COPY}={slot}").path


def _require_columns(table: str, expected_schema: StructType, df: DataFrame) -> None:
    mismatched_columns = [
        field.name
        for field in expected_schema
        if (field.name, field.dataType.simpleString()) not in df.dtypes
    ]
    if mismatched_columns:
        raise ValueError(
            f"the new rows of {table} lack {', '.join(mismatched_columns)}, or have another type there"
        )


def _build_journal_entry(
    schema: StructType, load: Load, active_slots: Mapping[str, str]
) -> dict:
    run_date = load.run_date and load.run_date.isoformat()
    return {
        "run_date": run_date,
        "stamp": load.stamp,
        "schema": schema.jsonValue(),
        "parts": active_slots,
    }


def _choose_partitioning(key_schema: StructType) -> tuple[str, Column]:
    """Return the partition name prefix and partition expression for a table matched on the ``key_schema`` columns.

    Partition by day on the first date or timestamp column, or else by ID range or hash. Each keeps the partition count low.
    """
    time_column = next(
        (field.name for field in key_schema if field.dataType in (DAY, TIME)), None
    )
    if time_column:
        column = time_column
        partition_sql = f"date({quoted(time_column)})"
    else:
        column = key_schema[0].name
        bucket_sql = (
            f"{quoted(column)} DIV {_IDS_PER_RANGE}"
            if infer_id_column(key_schema)
            else f"hash({quoted(column)})"
        )
        partition_sql = f"pmod({bucket_sql}, {_NUM_ID_PARTITIONS})"
    prefix = re.sub(r"\W", "_", column) + "-"
    return prefix, F.expr(
        f"concat('{prefix}', coalesce(string({partition_sql}), 'none'))"
    )
