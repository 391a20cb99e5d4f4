"""Recover files that failed header validation but contain all the declared columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions import csv_text
from tillhouse.operators.frames import optimizer_barrier, no_rows
from tillhouse.sources.csv_records import FILE, get_headers, with_column_names
from tillhouse.storage.scratch import materialize_with_metrics


def realign_columns_by_name(
    records: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return the records of files with reordered or extra columns, rewritten to match the declared schema.

    A file qualifies if its header contains every declared column exactly once. The header is rewritten
    too, so the result loads like any other valid file. A record whose field count differs from
    its header's can't be realigned reliably and remains rejected.
    """
    realigned = _with_realigned_text(records, datasets, "inner")
    return (
        realigned.filter("rebound IS NOT NULL")
        .withColumn("raw_text", F.col("rebound"))
        .select(records.columns)
    )


def with_realigned_files(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return all records, replacing those that ``realign_columns_by_name`` rewrites.

    A file's rewritten records get a new ``file_id``, so its remaining records still have no valid header.
    """
    file_id = F.expr("if(rebound IS NULL, file_id, xxhash64(file_id))")
    column_updates = {"file_id": file_id, "raw_text": F.coalesce("rebound", "raw_text")}
    return (
        _with_realigned_text(records, datasets, "left")
        .withColumns(column_updates)
        .select(records.columns)
    )


def _with_realigned_text(
    records: DataFrame, datasets: Sequence[Dataset], join_type: str
) -> DataFrame:
    has_each_column_once = "forall(declared_names, name -> size(filter(found_names, found -> found = name)) = 1)"
    repairable_files, metrics = materialize_with_metrics(
        with_column_names(get_headers(records, datasets), datasets)
        .select(*FILE, optimizer_barrier("found_names", "declared_names"))
        .filter(f"found_names != declared_names AND {has_each_column_once}")
        .selectExpr(
            *FILE,
            "size(found_names) AS width",
            "transform(declared_names, name -> int(array_position(found_names, name)) - 1) AS positions",
        ),
        files="count(*)",
    )
    if not metrics["files"]:
        repairable_files = no_rows(records.sparkSession, repairable_files.schema)
    realigned_expr = (
        "array_join(transform(positions, position -> get(fields, position)), ',')"
    )
    return (
        records.join(repairable_files, FILE, join_type)
        .withColumn(
            "fields", F.when(F.isnotnull("width"), csv_text.split_record("raw_text"))
        )
        .withColumn(
            "rebound",
            F.expr(f"CASE WHEN size(fields) = width THEN {realigned_expr} END"),
        )
        .select(*records.columns, optimizer_barrier("rebound"))
    )
