"""PII erasure: remove clients deleted at the source from every raw and typed daily partition in the lake."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import CLIENTS, LONG, ORDERS, TEXT, Dataset, build_schema
from tillhouse.functions import csv_text
from tillhouse.functions.totals import sum_columns
from tillhouse.functions.values import from_text
from tillhouse.operators.frames import optimizer_barrier, lookup_join, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_records import IS_DATA_RECORD, get_headers, with_column_names
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.rewrites import (
    TARGET_FILE_BYTES,
    Transform,
    finish_rewrite,
    find_orphaned_copies,
    rewrite_partitions,
)
from tillhouse.storage.scratch import materialize

PII_DATASETS = (ORDERS, CLIENTS)

_CLIENT_COLUMNS = {ORDERS.name: "client_id", CLIENTS.name: "id"}
_CLIENT_KEY_COLUMN = "_client"
# Each task sorts its entire output file, and raw text takes about ten times its on-disk size in memory.
_RECORD_FILE_BYTES = TARGET_FILE_BYTES // 4


def erase_deleted_clients(lake: Lake, current_clients_df: DataFrame) -> DataFrame:
    """Erase clients found in any silver snapshot but missing from ``current_clients_df``, along with their orders.

    Rewrites the affected partitions of landed records, exports, rejects and silver, leaving no old files. Derived
    tables and the warehouse aren't modified. Returns deletion counts by ``dataset`` and ``ds``: ``erased_clients``
    and ``records_removed`` for landed records, and ``rows_removed`` for silver.

    The silver clients table is rewritten last because it determines which ids to erase, so a retry after a crash is
    safe. A crash may leave an orphaned staging copy, which ``find_unerased_copies`` reports.
    """
    for dataset in PII_DATASETS:
        for table in _get_dataset_tables(lake, dataset):
            finish_rewrite(table)
    known_ids_df = lake.silver(CLIENTS).read().select("id").dropna().distinct()
    deleted_ids_df = materialize(
        known_ids_df.join(current_clients_df, "id", "left_anti").toDF(
            _CLIENT_KEY_COLUMN
        )
    )

    def erase_from_raw(dataset: Dataset) -> DataFrame:
        landing_table = lake.landed_records(dataset.name)
        with_client_id = partial(
            _with_parsed_client_id,
            dataset,
            materialize(_find_client_field_positions(landing_table.read(), dataset)),
        )
        _erase_exports(lake, dataset, deleted_ids_df)
        _erase_client_rows(lake.rejects(dataset), with_client_id, deleted_ids_df)
        counts_df = _erase_client_rows(
            landing_table, with_client_id, deleted_ids_df, file_bytes=_RECORD_FILE_BYTES
        )
        return counts_df.toDF("ds", "erased_clients", "records_removed").withColumn(
            "dataset", F.lit(dataset.name)
        )

    def erase_from_silver(dataset: Dataset) -> DataFrame:
        client_id = F.col(_CLIENT_COLUMNS[dataset.name])
        counts_df = _erase_client_rows(
            lake.silver(dataset),
            lambda df: df.withColumn(_CLIENT_KEY_COLUMN, client_id),
            deleted_ids_df,
        )
        return counts_df.select(
            "ds",
            F.col("rows").alias("rows_removed"),
            F.lit(dataset.name).alias("dataset"),
        )

    initial_jobs = (
        partial(erase_from_raw, ORDERS),
        partial(erase_from_raw, CLIENTS),
        partial(erase_from_silver, ORDERS),
    )
    deletion_counts_df = union_all(
        [*run_concurrently(lake.spark, *initial_jobs), erase_from_silver(CLIENTS)]
    )
    return deletion_counts_df.groupBy("dataset", "ds").agg(
        *sum_columns("erased_clients", "records_removed", "rows_removed")
    )


def find_unerased_copies(lake: Lake) -> list[Folder]:
    """List folders orphaned by crashed jobs. They may contain erased clients and must be deleted to complete erasure."""
    tables = (
        table
        for dataset in PII_DATASETS
        for table in _get_dataset_tables(lake, dataset)
    )
    return [folder for table in tables for folder in find_orphaned_copies(table)]


def build_erasure_report(lake: Lake, deletion_counts_df: DataFrame) -> DataFrame:
    """Combine the counts from ``erase_deleted_clients`` with the remaining landed data record and silver row counts."""
    count_dfs = [deletion_counts_df]
    for dataset in PII_DATASETS:
        key_exprs = f"'{dataset.name}' AS dataset", "ds"
        landed_df = lake.landed_records(dataset.name).read()
        silver_df = lake.silver(dataset).read()
        count_dfs += [
            landed_df.selectExpr(*key_exprs, f"int({IS_DATA_RECORD}) AS records_left")
        ]
        count_dfs += [silver_df.selectExpr(*key_exprs, "1 AS rows_left")]
    return (
        union_all(count_dfs)
        .groupBy("dataset", "ds")
        .agg(*sum_columns(*deletion_counts_df.columns[2:], "records_left", "rows_left"))
    )


def _get_dataset_tables(lake: Lake, dataset: Dataset) -> list[DatePartitionedTable]:
    return [
        lake.exports(dataset.name),
        lake.landed_records(dataset.name),
        lake.rejects(dataset),
        lake.silver(dataset),
    ]


def _erase_client_rows(
    table: DatePartitionedTable,
    with_client_id: Transform,
    deleted_ids_df: DataFrame,
    dates: list[date] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite affected partitions without the deleted clients, and return the ``clients`` and ``rows`` counts removed."""
    matches_by_date = lookup_join(
        with_client_id(table.read(dates)),
        deleted_ids_df,
        _CLIENT_KEY_COLUMN,
        "left_semi",
    ).groupBy("ds")
    counts_df = materialize(
        matches_by_date.agg(
            F.count_distinct(_CLIENT_KEY_COLUMN).alias("clients"),
            F.count("*").alias("rows"),
        )
    )

    def drop_deleted_clients(df: DataFrame) -> DataFrame:
        return lookup_join(
            with_client_id(df), deleted_ids_df, _CLIENT_KEY_COLUMN, "left_anti"
        ).drop(_CLIENT_KEY_COLUMN)

    rewrite_partitions(
        table, table.dates_in(counts_df), drop_deleted_clients, file_bytes
    )
    return counts_df


def _find_client_field_positions(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the index of the client id field for each file whose header contains it, ignoring case."""
    headers_df = with_column_names(
        get_headers(records.withColumn("dataset", F.lit(dataset.name)), [dataset]),
        [dataset],
    )
    position = (
        F.array_position("found_names", _CLIENT_COLUMNS[dataset.name]) - 1
    ).cast("int")
    return (
        headers_df.filter(position >= 0)
        .groupBy("ds", "file_id")
        .agg(F.min(position).alias("position"))
    )


def _with_parsed_client_id(
    dataset: Dataset, positions: DataFrame, records: DataFrame
) -> DataFrame:
    position = F.coalesce(
        "position", F.lit(dataset.columns.index(_CLIENT_COLUMNS[dataset.name]))
    )
    return (
        lookup_join(records, positions, ["ds", "file_id"])
        .withColumn("field", F.get(csv_text.split_record("raw_text"), position))
        .withColumn("field", csv_text.unquote_field("field"))
        .withColumn(_CLIENT_KEY_COLUMN, from_text("field", LONG))
        .select(*records.columns, optimizer_barrier(_CLIENT_KEY_COLUMN))
    )


def _erase_exports(lake: Lake, dataset: Dataset, deleted_ids_df: DataFrame) -> None:
    """Erase deleted clients from the lake's committed exports, each of which has the source schema of its run date."""
    exports = lake.exports(dataset.name)
    dates_by_header = defaultdict(list)
    for day in filter(exports.is_sealed, exports.dates()):
        dates_by_header[
            tuple(StructType.fromJson(exports.receipt(day)["schema"]).fieldNames())
        ].append(day)
    client_column = _CLIENT_COLUMNS[dataset.name]
    for header, dates in dates_by_header.items():
        candidate_columns = [
            name for name in header if name.lower() == client_column
        ] or header[dataset.columns.index(client_column) :]
        if candidate_columns:
            string_exports = lake.exports(
                dataset.name, build_schema(**dict.fromkeys(header, TEXT))
            )
            _erase_client_rows(
                string_exports,
                methodcaller(
                    "withColumn",
                    _CLIENT_KEY_COLUMN,
                    from_text(candidate_columns[0], LONG),
                ),
                deleted_ids_df,
                dates,
            )
