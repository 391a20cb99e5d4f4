"""Streaming silver loads for exports, stock responses and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import OUT_OF_STOCK, Dataset
from tillhouse.functions.calendar import truncate_to_week
from tillhouse.operators.snapshots import upsert_latest_records
from tillhouse.session import run_concurrently
from tillhouse.sources.stock_responses import parse_responses
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.rewrites import append_incremental
from tillhouse.storage.scratch import temporary_table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.arrivals import add_records, quarantine_responses
from tillhouse.streaming.batches import for_each_batch


def stream_exports(
    records: DataFrame,
    lake: Lake,
    datasets: Sequence[Dataset],
    every: str | None = None,
) -> StreamingQuery:
    """Append each file's typed rows to the snapshot for its dataset and run date, and invalid records to the rejects.

    Records may arrive in any order. Snapshots are left unsealed because more files may still arrive.
    ``stream_run_dates`` also ingests stock responses, and seals and publishes the dates that are ready.
    """
    return for_each_batch(
        records,
        lake.stream_progress("exports"),
        partial(add_records, lake, datasets),
        every,
    )


def stock_reports(lake: Lake) -> DatePartitionedTable:
    """Return the table of stock reports, deduplicated across run dates and partitioned by the week of the report date."""
    return lake.table("stock_reports", OUT_OF_STOCK.schema, "week_start")


def stream_stock_reports(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append new reports to ``stock_reports``, and quarantine refused responses and invalid elements."""
    reports_table = stock_reports(lake)

    def process_batch(batch_df: DataFrame) -> None:
        with temporary_table(parse_responses(batch_df)) as parsed_df:
            reports_df = parsed_df.filter("_is_row").withColumn(
                reports_table.column, truncate_to_week("date")
            )
            run_concurrently(
                lake.spark,
                lambda: append_incremental(reports_table, reports_df),
                lambda: quarantine_responses(lake, parsed_df),
            )

    return for_each_batch(
        responses, lake.stream_progress("stock_reports"), process_batch, every
    )


def stream_latest_records(
    snapshots: DataFrame,
    key: str,
    lake: Lake,
    warehouse: Warehouse,
    table_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest record for each key into a warehouse table, regardless of snapshot arrival order.

    Each batch recomputes and writes only the keys it contains.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        if not warehouse.has_table(table_name):
            warehouse.replace(
                {table_name: upsert_latest_records(None, batch_df, key)}, run_date=None
            )
            return
        existing_df = warehouse.read(table_name).join(
            batch_df.select(key).distinct(), key, "left_semi"
        )
        with temporary_table(
            upsert_latest_records(existing_df, batch_df, key)
        ) as latest_df:
            warehouse.upsert(table_name, latest_df, key)

    return for_each_batch(
        snapshots, lake.stream_progress(table_name), upsert_batch, every
    )
