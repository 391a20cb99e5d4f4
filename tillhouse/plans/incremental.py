"""Incremental loads: warehouse tables maintained by nightly merges instead of full refreshes."""

from __future__ import annotations

from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.datasets import DAY, INT, LONG, TEXT, Dataset, build_schema
from tillhouse.functions.calendar import truncate_to_day, truncate_to_week
from tillhouse.operators.rows import row_hash
from tillhouse.operators.snapshots import (
    merge_scd2_snapshot,
    upsert_latest_records,
    compute_row_changes,
    build_scd2_history,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.feed import Feed
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize
from tillhouse.storage.summary import IncrementalAggregate
from tillhouse.storage.warehouse import Load, StaleRunDateError, Warehouse


def changelog_table(lake: Lake, dataset: Dataset) -> DatePartitionedTable:
    """Return the table of the dataset's row-level inserts and deletes, partitioned by run date."""
    return lake.table(
        f"{dataset.name}_changes",
        StructType([StructField("change_type", TEXT), *dataset.schema]),
        "ds",
    )


def load_changes(lake: Lake, warehouse: Warehouse, feed: Feed) -> None:
    """Load only the rows that changed between consecutive full exports into the warehouse."""
    write_changelog(lake, feed)
    apply_changelog(lake, warehouse, feed.dataset)


def write_changelog(lake: Lake, feed: Feed) -> None:
    """Update ``changelog_table`` regardless of warehouse state. A date is recomputed if its preceding date changes."""
    changelog = changelog_table(lake, feed.dataset)
    commits = _read_commit_metadata(changelog)
    run_dates = sorted({*feed.dates, *commits})
    previous_dates = dict(zip(run_dates, [None, *run_dates]))
    pending_dates = [
        day
        for day in run_dates
        if day not in commits or commits[day]["since"] != str(previous_dates[day])
    ]
    if not pending_dates:
        return
    comparison_dates = sorted(
        {*pending_dates, *map(previous_dates.get, pending_dates)} - {None}
    )
    if missing_dates := set(comparison_dates) - feed.dates:
        raise ValueError(
            f"run date {min(missing_dates)} was loaded, whose export is needed to tell what has changed"
        )

    changes_df = compute_row_changes(
        feed.rows().filter(F.col("ds").isin(comparison_dates)), comparison_dates
    )
    changelog.replace(
        pending_dates,
        changes_df.filter(F.col("ds").isin(pending_dates)),
        keep_empty=True,
    )
    signed_hash = row_hash(feed.dataset.columns).cast("decimal(20, 0)") * F.expr(
        "if(change_type = 'insert', 1, -1)"
    )
    checksums = dict(
        changelog.read(pending_dates).groupBy("ds").agg(F.sum(signed_hash)).collect()
    )
    for day in pending_dates:
        changelog.seal(
            [day], since=str(previous_dates[day]), digest=int(checksums.get(day, 0))
        )


def apply_changelog(lake: Lake, warehouse: Warehouse, dataset: Dataset) -> None:
    """Apply ``changelog_table`` to the dataset's warehouse table in date order, through its latest date.

    Each step tags the table with a checksum, the sum of its row hashes. A mismatch means the table came from another
    load or from other exports, so the changes don't apply and it is rebuilt from the first date. If the table is
    newer than the changelog, ``StaleRunDateError`` is raised instead.
    """
    table_name = dataset.warehouse_table
    changelog = changelog_table(lake, dataset)
    commits = _read_commit_metadata(changelog)
    running_checksums = accumulate(commit["digest"] for commit in commits.values())
    states = [
        Load(day, f"rows-{checksum}")
        for day, checksum in zip(commits, running_checksums)
    ]
    if not states:
        return
    current_state = warehouse.loads().get(table_name)
    if current_state not in states:
        current_state = states[0]
        initial_df = changelog.read_date(current_state.run_date).drop("change_type")
        warehouse.replace(
            {table_name: initial_df},
            current_state.run_date,
            goal=states[-1].run_date,
            stamp=current_state.stamp,
        )
    for old_state, new_state in pairwise(states[states.index(current_state) :]):
        if not warehouse.apply_changes(
            table_name,
            changelog.read_date(new_state.run_date),
            old_state.run_date,
            new_state.run_date,
            new_state.stamp,
        ):
            raise StaleRunDateError(f"another job has loaded {table_name} meanwhile")


def _read_commit_metadata(table: DatePartitionedTable) -> dict[date, dict]:
    return {
        day: commit_metadata
        for day in table.dates()
        if (commit_metadata := table.receipt(day))
    }


def null_key_rejects_table(lake: Lake, dataset: Dataset) -> DatePartitionedTable:
    """Return the table where ``upsert_exports`` quarantines exported rows with a null key."""
    return lake.table(f"{dataset.name}_without_key", dataset.schema, "ds")


def upsert_exports(
    lake: Lake, warehouse: Warehouse, table_name: str, feed: Feed
) -> None:
    """Upsert full exports in a single pass into a table with one row per key ever seen.

    Each row holds its latest exported values, ``first_ds``, ``last_ds``, and an ``is_deleted`` flag
    set when the key is missing from the latest export. Exports older than the table are skipped. An
    export for the table's current run date is a correction and overwrites that date's earlier values.
    """
    (key,) = feed.dataset.key
    watermark = warehouse.run_dates().get(table_name)
    pending_dates = sorted(
        day for day in feed.dates if watermark is None or day >= watermark
    )
    updates_df = materialize(feed.rows().filter(F.col("ds").isin(pending_dates)))

    def upsert() -> None:
        existing_df = None
        if warehouse.has_table(table_name):
            existing_df = (
                warehouse.read(table_name)
                .withColumnRenamed("last_ds", "ds")
                .drop("is_deleted")
            )
        latest_date = max(pending_dates, default=watermark)
        merged_df = upsert_latest_records(existing_df, updates_df, key, corrects=True)
        flagged_df = merged_df.withColumns(
            {"last_ds": F.col("ds"), "is_deleted": F.col("ds") < latest_date}
        )
        warehouse.replace({table_name: flagged_df.drop("ds")}, latest_date)

    def quarantine_null_keys() -> None:
        rejects_table = null_key_rejects_table(lake, feed.dataset)
        rejects_table.replace(
            pending_dates, rejects_table.gathered(updates_df.filter(F.isnull(key)))
        )

    run_concurrently(lake.spark, upsert, quarantine_null_keys)


def rebuild_history(
    warehouse: Warehouse,
    table_name: str,
    snapshots_df: DataFrame,
    key: str,
    run_dates: list[date],
    goal: date | None = None,
) -> None:
    """Rebuild the SCD Type 2 history from the snapshots for ``run_dates`` in a single pass.

    Raises ``StaleRunDateError`` if the history is newer than those dates and ``goal``, the date it will be extended to.
    """
    history_df = build_scd2_history(
        snapshots_df.filter(F.col("ds").isin(run_dates)), key, run_dates
    )
    warehouse.replace(
        {table_name: _with_current_flag(history_df)}, max(run_dates, default=None), goal
    )


def merge_snapshot_into_history(
    warehouse: Warehouse,
    table_name: str,
    snapshot_df: DataFrame,
    key: str,
    run_date: date,
) -> bool:
    """Merge a snapshot into the SCD Type 2 history. If it is older than the history, reject it and return ``False``."""
    history_df = merge_scd2_snapshot(
        warehouse.read(table_name).drop("is_current"), snapshot_df, key, run_date
    )
    return warehouse.publish({table_name: _with_current_flag(history_df)}, run_date)


def _with_current_flag(history_df: DataFrame) -> DataFrame:
    return history_df.withColumn("is_current", F.isnull("valid_to"))


def stock_history_table(lake: Lake) -> IncrementalAggregate:
    """Return the stockout aggregate by product and day, with the first, last and count of run dates reporting each."""
    reports_schema = build_schema(product_id=LONG, out_day=DAY, ds=DAY, day_no=INT)
    history_schema = build_schema(
        product_id=LONG,
        out_day=DAY,
        first_ds=DAY,
        last_ds=DAY,
        run_dates=LONG,
        day_no=INT,
    )
    return IncrementalAggregate(
        facts=lake.table("stock_reports_by_run", reports_schema, "week_start"),
        summary=lake.table("stock_history", history_schema, "week_start"),
        period="day_no",
        keys=["product_id", "out_day"],
        measures=[
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").alias("run_dates"),
        ],
    )


def merge_stock_reports(lake: Lake, reports_df: DataFrame) -> None:
    """Upsert typed stock rows with their ``ds`` into ``stock_history_table``, dropping any with a null product or date.

    The merge is idempotent and accepts run dates in any order. Only the affected weekly partitions are updated.
    """
    valid_df = reports_df.dropna(subset=["product_id", "date"])
    date_columns = {
        "out_day": truncate_to_day("date"),
        "day_no": F.unix_date(truncate_to_day("date")),
        "week_start": truncate_to_week("date"),
    }
    stock_history_table(lake).add(valid_df.withColumns(date_columns))
