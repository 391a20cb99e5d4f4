"""Silver maintenance: snapshot retention and small-file compaction."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.datasets import Dataset
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality.profiles import compute_snapshot_metrics
from tillhouse.session import map_concurrently
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.rewrites import (
    TARGET_FILE_BYTES,
    finish_rewrite,
    find_orphaned_copies,
    compact_partitions,
)
from tillhouse.storage.scratch import materialize


def maintain_silver(
    lake: Lake,
    datasets: Sequence[Dataset],
    discard_folder: Callable[[Folder], None],
    keep: int = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact retained snapshots without changing their rows, and call ``discard_folder`` on expired ones.

    Each dataset retains its latest ``keep`` snapshots, plus the one for the latest date common to all datasets, so
    the warehouse can always be reloaded. Uncommitted snapshots are skipped. The library never deletes a folder from
    an earlier run itself: the lake's owner decides how to dispose of expired snapshots. The same applies to copies
    orphaned by interrupted compactions.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    tables = [lake.silver(dataset) for dataset in datasets]
    map_concurrently(lake.spark, finish_rewrite, tables)
    committed_dates = [
        list(filter(silver.is_sealed, reversed(silver.dates()))) for silver in tables
    ]
    latest_common_date = max(set.intersection(*map(set, committed_dates)), default=None)

    def maintain_table(index: int) -> None:
        retained_dates = [
            day
            for rank, day in enumerate(committed_dates[index])
            if rank < keep or day == latest_common_date
        ]
        compact_partitions(tables[index], retained_dates, file_bytes)
        expired_folders = map(
            tables[index].folder_of,
            sorted(set(committed_dates[index]) - set(retained_dates)),
        )
        for folder in (*expired_folders, *find_orphaned_copies(tables[index])):
            discard_folder(folder)

    map_concurrently(lake.spark, maintain_table, range(len(tables)))


def build_silver_inventory(lake: Lake, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each snapshot's current ``files`` and ``bytes``, with the metrics from ``compute_snapshot_metrics``."""
    file_stats: list[tuple[str, date, int, int]] = []
    for dataset in datasets:
        silver = lake.silver(dataset)
        file_counts = silver.file_counts(silver.dates())
        file_stats += [
            (dataset.name, day, file_count, silver.folder_of(day).size())
            for day, file_count in file_counts.items()
        ]
    file_stats_df = create_literal_df(
        lake.spark, file_stats, "dataset string, ds date, files long, bytes long"
    )
    metrics_df = compute_snapshot_metrics(
        {dataset.name: lake.silver(dataset).read() for dataset in datasets}
    )
    return materialize(
        file_stats_df.join(metrics_df, ["dataset", "ds"], "left").fillna(0)
    )


def build_maintenance_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``build_silver_inventory`` results, returning one row per snapshot in ``before_df``."""
    before_df = before_df.selectExpr(
        "dataset", "ds", "silver_rows AS rows_before", "files AS files_before"
    )
    after_exprs = [
        "silver_rows AS rows_after",
        "null_cells",
        "text_chars",
        "files AS files_after",
        "bytes AS bytes_after",
    ]
    joined_df = before_df.join(after_df, ["dataset", "ds"], "left")
    return joined_df.selectExpr(
        "dataset",
        "ds",
        "files IS NOT NULL AS kept",
        *before_df.columns[2:],
        *after_exprs,
    ).fillna(0)
