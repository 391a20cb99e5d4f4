"""Crash-safe rewrites and compaction for partitions that hold the only copy of their data.

Spark overwrites a partition by deleting it and moving the new files in, so a crash in between would lose data. The
new rows are therefore written to a staging copy first, and a journal marks the rewrite as pending until it is
committed. The next job to use the table must call ``finish_rewrite``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql_text import quoted
from tillhouse.operators.rows import row_hash
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.folders import Folder, Journal

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

TARGET_FILE_BYTES = 128 * 2**20
# Extra files allowed per partition, so that streams don't trigger compaction after every micro-batch.
SPARE_FILES = 16


def rewrite_partitions(
    table: DatePartitionedTable,
    dates: Collection[date | None],
    transform: Transform,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Apply ``transform`` to the partitions for ``dates``, rewriting them as files of up to about ``file_bytes``.

    All old files are removed, and previously committed partitions get a new commit marker.
    """
    finish_rewrite(table)
    dates = [day for day in table.dates() if day in dates]
    if not dates:
        return
    staging_copy = _get_staging_folder(table).new_child("copy")
    rows = table.read(dates)
    try:
        transform(rows).select(*map(quoted, rows.columns)).write.mode("append").parquet(
            staging_copy.path
        )
    except Exception:
        staging_copy.remove()
        raise
    commit_markers = [(day and day.isoformat(), table.receipt(day)) for day in dates]
    num_files = math.ceil(staging_copy.size() / file_bytes)
    _journal(table).update(
        {
            "pending": {
                "copy": staging_copy.name,
                "receipts": commit_markers,
                "files": num_files,
            }
        }
    )
    _put_in_place(table)
    staging_copy.remove()


def finish_rewrite(table: DatePartitionedTable) -> None:
    """Complete an interrupted rewrite, if one is pending."""
    if pending := _journal(table).state().get("pending"):
        _put_in_place(table)
        log.warning(
            "finished a rewrite; its copy %s is no longer needed",
            (_get_staging_folder(table) / pending["copy"]).path,
        )


def find_orphaned_copies(table: DatePartitionedTable) -> list[Folder]:
    """Return the staging copies orphaned by interrupted rewrites. Deleting them is left to the lake's owner."""
    pending_copy = (_journal(table).state().get("pending") or {}).get("copy")
    return [
        _get_staging_folder(table) / name
        for name in _get_staging_folder(table).names()
        if name.startswith("copy-") and name != pending_copy
    ]


def compact_partitions(
    table: DatePartitionedTable,
    dates: Collection[date | None],
    file_bytes: int = TARGET_FILE_BYTES,
    spare_files: int = 0,
) -> None:
    """Rewrite partitions in ``dates`` whose average file size is under a quarter of ``file_bytes`` or over twice it."""

    def needs_compaction(day: date | None, num_files: int) -> bool:
        target_num_files = table.folder_of(day).size() / file_bytes
        return (
            not target_num_files / 2
            <= num_files
            <= 1 + spare_files + 4 * target_num_files
        )

    file_counts = table.file_counts(dates)
    if dates_to_compact := [
        day
        for day, num_files in file_counts.items()
        if num_files > spare_files and needs_compaction(day, num_files)
    ]:
        # Rebalance first: the staging copy's size determines the file count, and fragmented data takes more space.
        rewrite_partitions(table, dates_to_compact, table.gathered, file_bytes)


@contextmanager
def growing(
    dates: Collection[date | None], *tables: DatePartitionedTable
) -> Iterator[None]:
    """Wrap appends to ``tables``: finish pending rewrites first, then compact the partitions for ``dates`` as needed."""
    for table in tables:
        finish_rewrite(table)
    yield
    for table in tables:
        compact_partitions(table, dates, spare_files=SPARE_FILES)


def append_incremental(
    table: DatePartitionedTable,
    rows: DataFrame,
    dates: Collection[date | None] | None = None,
) -> None:
    """Run ``append_new`` with automatic compaction. Pass the partition dates of ``rows`` as ``dates`` if known."""
    dates = table.dates_in(rows) if dates is None else dates
    if dates:
        with growing(dates, table):
            table.append_new(rows, dates)


def _put_in_place(table: DatePartitionedTable) -> None:
    pending = _journal(table).state()["pending"]
    commit_markers = {
        day and date.fromisoformat(day): marker for day, marker in pending["receipts"]
    }
    staged_df = table.folder.spark.read.parquet(
        (_get_staging_folder(table) / pending["copy"]).path
    )
    table = replace(table, schema=staged_df.drop(table.column).schema)
    written_dates = table.replace_dates_in(
        staged_df.repartitionByRange(
            pending["files"], table.column, row_hash(staged_df.columns)
        )
    )
    # The write reports neither per-partition row counts nor whether any row had a null date.
    needs_counts = None in commit_markers or any(
        marker and "rows" in marker for marker in commit_markers.values()
    )
    row_counts = (
        dict(staged_df.groupBy(table.column).count().collect()) if needs_counts else {}
    )
    table.empty(commit_markers.keys() - written_dates - row_counts.keys(), create=True)
    for day, marker in commit_markers.items():
        if marker is not None:
            table.seal(
                [day],
                **(
                    marker | {"rows": row_counts.get(day, 0)}
                    if "rows" in marker
                    else marker
                ),
            )
    _journal(table).update({"pending": None})


def _get_staging_folder(table: DatePartitionedTable) -> Folder:
    return table.folder / "_rewrites"


def _journal(table: DatePartitionedTable) -> Journal:
    return Journal(_get_staging_folder(table) / "journal")
