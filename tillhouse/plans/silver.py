"""Silver layer: load bronze data into typed snapshots without duplicate rows, one per dataset and run date."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import ORDERS, Dataset
from tillhouse.functions.calendar import date_literal, truncate_to_day
from tillhouse.functions.sql_text import quoted
from tillhouse.operators.frames import observe_metrics
from tillhouse.operators.partitions import distinct_rows
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.deliveries import discover_feeds
from tillhouse.sources.feed import Feed
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.rewrites import append_incremental

log = logging.getLogger(__name__)


class MissingInputError(RuntimeError):
    """A run date can't be loaded because a dataset has no usable input for it."""


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load: ``typed_rows`` read (including ``malformed_rows``), ``silver_rows`` and ``rejects`` written."""

    typed_rows: int
    malformed_rows: int
    silver_rows: int
    rejects: int


def load_silver(
    lake: Lake, feeds: Sequence[Feed], run_dates: Collection[date]
) -> dict[str, LoadCounts]:
    """Load all datasets for ``run_dates``. Nothing is written if any dataset is missing input for any date."""
    require_inputs(feeds, run_dates)
    return conform_datasets(lake, feeds, run_dates)


def backfill_silver(
    lake: Lake, feeds: Sequence[Feed], run_dates: Collection[date]
) -> set[date]:
    """Backfill ``run_dates`` in a single pass, skipping dates with missing inputs, and return the dates loaded."""
    ready_dates = set(run_dates).intersection(*(feed.dates for feed in feeds))
    for skipped_date in sorted(set(run_dates) - ready_dates):
        log.warning("skipped %s: not all of its inputs are usable", skipped_date)
    if ready_dates:
        conform_datasets(lake, feeds, ready_dates)
    return ready_dates


def load_inbox_files(
    lake: Lake, inbox: Folder, datasets: Sequence[Dataset]
) -> dict[str, frozenset[date]]:
    """Load every ``<dataset>/<run date>`` file under ``inbox``, and return the dates loaded by dataset.

    Missing or rejected files don't block the others. Only a CSV file with an unterminated quote fails the load.
    """
    feeds = discover_feeds(inbox, datasets)
    conform_datasets(lake, feeds)
    return {feed.dataset.name: feed.dates for feed in feeds}


def require_inputs(feeds: Sequence[Feed], run_dates: Collection[date]) -> None:
    """Raise ``MissingInputError`` unless every dataset has usable input for each of ``run_dates``."""
    missing_inputs = [
        f"{feed.dataset.name} on {day}"
        for feed in feeds
        for day in sorted(set(run_dates) - feed.dates)
    ]
    if missing_inputs:
        raise MissingInputError(f"no usable input for {', '.join(missing_inputs)}")


def conform_datasets(
    lake: Lake,
    feeds: Sequence[Feed],
    run_dates: Collection[date] | None = None,
    attempt: int = 0,
) -> dict[str, LoadCounts]:
    """Run ``conform`` on the datasets concurrently."""
    return dict(
        map_concurrently(
            lake.spark,
            lambda feed: (feed.dataset.name, conform(lake, feed, run_dates, attempt)),
            feeds,
        )
    )


def conform(
    lake: Lake, feed: Feed, run_dates: Collection[date] | None = None, attempt: int = 0
) -> LoadCounts:
    """Overwrite one dataset's silver snapshots and rejects for ``run_dates`` in a single pass.

    By default, every date with usable input is loaded and other dates produce only rejects. A date
    with no rows gets an empty snapshot. Snapshots are committed last and tagged with ``attempt``.
    """
    if run_dates is None:
        run_dates, date_filter = feed.dates, F.lit(True)
    else:
        date_filter = F.col("ds").isin(list(run_dates))
    dataset_name = feed.dataset.name
    silver = lake.silver(feed.dataset)
    rejects_table = lake.rejects(feed.dataset)

    def write_rejects() -> None:
        rejects_table.replace(
            run_dates, rejects_table.gathered(feed.rejects().filter(date_filter))
        )

    jobs = [
        lambda: _overwrite_with_distinct_rows(
            silver, run_dates, feed.entries.filter(date_filter)
        )
    ]
    if feed.refused is not None:
        jobs.append(
            lambda: append_incremental(
                lake.refused_responses(), feed.refused.filter(date_filter)
            )
        )
    if feed.expects_rejects:
        jobs.append(write_rejects)
    counts, *_ = run_concurrently(lake.spark, *jobs)
    if feed.exported_rows not in (None, counts.typed_rows):
        raise MissingInputError(
            f"{feed.exported_rows} rows of {dataset_name} were exported, but {counts.typed_rows} were read"
        )
    if not counts.rejects:
        rejects_table.empty(run_dates)
    elif not feed.expects_rejects:
        write_rejects()
    silver.seal(run_dates, attempt=attempt)
    log.info(
        "loaded silver %s for %d run dates: %s", dataset_name, len(run_dates), counts
    )
    return counts


def _overwrite_with_distinct_rows(
    silver: DatePartitionedTable, run_dates: Collection[date], entries: DataFrame
) -> LoadCounts:
    # Grouping by all columns avoids key skew, and map-side aggregation combines duplicates before the shuffle.
    deduplicated_df = entries.groupBy(
        "ds", *map(quoted, silver.schema.fieldNames())
    ).agg(
        F.expr("count_if(_is_row) AS _copies"),
        F.expr("count_if(_is_row AND _is_faulty) AS _malformed"),
        F.expr("count_if(_is_faulty) AS _faulty"),
    )
    observed_df, observation = observe_metrics(
        deduplicated_df,
        typed_rows="coalesce(sum(_copies), 0)",
        malformed_rows="coalesce(sum(_malformed), 0)",
        silver_rows="count_if(_copies > 0)",
        rejects="coalesce(sum(_faulty), 0)",
    )
    silver.replace(run_dates, observed_df.filter("_copies > 0"), keep_empty=True)
    return LoadCounts(**observation.get)


def write_snapshot(
    lake: Lake, dataset: Dataset, rows: DataFrame, run_date: date
) -> None:
    """Deduplicate already typed rows and write them as the snapshot for one run date."""
    silver = lake.silver(dataset)
    silver.replace_date(
        run_date, distinct_rows(rows.selectExpr(*map(quoted, dataset.columns)))
    )
    silver.seal([run_date])


def write_snapshots(lake: Lake, dataset: Dataset, rows: DataFrame) -> None:
    """Deduplicate already typed rows and write one snapshot per run date (``ds``) in a single pass."""
    silver = lake.silver(dataset)
    silver.seal(
        silver.replace_dates_in(
            distinct_rows(rows.selectExpr(*map(quoted, dataset.columns), "ds"))
        )
    )


def read_snapshot_as_of(lake: Lake, dataset: Dataset, day: date) -> DataFrame:
    """Return the dataset's latest committed snapshot on or before ``day``, or an empty DataFrame if there is none."""
    silver = lake.silver(dataset)
    candidate_dates = (
        run_date for run_date in reversed(silver.dates()) if run_date <= day
    )
    snapshot_date = next(filter(silver.is_sealed, candidate_dates), None)
    return silver.read([snapshot_date] if snapshot_date else [])


def orders_by_day(lake: Lake) -> DatePartitionedTable:
    """Return the table of distinct order rows, partitioned by order day regardless of arrival date."""
    return lake.table("orders_by_day", ORDERS.schema, "order_day")


def overwrite_order_partitions(lake: Lake, orders: DataFrame) -> set[date]:
    """Overwrite the ``orders_by_day`` partitions present in ``orders``, and return their dates."""
    orders_table = orders_by_day(lake)
    return orders_table.replace_dates_in(
        _repartition_orders_by_day(orders_table, orders)
    )


def overwrite_order_partition(lake: Lake, orders: DataFrame, day: date) -> None:
    """Overwrite one ``orders_by_day`` partition with that day's rows from ``orders``, even if there are none."""
    orders_table = orders_by_day(lake)
    orders_table.replace_date(
        day,
        _repartition_orders_by_day(
            orders_table,
            orders.filter(truncate_to_day("order_date") == date_literal(day)),
        ),
    )


def _repartition_orders_by_day(
    orders_table: DatePartitionedTable, orders: DataFrame
) -> DataFrame:
    return orders_table.gathered(
        distinct_rows(orders).withColumn(
            orders_table.column, truncate_to_day("order_date")
        )
    )
