"""Daily pipeline from the sources to the warehouse for one run date. This is the scheduler's nightly entry point."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.environment import Environment
from tillhouse.functions.totals import sum_columns
from tillhouse.operators.frames import union_all
from tillhouse.plans.bronze import get_bronze_feeds, count_bronze_rows, land_bronze
from tillhouse.plans.gold import (
    publish_run_date,
    read_silver_snapshots,
    warehouse_tables,
)
from tillhouse.plans.silver import (
    LoadCounts,
    MissingInputError,
    conform_datasets,
    require_inputs,
)
from tillhouse.quality.profiles import compute_table_metrics
from tillhouse.sources.exports import read_export_feed
from tillhouse.sources.feed import Feed
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.warehouse import StaleRunDateError

log = logging.getLogger(__name__)


def run_day(
    environment: Environment,
    run_date: date,
    datasets: Sequence[Dataset] | None = None,
    afresh: bool = False,
) -> dict[str, LoadCounts]:
    """Load ``datasets`` (by default all configured ones) through bronze and silver into the warehouse.

    Each layer starts once the previous one completes. If an input is missing, ``MissingInputError``
    is raised and the pipeline stops at bronze. After a failure, a retry runs only the remaining
    work unless ``afresh`` is set. Returns the counts for the datasets loaded by this call.

    If the warehouse has a later run date, as in a backfill, the lake is loaded and ``StaleRunDateError`` is raised.
    """
    datasets = datasets or environment.datasets
    attempt = RunAttempt(environment, run_date, afresh)
    pending_datasets = [
        dataset for dataset in datasets if not attempt.has_loaded(dataset)
    ]
    log.info(
        "attempt %d at %s: %d of %d datasets to do",
        attempt.number,
        run_date,
        len(pending_datasets),
        len(datasets),
    )

    attempt.land_bronze(pending_datasets)
    feeds = get_bronze_feeds(environment.lake, pending_datasets, run_date)
    require_inputs(feeds, [run_date])
    counts = attempt.load_silver(feeds)
    attempt.publish(datasets)
    return counts


def run_landed_day(
    environment: Environment,
    feeds: Sequence[Feed],
    run_date: date,
    *,
    missing_is_empty: bool = False,
) -> dict[str, LoadCounts]:
    """Run the silver and warehouse steps of ``run_day`` on inputs that have already landed."""
    if not missing_is_empty:
        require_inputs(feeds, [run_date])
    attempt = RunAttempt(environment, run_date)
    counts = attempt.load_silver(feeds)
    attempt.publish([environment.configured(feed.dataset) for feed in feeds])
    return counts


def count_rows_by_layer(
    environment: Environment, datasets: Sequence[Dataset], run_date: date
) -> DataFrame:
    """Return each dataset's row count per layer, regardless of attempt, along with its warehouse table metrics."""
    snapshots = read_silver_snapshots(environment.lake, datasets, run_date)
    layer_dfs = [
        count_bronze_rows(environment.lake, datasets, run_date),
        *(
            df.select(F.lit(name).alias("dataset"), F.lit(1).alias("silver_rows"))
            for name, df in snapshots.items()
        ),
        compute_table_metrics(
            warehouse_tables(environment, datasets)
        ).withColumnRenamed("row_count", "warehouse_rows"),
    ]
    agg_exprs = sum_columns(
        "bronze_rows", "silver_rows", "warehouse_rows", "null_cells", "text_chars"
    )
    return union_all(layer_dfs).groupBy("dataset").agg(*agg_exprs)


class RunAttempt:
    """A single attempt to process a run date. Progress from earlier attempts is recovered from the lake alone.

    A *run* is a series of attempts that ends when the warehouse is loaded. An attempt resumes the
    last run if it is incomplete, reusing the exports and snapshots committed during it. Otherwise,
    or if ``afresh`` is set, it starts a new run from scratch.
    """

    def __init__(self, environment: Environment, run_date: date, afresh: bool = False):
        self._environment = environment
        self._lake = environment.lake
        self._run_date = run_date
        self._journal = self._lake.run_journal(run_date)
        last_state = self._journal.state()
        self.number = last_state.get("attempt", 0) + 1
        self._first_of_run = (
            self.number
            if afresh or last_state.get("finished", True)
            else last_state["first_attempt"]
        )
        self._journal.update(
            {
                "attempt": self.number,
                "first_attempt": self._first_of_run,
                "finished": False,
            }
        )

    def has_exported(self, dataset: Dataset) -> bool:
        """Return whether this run has committed an export of the dataset that can be loaded into silver."""
        is_committed = self._has_sealed(self._lake.exports(dataset.name))
        return (
            is_committed
            and self._run_date
            in read_export_feed(self._lake, dataset, self._run_date).dates
        )

    def has_loaded(self, dataset: Dataset) -> bool:
        """Return whether this run has committed the dataset's silver snapshot."""
        return self._has_sealed(self._lake.silver(dataset))

    def land_bronze(self, datasets: Sequence[Dataset]) -> None:
        """Export the tables not yet exported in this run. Stock responses are always fetched again."""
        pending_datasets = [
            dataset for dataset in datasets if not self.has_exported(dataset)
        ]
        land_bronze(self._environment, pending_datasets, self._run_date, self.number)

    def load_silver(self, feeds: Sequence[Feed]) -> dict[str, LoadCounts]:
        """Load the datasets not yet loaded in this run, overwriting any earlier or partial output."""
        pending_feeds = [feed for feed in feeds if not self.has_loaded(feed.dataset)]
        return conform_datasets(
            self._lake, pending_feeds, [self._run_date], self.number
        )

    def publish(self, datasets: Sequence[Dataset]) -> None:
        """Check that all datasets are loaded, publish them to the warehouse, and mark the run as finished."""
        uncommitted_names = [
            dataset.name for dataset in datasets if not self.has_loaded(dataset)
        ]
        if uncommitted_names:
            raise MissingInputError(
                f"this run of {self._run_date} hasn't finished {', '.join(uncommitted_names)}"
            )
        try:
            publish_run_date(self._environment, datasets, self._run_date)
        except StaleRunDateError:
            # A stale run date isn't retryable, so mark the run as finished.
            self._journal.update({"finished": True})
            raise
        self._journal.update({"finished": True})

    def _has_sealed(self, table: DatePartitionedTable) -> bool:
        commit_metadata = table.receipt(self._run_date)
        return (
            commit_metadata is not None
            and commit_metadata.get("attempt", 0) >= self._first_of_run
        )
