"""End-to-end streaming of exports and stock responses to the warehouse, driven by data arrival rather than a schedule."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import OUT_OF_STOCK, Dataset
from tillhouse.environment import Environment
from tillhouse.operators.frames import union_all
from tillhouse.plans.gold import publish_run_date
from tillhouse.session import run_concurrently
from tillhouse.sources.stock_responses import parse_responses
from tillhouse.storage.folders import Journal
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import temporary_table
from tillhouse.streaming.arrivals import (
    add_records,
    add_to_silver,
    quarantine_responses,
)
from tillhouse.streaming.batches import for_each_batch


def stream_run_dates(
    records: DataFrame,
    responses: DataFrame,
    environment: Environment,
    every: str | None = None,
) -> StreamingQuery:
    """Load silver as input arrives, seal each run date that is ready, and publish the latest one to the warehouse.

    A date is ready once every dataset has received a valid file or an accepted response. Late data reopens its date,
    which is then resealed, and republished if it is the latest. If another job has already published a later date to
    the same warehouse tables, the stream fails with ``StaleRunDateError``.
    """
    lake = environment.lake
    datasets = environment.datasets

    def process_batch(batch_df: DataFrame) -> None:
        export_dates, response_dates = run_concurrently(
            lake.spark,
            lambda: add_records(
                lake,
                environment.table_datasets,
                batch_df.filter("is_record").select(records.columns),
            ),
            lambda: _append_responses(
                lake, batch_df.filter("is_record IS NULL").select(responses.columns)
            ),
        )
        batch_dates = {**export_dates, OUT_OF_STOCK.name: response_dates}
        ready_dates = _update_ready_dates(
            lake.arrivals_journal(), datasets, batch_dates
        )
        changed_dates = ready_dates.intersection(
            run_date for run_dates in batch_dates.values() for run_date in run_dates
        )
        for silver in map(lake.silver, datasets):
            silver.seal(
                [
                    run_date
                    for run_date in changed_dates
                    if not silver.is_sealed(run_date)
                ]
            )
        if changed_dates and max(changed_dates) == max(ready_dates):
            publish_run_date(environment, datasets, max(ready_dates))

    combined_df = union_all([records.withColumn("is_record", F.lit(True)), responses])
    return for_each_batch(
        combined_df, lake.stream_progress("run_dates"), process_batch, every
    )


def _append_responses(lake: Lake, responses: DataFrame) -> list[date]:
    with temporary_table(parse_responses(responses)) as parsed_df:
        run_dates = lake.silver(OUT_OF_STOCK).dates_in(
            parsed_df.filter("verdict = 'accepted'")
        )
        run_concurrently(
            lake.spark,
            lambda: add_to_silver(
                lake, OUT_OF_STOCK, parsed_df.filter("_is_row"), run_dates
            ),
            lambda: quarantine_responses(lake, parsed_df),
        )
    return run_dates


def _update_ready_dates(
    journal: Journal,
    datasets: Sequence[Dataset],
    batch_dates: Mapping[str, Collection[date]],
) -> set[date]:
    """Record each dataset's run dates with valid input in the journal, and return the dates common to all datasets."""
    previous_state = journal.state()
    updated_state = {
        dataset.name: sorted(
            {
                *previous_state.get(dataset.name, []),
                *map(date.isoformat, batch_dates.get(dataset.name, [])),
            }
        )
        for dataset in datasets
    }
    if updated_state != previous_state:
        journal.update(updated_state)
    return set(
        map(date.fromisoformat, set.intersection(*map(set, updated_state.values())))
    )
