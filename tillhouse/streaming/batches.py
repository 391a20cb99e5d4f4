"""Helper for running a streaming query with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import temporary_table


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: Folder,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from ``checkpoint_dir``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all available
    input and stops. Each batch is materialized first, so the source is read only once however many actions
    ``process_batch`` runs.
    """

    def materialize_and_process(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_table(batch_df) as materialized_df:
            process_batch(materialized_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(materialize_and_process)
    return (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )
