"""Gold layer: publish silver snapshots to the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.datasets import Dataset
from tillhouse.environment import Environment
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.silver import MissingInputError
from tillhouse.quality.integrity import reconcile_copies
from tillhouse.quality.profiles import compute_table_metrics
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import StaleRunDateError

log = logging.getLogger(__name__)


def publish_run_date(
    environment: Environment, datasets: Sequence[Dataset], run_date: date
) -> None:
    """Atomically publish the silver snapshots for ``run_date`` to the datasets' warehouse tables.

    Every snapshot must be committed. If the warehouse already has a later run date, as in a
    backfill, it is left unchanged and ``StaleRunDateError`` is raised.
    """
    snapshots = read_silver_snapshots(environment.lake, datasets, run_date)
    tables = {dataset.warehouse_table: snapshots[dataset.name] for dataset in datasets}
    if len(tables) < len(snapshots):
        raise ValueError("two datasets are set to fill the same warehouse table")
    if not environment.warehouse.publish(
        tables, run_date, environment.settings.warehouse_mode
    ):
        raise StaleRunDateError(
            f"{run_date} wasn't published: the warehouse has come that far in one of {', '.join(tables)}"
        )
    log.info("published %s", run_date)


def switch_run_date(
    environment: Environment, datasets: Sequence[Dataset], run_date: date
) -> DataFrame:
    """Run ``publish_run_date`` on existing tables and return each one's run date and row count before and after.

    The previous row counts are computed after publishing, from DataFrames created before it.
    """
    warehouse = environment.warehouse
    old_tables = warehouse_tables(environment, datasets)
    old_dates = warehouse.run_dates()
    publish_run_date(environment, datasets, run_date)
    new_dates = warehouse.run_dates()
    table_names = {dataset.name: dataset.warehouse_table for dataset in datasets}

    run_date_changes = [
        (name, table, old_dates[table], new_dates[table])
        for name, table in table_names.items()
    ]
    return (
        create_literal_df(
            environment.spark,
            run_date_changes,
            "dataset string, warehouse_table string, previous_ds date, ds date",
        )
        .join(
            compute_table_metrics(old_tables).selectExpr(
                "dataset", "row_count AS previous_rows"
            ),
            "dataset",
        )
        .join(compute_table_metrics(warehouse_tables(environment, datasets)), "dataset")
        .select(
            "dataset",
            "warehouse_table",
            "previous_ds",
            "previous_rows",
            "ds",
            "row_count",
        )
    )


def verify_run_date(
    environment: Environment, datasets: Sequence[Dataset], run_date: date
) -> DataFrame:
    """Reconcile silver with the warehouse, returning both row counts per dataset and whether the rows match."""
    snapshots = read_silver_snapshots(environment.lake, datasets, run_date)
    reconciliation_df = reconcile_copies(
        snapshots, warehouse_tables(environment, datasets)
    )
    return reconciliation_df.withColumnsRenamed(
        {"original_rows": "silver_rows", "copied_rows": "warehouse_rows"}
    )


def read_silver_snapshots(
    lake: Lake, datasets: Sequence[Dataset], run_date: date
) -> dict[str, DataFrame]:
    """Return the snapshots for ``run_date`` by dataset name. Raises ``MissingInputError`` unless all are committed."""
    uncommitted_names = [
        dataset.name
        for dataset in datasets
        if not lake.silver(dataset).is_sealed(run_date)
    ]
    if uncommitted_names:
        raise MissingInputError(
            f"silver of {run_date} isn't finished for {', '.join(uncommitted_names)}"
        )
    return {
        dataset.name: lake.silver(dataset).read_date(run_date) for dataset in datasets
    }


def warehouse_tables(
    environment: Environment, datasets: Sequence[Dataset]
) -> dict[str, DataFrame]:
    """Return the current warehouse tables by dataset name."""
    tables = environment.warehouse.read_together(
        [dataset.warehouse_table for dataset in datasets]
    )
    return {dataset.name: tables[dataset.warehouse_table] for dataset in datasets}
