"""Bronze ingestion: land source tables as CSV with headers and stock service responses as raw payloads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import OUT_OF_STOCK, Dataset
from tillhouse.environment import Environment
from tillhouse.functions import json_text
from tillhouse.functions.calendar import inclusive_date_range
from tillhouse.functions.totals import sum_columns
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans.silver import MissingInputError, read_snapshot_as_of
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.exports import read_export_feed, write_export
from tillhouse.sources.feed import Feed
from tillhouse.sources.stock_responses import (
    build_response_feed,
    with_response_validation,
)
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)


def land_bronze(
    environment: Environment,
    datasets: Sequence[Dataset],
    run_date: date,
    attempt: int = 0,
) -> None:
    """Export the datasets' source tables and fetch from the stock service concurrently.

    Raises ``MissingInputError`` if the service returns no valid response, even if an earlier fetch landed one.
    """

    def ingest_stock() -> None:
        if not pull_stock(environment, run_date, run_date):
            raise MissingInputError(
                f"no usable input for {OUT_OF_STOCK.name} on {run_date}"
            )

    table_datasets = [dataset for dataset in datasets if not dataset.is_from_service]
    jobs = []
    if table_datasets:
        jobs.append(
            lambda: export_tables(environment, table_datasets, run_date, attempt)
        )
    if len(table_datasets) < len(datasets):
        jobs.append(ingest_stock)
    run_concurrently(environment.spark, *jobs)


def get_bronze_feeds(
    lake: Lake, datasets: Sequence[Dataset], run_date: date
) -> list[Feed]:
    """Return each dataset's ``land_bronze`` output for one run date as an input feed for silver."""

    def read_feed(dataset: Dataset) -> Feed:
        if dataset.is_from_service:
            return build_response_feed(lake.documents().read([run_date]), dataset)
        return read_export_feed(lake, dataset, run_date)

    return map_concurrently(lake.spark, read_feed, datasets)


def count_bronze_rows(
    lake: Lake, datasets: Sequence[Dataset], run_date: date
) -> DataFrame:
    """Return partial ``bronze_rows`` counts to sum by ``dataset``: exported rows or JSON objects in landed responses."""
    table_names = [dataset.name for dataset in datasets if not dataset.is_from_service]
    export_counts = [
        (name, lake.exports(name).receipt(run_date)["rows"]) for name in table_names
    ]
    responses_df = with_response_validation(
        lake.documents().read([run_date] if len(table_names) < len(datasets) else [])
    )
    objects_df = responses_df.select(F.explode("elements").alias("element")).filter(
        json_text.json_type("element") == "object"
    )
    stock_counts_df = objects_df.select(F.lit(OUT_OF_STOCK.name), F.lit(1))
    return create_literal_df(
        lake.spark, export_counts, "dataset string, bronze_rows long"
    ).union(stock_counts_df)


def land_records(
    lake: Lake, records_df: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Write the raw records from the datasets' files, overwriting the partitions for their run dates.

    Returns the stored records, split by dataset and sorted with headers first so that filters on either can skip data.
    """

    def land_dataset(dataset: Dataset) -> DataFrame:
        landing_table = lake.landed_records(dataset.name)
        dataset_df = landing_table.gathered(
            records_df.filter(F.col("dataset") == dataset.name)
        )
        dates = landing_table.replace_dates_in(
            dataset_df.sortWithinPartitions("ds", F.col("record_no") != 0)
        )
        return landing_table.read([*dates, None]).withColumn(
            "dataset", F.lit(dataset.name)
        )

    return union_all(
        [records_df.limit(0), *map_concurrently(lake.spark, land_dataset, datasets)]
    )


def export_tables(
    environment: Environment,
    datasets: Sequence[Dataset],
    run_date: date,
    attempt: int = 0,
) -> dict[str, int]:
    """Export each dataset's table in full with its source schema, and return the row counts written.

    A failure in one table doesn't stop the others.
    """
    lake = environment.lake
    source = environment.source
    num_partitions = environment.settings.source_slices

    def export_table(dataset: Dataset) -> tuple[str, int]:
        if dataset.split_column:
            previous_snapshot_df = read_snapshot_as_of(lake, dataset, run_date)
            source_df = source.read_in_parallel(
                dataset.source_table,
                dataset.split_column,
                num_partitions,
                previous_snapshot_df,
            )
        else:
            source_df = source.read(dataset.source_table)
        row_count = write_export(lake, dataset.name, source_df, run_date, attempt)
        log.info("exported %d rows of %s for %s", row_count, dataset.name, run_date)
        return dataset.name, row_count

    return dict(map_concurrently(environment.spark, export_table, datasets))


def pull_stock(environment: Environment, start_date: date, end_date: date) -> set[date]:
    """Fetch stock responses for each run date from ``start_date`` through ``end_date``, and return the dates landed."""
    return land_responses(
        environment.lake, environment.service.responses(start_date, end_date)
    )


def land_responses(lake: Lake, responses_df: DataFrame) -> set[date]:
    """Land accepted response bodies by run date, quarantine the rest, and return the dates landed.

    The existing partition is left unchanged for any date without an accepted response.
    """
    documents_table = lake.documents()
    validated_df = validate_responses(responses_df)
    landed_dates, _ = run_concurrently(
        lake.spark,
        lambda: documents_table.replace_dates_in(
            documents_table.gathered(validated_df.filter("verdict = 'accepted'"))
        ),
        lambda: quarantine_responses(lake, validated_df),
    )
    log.info("landed stock answers for %d run dates", len(landed_dates))
    return landed_dates


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and ``elements`` count, materializing the result to avoid parsing it again."""
    return materialize(
        with_response_validation(responses_df).withColumn(
            "elements", F.array_size("elements").cast("long")
        )
    )


def quarantine_responses(lake: Lake, validated_df: DataFrame) -> None:
    """Quarantine rejected responses with their status and raw body, overwriting the input's run date partitions."""
    quarantine_table = lake.refused_responses()
    quarantine_table.replace(
        quarantine_table.dates_in(validated_df),
        quarantine_table.gathered(validated_df.filter("verdict != 'accepted'")),
    )


def build_landing_report(
    responses_df: DataFrame, documents_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Report the response count, landed document metrics and outcome for each date in the range."""
    calendar_df = create_literal_df(
        responses_df.sparkSession,
        ([day] for day in inclusive_date_range(start_date, end_date)),
        "ds date",
    )
    response_counts_df = responses_df.selectExpr("ds", "1 AS responses")
    size_exprs = ["json_array_length(body) AS elements", "length(body) AS body_chars"]
    landed_df = documents_df.selectExpr("ds", "1 AS landed", *size_exprs)
    outcome_expr = """CASE
        WHEN responses = 0 THEN 'missing'
        WHEN landed = 0 THEN 'failed'
        WHEN elements = 0 THEN 'empty'
        ELSE 'landed'
    END AS outcome"""
    return (
        union_all([calendar_df, response_counts_df, landed_df])
        .groupBy("ds")
        .agg(*sum_columns("responses", "landed", "elements", "body_chars"))
        .selectExpr("*", outcome_expr)
    )
