"""Ingest raw files landed by external tools: database CSV exports and stock service JSON documents.

If a CSV header has the declared columns in a different order, or has extra columns, they are matched by name.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import RESPONSE_SCHEMA, Dataset
from tillhouse.operators.frames import no_rows
from tillhouse.quality.repairs import with_realigned_files
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_files import FILE_PATH, split_into_records, read_records
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.feed import Feed
from tillhouse.sources.json_files import split_into_pages
from tillhouse.sources.stock_responses import (
    parse_pages,
    build_parsed_feed,
    build_response_feed,
)
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

_DATED_FILE_PATTERN = r"/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\.csv|\.json)?$"


def read_delivered_feeds(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    run_date: date,
    csv_template: str,
    json_template: str,
) -> list[Feed]:
    """Read the files delivered for one run date as feeds for the silver layer.

    ``csv_template`` and ``json_template`` are file or folder paths with ``{dataset}`` and ``{ds}``
    placeholders for the dataset name and the run date.
    """

    def read_feed(dataset: Dataset) -> Feed:
        template = json_template if dataset.is_from_service else csv_template
        location = Folder(
            spark, template.format(dataset=dataset.name, ds=run_date.isoformat())
        )
        if dataset.is_from_service:
            return _read_document_feed(
                spark,
                [location.path] if location.is_readable() else [],
                dataset,
                F.lit(run_date),
            )
        return _validate_headers(
            read_records(location, dataset.name, run_date), [dataset]
        ).feed(dataset)

    return map_concurrently(spark, read_feed, datasets)


def discover_feeds(inbox: Folder, datasets: Sequence[Dataset]) -> list[Feed]:
    """Build feeds from all ``<dataset>/<run date>`` files in ``inbox``, with optional ``.csv`` or ``.json`` suffix."""
    spark = inbox.spark
    tables = [dataset for dataset in datasets if not dataset.is_from_service]
    name = F.regexp_extract(FILE_PATH, _DATED_FILE_PATTERN, 1)
    run_date = F.to_date(F.regexp_extract(FILE_PATH, _DATED_FILE_PATTERN, 2))

    def list_files(*selected_datasets: Dataset) -> list[str]:
        paths = (
            (inbox / dataset.name / entry).path
            for dataset in selected_datasets
            for entry in (inbox / dataset.name).names()
        )
        return [path for path in paths if _has_valid_date_name(path)]

    def read_csv_feeds() -> list[Feed]:
        return (
            _validate_headers(
                split_into_records(spark, list_files(*tables), name, run_date), tables
            ).feeds()
            if tables
            else []
        )

    def read_json_feeds() -> list[Feed]:
        return [
            _read_document_feed(spark, list_files(dataset), dataset, run_date)
            for dataset in datasets
            if dataset.is_from_service
        ]

    return [
        feed
        for feeds in run_concurrently(spark, read_csv_feeds, read_json_feeds)
        for feed in feeds
    ]


def _has_valid_date_name(path: str) -> bool:
    match = re.search(_DATED_FILE_PATTERN, path)
    try:
        return bool(match and date.fromisoformat(match[2]))
    except ValueError:
        log.warning("left out %s: there is no such date", path)
        return False


def _validate_headers(
    records_df: DataFrame, datasets: Sequence[Dataset]
) -> LandedRecords:
    """Validate CSV headers, materializing the records first so the header lookup doesn't split every file again."""
    return LandedRecords(
        with_realigned_files(materialize(records_df), datasets), datasets
    )


def _read_document_feed(
    spark: SparkSession, paths: list[str], dataset: Dataset, run_date: Column
) -> Feed:
    """Read each JSON file, regardless of size, as one successful response whose ID is the ``xxhash64`` of its path."""
    if not paths:
        return build_response_feed(no_rows(spark, RESPONSE_SCHEMA), dataset)
    pages_df = split_into_pages(spark, paths, run_date).withColumnRenamed(
        "file_id", "response_id"
    )
    return build_parsed_feed(
        parse_pages(pages_df.withColumn("status", F.lit(200))), dataset
    )
