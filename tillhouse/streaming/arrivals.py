"""Idempotent ingestion of a micro-batch of CSV records or stock responses into silver."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import (
    LONG,
    OUT_OF_STOCK,
    RECORD_SCHEMA,
    TEXT,
    Dataset,
    build_schema,
)
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_records import (
    FILE,
    RecordParser,
    get_rejected_records,
    get_valid_files,
)
from tillhouse.sources.stock_responses import get_rejected_elements, refused_responses
from tillhouse.storage.lake import Lake
from tillhouse.storage.rewrites import (
    append_incremental,
    finish_rewrite,
    rewrite_partitions,
)
from tillhouse.storage.scratch import temporary_table


def add_records(
    lake: Lake, datasets: Sequence[Dataset], records: DataFrame
) -> dict[str, list[date]]:
    """Append typed rows to silver and invalid records to the rejects. Return each dataset's run dates with valid input.

    A file's records may be split across batches in any order, so files with a valid header are tracked in a table.
    A record that arrives before its header is rejected as ``bad_header`` and reprocessed once the header arrives.
    """
    parser = RecordParser(datasets)
    datasets_by_name = {dataset.name: dataset for dataset in datasets}
    valid_files = lake.table(
        "sound_files", build_schema(dataset=TEXT, file_id=LONG), "ds"
    )
    run_dates = valid_files.dates_in(records)
    headers_df = get_valid_files(records, datasets)
    append_incremental(valid_files, headers_df, run_dates)

    early_df = _read_bad_header_records(lake, datasets, run_dates).join(
        headers_df, FILE, "left_semi"
    )
    parsed_df = parser.parse(
        union_all([records, early_df.withColumn("was_early", F.lit(True))]),
        valid_files.read(run_dates),
    )
    with temporary_table(
        parsed_df.withColumn("raw_text", F.expr("if(reason IS NULL, NULL, raw_text)"))
    ) as parsed_df:
        conditions = ("_is_row", "reason IS NOT NULL", "was_early")
        by_dataset = union_all(
            [parsed_df, headers_df.withColumn("_is_row", F.lit(True))]
        ).groupBy("dataset")
        dataset_dates = by_dataset.agg(
            *(
                F.expr(f"collect_set(if({condition}, ds, NULL))")
                for condition in conditions
            )
        ).collect()
        jobs = []
        for name, valid_dates, fault_dates, early_dates in dataset_dates:
            dataset_df = parsed_df.filter(F.col("dataset") == name)
            if valid_dates:
                typed_df = dataset_df.filter("_is_row").selectExpr(
                    "ds", *parser.columns_of(datasets_by_name[name])
                )
                jobs.append(
                    partial(
                        add_to_silver,
                        lake,
                        datasets_by_name[name],
                        typed_df,
                        valid_dates,
                    )
                )
            jobs.append(
                partial(
                    _update_rejects, lake, name, dataset_df, fault_dates, early_dates
                )
            )
        run_concurrently(lake.spark, *jobs)
    return {name: valid_dates for name, valid_dates, *_ in dataset_dates if valid_dates}


def add_to_silver(
    lake: Lake, dataset: Dataset, rows: DataFrame, run_dates: Collection[date]
) -> None:
    """Append rows not already in silver, leaving an unsealed, possibly empty snapshot for each of ``run_dates``."""
    silver = lake.silver(dataset)
    finish_rewrite(silver)
    silver.reopen(run_dates)
    append_incremental(silver, rows, run_dates)
    silver.empty(set(run_dates) - set(silver.dates()), create=True)


def quarantine_responses(lake: Lake, parsed: DataFrame) -> None:
    """Quarantine the refused responses and invalid elements in the output of ``parse_responses``."""
    run_concurrently(
        lake.spark,
        lambda: append_incremental(lake.refused_responses(), refused_responses(parsed)),
        lambda: append_incremental(
            lake.rejects(OUT_OF_STOCK), get_rejected_elements(parsed)
        ),
    )


def _read_bad_header_records(
    lake: Lake, datasets: Sequence[Dataset], run_dates: Collection[date]
) -> DataFrame:
    def read_rejects(dataset: Dataset) -> DataFrame:
        finish_rewrite(lake.rejects(dataset))
        return (
            lake.rejects(dataset)
            .read(run_dates)
            .withColumn("dataset", F.lit(dataset.name))
        )

    return (
        union_all(map(read_rejects, datasets))
        .filter("reason = 'bad_header'")
        .select(RECORD_SCHEMA.fieldNames())
    )


def _update_rejects(
    lake: Lake,
    name: str,
    parsed: DataFrame,
    fault_dates: list[date],
    early_dates: list[date],
) -> None:
    rejects = lake.record_rejects(name)
    append_incremental(rejects, get_rejected_records(parsed), fault_dates)
    if early_dates:
        reprocessed_df = (
            parsed.filter("was_early")
            .selectExpr("ds", "file_id", "'bad_header' AS reason")
            .distinct()
        )
        rewrite_partitions(
            rejects,
            early_dates,
            lambda rows: rows.join(reprocessed_df, reprocessed_df.columns, "left_anti"),
        )
