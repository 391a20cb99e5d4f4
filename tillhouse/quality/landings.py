"""Quality reports for bronze inputs: readiness, schema validation, quarantine and row count audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import DAY, LONG, OUT_OF_STOCK, TEXT, Dataset, build_schema
from tillhouse.functions import json_text
from tillhouse.functions.calendar import inclusive_date_range
from tillhouse.functions.totals import total
from tillhouse.operators.frames import create_literal_df, observe_metrics, union_all
from tillhouse.sources.csv_records import (
    FILE,
    IS_DATA_RECORD,
    LandedRecords,
    with_header_validation,
)
from tillhouse.sources.stock_responses import (
    get_rejected_elements,
    parse_responses,
    with_response_validation,
)
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.lake import RECORD_REJECT_SCHEMA, Lake
from tillhouse.storage.scratch import materialize_with_metrics

# Expected JSON type of each stock element field that the silver layer reads.
DECLARED_JSON_TYPES = {"product_id": "number", "date": "string"}


def validate_files(records: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row per file with its ``header``, header validation ``verdict`` and ``data_records`` count."""
    # Grouping by the header lets the records use a hash aggregate, so only two rows per file are sorted.
    files = (
        records.groupBy(
            *FILE, F.expr("CASE WHEN record_no = 0 THEN raw_text END AS header")
        )
        .agg(F.expr(f"count_if({IS_DATA_RECORD}) AS data_records"))
        .groupBy(*FILE)
        .agg(
            F.max("header").alias("header"), F.sum("data_records").alias("data_records")
        )
    )
    return with_header_validation(files, datasets).select(
        *FILE, "verdict", "header", "data_records"
    )


def quarantine_records(lake: Lake, landed: LandedRecords) -> None:
    """Overwrite the rejected records of all landed exports in one pass, partitioned by dataset and run date."""
    rebalanced = landed.rejects().hint("rebalance", "dataset", "ds")
    rejects, observation = observe_metrics(
        rebalanced, exports="collect_set(struct(dataset, ds))"
    )
    writer = rejects.write.partitionBy("dataset", "ds").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(lake.record_rejects_folder().path)
    for dataset in landed.datasets:
        dates_with_rejects = {
            day for name, day in observation.get["exports"] if name == dataset.name
        }
        lake.rejects(dataset).empty(landed.dates(dataset) - dates_with_rejects)


def read_quarantined_records(lake: Lake) -> DataFrame:
    """Read the quarantined records for all CSV datasets and run dates."""
    schema = StructType([*RECORD_REJECT_SCHEMA, *build_schema(dataset=TEXT, ds=DAY)])
    # Spark reads an empty-string partition value back as null.
    rejects = (
        lake.spark.read.schema(schema)
        .parquet(lake.record_rejects_folder().path)
        .fillna({"dataset": ""})
    )
    return rejects.select(
        "file_id", "record_no", "dataset", "ds", "reason", "bad_column", "raw_text"
    )


def quarantine_elements(lake: Lake, responses: DataFrame) -> None:
    """Overwrite the rejects for the responses' run dates with the invalid elements of accepted responses."""
    rejects_table = lake.rejects(OUT_OF_STOCK)
    invalid_elements = get_rejected_elements(parse_responses(responses))
    rejects_table.replace(
        rejects_table.dates_in(responses), rejects_table.gathered(invalid_elements)
    )


def check_input_readiness(
    records: DataFrame, responses: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return the input state of each dataset for every date from the first export through the last.

    A date is ready unless an input is ``missing`` or ``unusable``; an ``empty`` input is valid.
    """
    files, date_bounds = materialize_with_metrics(
        validate_files(records, datasets), first="min(ds)", last="max(ds)"
    )
    days = (
        inclusive_date_range(date_bounds["first"], date_bounds["last"])
        if date_bounds["first"]
        else []
    )
    dataset_names = [dataset.name for dataset in (*datasets, OUT_OF_STOCK)]
    calendar = create_literal_df(
        records.sparkSession, ([day] for day in days), "ds date"
    )

    expected_inputs = calendar.withColumn("dataset", F.explode(F.lit(dataset_names)))
    csv_inputs = files.filter("verdict != 'unknown_dataset'").selectExpr(
        "ds", "dataset", "verdict = 'ok' AS usable", "data_records AS data_rows"
    )
    api_inputs = with_response_validation(
        responses.filter(F.col("ds").between(date_bounds["first"], date_bounds["last"]))
    ).selectExpr(
        "ds",
        f"'{OUT_OF_STOCK.name}' AS dataset",
        "verdict = 'accepted' AS usable",
        "size(elements) AS data_rows",
    )
    state = F.expr("""CASE
        WHEN inputs = 0 THEN 'missing'
        WHEN usable_inputs = 0 THEN 'unusable'
        WHEN data_rows = 0 THEN 'empty'
        ELSE 'ready'
    END""")
    return (
        union_all([csv_inputs, api_inputs, expected_inputs])
        .groupBy("ds", "dataset")
        .agg(
            F.count("usable").alias("inputs"),
            F.count_if("usable").alias("usable_inputs"),
            total("data_rows", where=F.col("usable")).alias("data_rows"),
        )
        .withColumns(
            {
                "state": state,
                "date_ready": F.min("usable_inputs").over(Window.partitionBy("ds")) > 0,
            }
        )
    )


def audit_table(lake: Lake) -> DatePartitionedTable:
    """Return the row count audit table, which has one entry per dataset and run date."""
    schema = build_schema(
        dataset=TEXT, data_records=LONG, refused=LONG, repeats=LONG, silver_rows=LONG
    )
    return lake.table("row_count_audit", schema, "ds")


def audit_row_counts(
    lake: Lake, records: DataFrame, datasets: Sequence[Dataset]
) -> None:
    """Write each export's counts of rejected, duplicate and silver rows to the audit table.

    ``records`` must contain all exports for its run dates, because existing entries for those dates are overwritten.
    """
    is_valid = F.col("_is_row")
    counts = (
        union_all(
            [
                LandedRecords(records, datasets).copies(),
                records.select("dataset", "ds").distinct(),
            ]
        )
        .groupBy("dataset", "ds")
        .agg(
            total("copies").alias("data_records"),
            total("copies", where=~is_valid).alias("refused"),
            total(F.col("copies") - 1, where=is_valid).alias("repeats"),
            F.count_if(is_valid).alias("silver_rows"),
        )
    )
    audit_table(lake).replace_dates_in(counts)


def read_audit_with_row_change(lake: Lake) -> DataFrame:
    """Read the audit table and add ``row_change``, the change in silver rows since the dataset's previous entry."""
    previous_count = F.lag("silver_rows").over(
        Window.partitionBy("dataset").orderBy("ds")
    )
    entries = (
        audit_table(lake)
        .read()
        .select("dataset", "ds", "data_records", "refused", "repeats", "silver_rows")
    )
    return entries.withColumn("row_change", F.col("silver_rows") - previous_count)


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Return the frequency and date range of each field name and JSON type in the objects of accepted responses."""
    declared_conditions = (
        f"field_name = '{name}' AND json_type = '{json_type}'"
        for name, json_type in DECLARED_JSON_TYPES.items()
    )
    return (
        with_response_validation(responses)
        .select("ds", F.explode("elements").alias("element"))
        .select("ds", json_text.members("element").alias("members"))
        .select("ds", F.inline(json_text.deduplicate_entries("members")))
        .groupBy(
            json_text.extract_string("key").alias("field_name"),
            json_text.json_type("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("elements"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count_distinct("ds").alias("run_dates"),
        )
        .withColumn("declared", F.expr(" OR ".join(declared_conditions)))
    )
