"""Data lake maintenance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CLIENTS
from tillhouse.plans.bronze import land_records
from tillhouse.plans.erasure import (
    PII_DATASETS,
    erase_deleted_clients,
    build_erasure_report,
)
from tillhouse.plans.silver import conform_datasets
from tillhouse.queries import inputs
from tillhouse.sources.csv_records import LandedRecords


def client_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed clients and orders, erase the data of clients deleted at the source, and return an erasure report."""
    lake = inputs.build_environment(spark, data_dir).lake
    records = inputs.landed_csv(spark, data_dir)
    landed_df = land_records(lake, records, PII_DATASETS)
    conform_datasets(lake, LandedRecords(landed_df, PII_DATASETS).feeds())
    return build_erasure_report(
        lake, erase_deleted_clients(lake, inputs.table(spark, data_dir, CLIENTS))
    )
