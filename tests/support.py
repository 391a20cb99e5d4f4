"""Test helpers for building small inputs and comparing results as multisets, against each other or DuckDB."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb

from tests.made_up_shop import SCHEMAS
from tillhouse.datasets import RECORD_SCHEMA, Dataset
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.feed import Feed

FRIDAY, SATURDAY, SUNDAY = (date(2021, 11, day) for day in (19, 20, 21))

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_df(spark, rows, schema):
    return create_literal_df(
        spark, rows, schema if isinstance(schema, str) else schema.toDDL()
    )


def make_landed_feed(
    spark, dataset: Dataset, records_by_date: dict[date, list[str]]
) -> Feed:
    """Build a feed with one file per date, each containing a valid header and the given records."""
    records = [
        (file_id, dataset.name, day, record_no, text)
        for file_id, (day, texts) in enumerate(records_by_date.items())
        for record_no, text in enumerate([",".join(dataset.columns), *texts])
    ]
    return LandedRecords(create_df(spark, records, RECORD_SCHEMA), [dataset]).feed(
        dataset
    )


def list_data_files(folder) -> set[Path]:
    """List a folder's data files recursively. Spark never reuses file names, so a rewrite changes the result."""
    return set(Path(folder.path).rglob("part-*"))


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset.

    Doubles are compared to 12 significant digits, NaN equals NaN, and 0.0 equals -0.0.
    """
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    return tuple(value) if isinstance(value, list) else value


def create_duckdb_connection(data_dir: str, **dataframes):
    """Return a DuckDB connection with a view for each table in ``data_dir`` and each of ``dataframes``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def run_duckdb_query(sql: str, data_dir: str, **dataframes) -> list[tuple]:
    return create_duckdb_connection(data_dir, **dataframes).sql(sql).fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    duckdb_schema = run_duckdb_query(f"DESCRIBE {sql}", data_dir)
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    actual = to_multiset(df)
    expected = to_multiset(run_duckdb_query(sql, data_dir))
    assert (
        actual == expected
    ), f"on {data_dir}\nmissing: {expected - actual!s:.600}\nextra: {actual - expected!s:.600}"


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the metrics of each task run in the block.

    The metrics are read from Spark's event log, which is written to ``folder``.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    settings = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        settings,
        sc.hadoopConfiguration(),
    )
    metrics = []
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_text().splitlines():
        if task := json.loads(line).get("Task Metrics"):
            metrics.append(task)


def count_input_records(metrics: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)
