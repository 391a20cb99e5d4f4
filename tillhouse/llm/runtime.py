"""Spark runtime helpers for corpus operators: running Python on executors and materializing intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import get_checkpoint_folder

Store = Callable[[DataFrame], DataFrame]
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]]

# A task's arrays use tens of times as much memory as its input batch.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ORDER_PRESERVING_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Filter",
    "Project",
    "Union",
}
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def map_batches(df: DataFrame, task: Task, schema_ddl: str) -> DataFrame:
    """Run ``mapInArrow`` on size-limited batches. ``task`` must yield one array per column of ``schema_ddl``."""
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in task(batches)
        ),
        schema,
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF from a function that returns one array per field of ``schema_ddl``."""
    _configure_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate_batch(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    return F.arrow_udf(evaluate_batch, schema)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared checkpoint folder, retained until the application exits."""
    return write_table(
        df, get_checkpoint_folder(df.sparkSession).child_until_exit("corpus")
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize_to_storage`` whose tables are deleted when the context exits."""
    with get_checkpoint_folder(spark).temporary_child("work") as folder:
        yield lambda df: write_table(df, folder.new_child("step"))


def ensure_deterministic_batches(df: DataFrame, materialize: Store) -> DataFrame:
    """Materialize ``df`` unless it is a simple scan, so that retried tasks see the same batches.

    This is required when a row's shuffle partition depends on the rest of its batch. Otherwise, after an executor is
    lost, a row could be missed both by tasks that read the first attempt's output and by tasks that read the retry's.
    """
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _ORDER_PRESERVING_NODES:
            return materialize(df)
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return df


def write_table(df: DataFrame, empty_folder: Folder) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Its shuffle files are freed immediately, as nothing rereads them."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.mode("append").parquet(empty_folder.path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(empty_folder.path)


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and add the import root to the workers' ``PYTHONPATH``."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, _IMPORT_ROOT]))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
