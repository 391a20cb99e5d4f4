"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.operators.frames import observe_metrics
from tillhouse.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may go without."""
    sc = spark.sparkContext
    with _folder_lock:
        path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
            path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(rows: DataFrame, /, **type_overrides: DataType) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back. The table is deleted on application exit.

    Like ``checkpoint``, this truncates the lineage. It also enables column pruning and predicate
    pushdown, and gives the planner the actual size, so the table is broadcast only if it is small.
    ``type_overrides`` maps columns to the types to read them as, which must have the same physical representation.
    """
    return _store(
        rows,
        get_checkpoint_folder(rows.sparkSession).child_until_exit("step"),
        **type_overrides,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the SQL aggregates in ``metrics`` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files when the context exits. Intended for long-running applications."""
    with get_checkpoint_folder(rows.sparkSession).temporary_child("batch") as folder:
        yield _store(rows, folder)


def _store(
    rows: DataFrame, empty_folder: Folder, /, **type_overrides: DataType
) -> DataFrame:
    rows.write.mode("append").parquet(empty_folder.path)
    schema = StructType(
        [
            StructField(field.name, type_overrides.get(field.name, field.dataType))
            for field in rows.schema
        ]
    )
    return rows.sparkSession.read.schema(schema).parquet(empty_folder.path)
