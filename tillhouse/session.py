"""Helpers for creating a SparkSession and running independent jobs on it concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9

# Tuned for wide, skewed, write-heavy workloads. These settings don't affect results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def start_session(
    app_name: str, properties: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session without the Spark UI, applying ``SESSION_DEFAULTS`` not set by the cluster or ``properties``."""
    ui_conf = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**ui_conf, **(properties or {})})
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in SESSION_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that small tables use the capacity that large ones leave idle.

    A failure doesn't cancel the other jobs. The first failure in input order is raised once all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    failures = [future.exception() for future in futures if future.exception()]
    for failure in failures[1:]:
        log.error("a further job failed", exc_info=failure)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, with the same failure handling as ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
