"""Change data capture and SCD Type 2 history from full snapshots, with the run date stored in ``ds``.

``run_dates`` must list every snapshot, since empty snapshots cannot be inferred from the rows. Duplicate keys
within a snapshot resolve to the first row in sort order; rows with a null key are ignored.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import quoted
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.rows import deduplicate_by_key, nulls_last_sort_key


def compute_row_changes(snapshots: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Return the distinct rows inserted and deleted on each date for a keyless table. The first date has only inserts."""
    columns = [quoted(name) for name in snapshots.columns if name != "ds"]
    return (
        _align_consecutive_snapshots(snapshots, run_dates)
        .groupBy("ds", *columns)
        .agg(
            F.bool_or("_is_new").alias("_in_new"),
            F.bool_or(~F.col("_is_new")).alias("_in_old"),
        )
        .filter("_in_new != _in_old")
        .selectExpr("ds", "if(_in_new, 'insert', 'delete') AS change_type", *columns)
    )


def compute_key_changes(
    snapshots: DataFrame, key: str, run_dates: Collection[date]
) -> DataFrame:
    """Return the keys inserted, updated and deleted on each date after the first, with ``old`` and ``new`` structs."""
    values = nulls_last_sort_key(
        [name for name in snapshots.columns if name not in (key, "ds")]
    )
    is_new = F.col("_is_new")
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        _align_consecutive_snapshots(snapshots.dropna(subset=key), run_dates)
        .filter(F.col("ds") > F.lit(min(run_dates, default=None)))
        .groupBy("ds", key)
        .agg(
            F.min(F.when(~is_new, values)).alias("old"),
            F.min(F.when(is_new, values)).alias("new"),
        )
        .filter("NOT old <=> new")
        .selectExpr("ds", key, f"{change_type} AS change_type", "old", "new")
    )


def build_scd2_history(
    snapshots: DataFrame, key: str, run_dates: Collection[date]
) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a key's consecutive snapshots with identical values into one version.

    ``valid_from`` is the version's first run date. ``valid_to`` is the first run date after it, or null if current.
    """
    columns = [name for name in snapshots.columns if name != "ds"]
    key_window = Window.partitionBy(key).orderBy("ds")
    values = F.struct(*columns)
    is_same_version = F.lag(values).over(key_window).eqNullSafe(values) & (
        F.lag("_next_ds").over(key_window) == F.col("ds")
    )
    return (
        _with_next_date(deduplicate_by_key(snapshots, key, "ds"), run_dates)
        .withColumn("_start", F.when(~is_same_version, F.col("ds")))
        .withColumn("valid_from", F.max("_start").over(key_window))
        .groupBy(*columns, "valid_from")
        .agg(F.max_by("_next_ds", "ds").alias("valid_to"))
    )


def merge_scd2_snapshot(
    history: DataFrame, snapshot: DataFrame, key: str, run_date: date
) -> DataFrame:
    """Merge a snapshot into a ``history`` from ``build_scd2_history``. It must be no older than the last one merged.

    Any previous merge for the same date is rolled back first, so reruns and corrected snapshots are safe.
    """
    history = history.filter(F.col("valid_from") < run_date).withColumn(
        "valid_to", F.when(F.col("valid_to") < run_date, F.col("valid_to"))
    )
    values = F.struct(*snapshot.columns)
    current_df = history.filter("valid_to IS NULL").select(
        key, values.alias("old"), "valid_from"
    )
    incoming_df = deduplicate_by_key(snapshot, key).select(key, values.alias("new"))

    has_changed = ~F.col("old").eqNullSafe(F.col("new"))
    effective_date = F.lit(run_date)
    existing_version = (
        F.col("old")
        .withField("valid_from", F.col("valid_from"))
        .withField("valid_to", F.when(has_changed, effective_date))
    )
    new_version = (
        F.col("new")
        .withField("valid_from", effective_date)
        .withField("valid_to", F.lit(None).cast("date"))
    )
    versions = F.array_compact(
        F.array(existing_version, F.when(has_changed, new_version))
    )
    merged_df = current_df.join(incoming_df, key, "full").select(F.inline(versions))
    return history.filter("valid_to IS NOT NULL").unionByName(merged_df)


def upsert_latest_records(
    existing_df: DataFrame | None,
    incoming_df: DataFrame,
    key: str,
    corrects: bool = False,
) -> DataFrame:
    """Return the latest record per key by ``ds``, with the earliest ``ds`` seen as ``first_ds``.

    ``existing_df`` is a previous result. Rows may arrive out of order or more than once.
    If ``corrects`` is set, incoming rows take precedence over existing rows with the same date.
    Remaining ties resolve to the first row in sort order.
    """
    value_cols = [name for name in incoming_df.columns if name not in (key, "ds")]
    candidates = incoming_df.dropna(subset=key).selectExpr(
        "*", "ds AS first_ds", f"if({corrects}, 0, NULL) AS _rank"
    )
    return (
        union_all([candidates] if existing_df is None else [candidates, existing_df])
        .withColumn("_age", -F.unix_date("ds"))
        .groupBy(key)
        .agg(
            F.min(nulls_last_sort_key(["_age", "_rank", *value_cols, "ds"])).alias(
                "_newest"
            ),
            F.min("first_ds").alias("first_ds"),
        )
        .select(
            key,
            *(f"_newest.{quoted(name)}" for name in (*value_cols, "ds")),
            "first_ds",
        )
    )


def _with_next_date(snapshots: DataFrame, run_dates: Collection[date]) -> DataFrame:
    sorted_dates = sorted(run_dates)
    calendar = create_literal_df(
        snapshots.sparkSession,
        zip_longest(sorted_dates, sorted_dates[1:]),
        "ds date, _next_ds date",
    )
    # Safe to broadcast: at most one row per calendar day.
    return snapshots.join(F.broadcast(calendar), "ds")


def _align_consecutive_snapshots(
    snapshots: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """Emit each row as new for its own run date and as old for the next, so a single shuffle compares all dates."""
    sides = F.expr("stack(2, ds, true, _next_ds, false) AS (_compared_on, _is_new)")
    return (
        _with_next_date(snapshots, run_dates)
        .select("*", sides)
        .drop("ds", "_next_ds")
        .withColumnRenamed("_compared_on", "ds")
        .filter("ds IS NOT NULL")
    )
