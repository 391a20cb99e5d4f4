"""Checks for constraints the sources don't enforce: row and key uniqueness, referential integrity and copy consistency."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.calendar import truncate_to_day
from tillhouse.functions.sql_text import quoted
from tillhouse.functions.totals import total
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.partitions import repartition_by_all_columns
from tillhouse.operators.rows import compare_rows, row_hash


def find_duplicate_order_lines(orders: DataFrame) -> DataFrame:
    """Return each duplicated order row with its occurrence count (``copies``) and the resulting excess units."""
    return (
        _count_row_occurrences(orders)
        .filter("copies > 1")
        .selectExpr("*", "(copies - 1) * quantity AS excess_units")
    )


def find_conflicting_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys with multiple distinct rows and the columns that differ. Keys containing nulls are ignored."""
    diff_exprs = [
        f"CASE WHEN min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)) THEN '{name}' END"
        for name in df.columns
        if name not in key_cols
    ]
    return (
        _count_row_occurrences(df.dropna(subset=list(key_cols)))
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("sum(copies) AS row_count"),
            F.expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns"),
        )
        .filter("versions > 1")
        .select(
            F.concat_ws(",", *key_cols).alias("key_text"),
            "versions",
            "row_count",
            "differing_columns",
        )
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[tuple[Dataset, str, Dataset]],
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the count of distinct child rows using it.

    Each child table is deduplicated once for all its foreign keys and aggregated to counts per id before the join.
    """
    fk_exprs_by_child: dict[str, list[str]] = {}
    parent_keys = {}
    for child, column, parent in foreign_keys:
        fk_expr = f"struct('{child.name}.{column}' AS reference_name, '{parent.name}' AS parent, {column} AS id)"
        fk_exprs_by_child.setdefault(child.name, []).append(fk_expr)
        parent_keys[parent.name] = tables[parent.name].selectExpr(
            f"'{parent.name}' AS parent", f"{parent.columns[0]} AS id"
        )
    child_keys = (
        tables[child].distinct().selectExpr(f"inline(array({', '.join(exprs)}))")
        for child, exprs in fk_exprs_by_child.items()
    )
    return (
        union_all(child_keys)
        .filter("id IS NOT NULL")
        .groupBy("reference_name", "parent", "id")
        .agg(F.count("*").alias("child_rows"))
        .join(union_all(parent_keys.values()).distinct(), ["parent", "id"], "left_anti")
        .selectExpr("reference_name", "id AS missing_id", "child_rows")
    )


def find_late_arriving_orders(
    exported_orders: DataFrame, run_dates: Iterable[date]
) -> DataFrame:
    """Return orders that had not yet arrived in an export taken on or after their order date.

    ``exported_orders`` contains the full exports for ``run_dates``, including their ``ds``. An
    order's date and line count come from the first export that contains it.
    """
    sorted_dates = sorted(run_dates)
    # Small enough to broadcast: at most one row per calendar day.
    previous_runs = create_literal_df(
        exported_orders.sparkSession,
        zip(sorted_dates[1:], sorted_dates),
        "first_ds date, run_before date",
    )
    return (
        exported_orders.dropna(subset="order_id")
        .distinct()
        .groupBy("order_id", "ds")
        .agg(
            F.min(truncate_to_day("order_date")).alias("order_day"),
            F.count("*").alias("line_count"),
        )
        .groupBy("order_id")
        .agg(
            F.min_by("order_day", "ds").alias("order_day"),
            F.min("ds").alias("first_ds"),
            F.min_by("line_count", "ds").alias("line_count"),
        )
        .join(F.broadcast(previous_runs), "first_ds")
        .filter("run_before >= order_day")
        .selectExpr(
            "order_id",
            "order_day",
            "first_ds",
            "line_count",
            "datediff(first_ds, order_day) AS days_late",
        )
    )


def compute_daily_order_drift(
    landed_orders: DataFrame, source_orders: DataFrame, export_date: date
) -> DataFrame:
    """Compare the distinct rows of an export with the current source rows, per order day."""
    in_landed = F.col("in_old")
    in_source = F.col("in_new")
    state = (
        F.when(F.expr("only_landed + only_source = 0"), "equal")
        .when(F.col("order_day") > export_date, "pending")
        .otherwise("drifted")
    )
    return (
        compare_rows(landed_orders, source_orders)
        .groupBy(truncate_to_day("order_date").alias("order_day"))
        .agg(
            F.count_if(in_landed & in_source).alias("matched"),
            F.count_if(~in_source).alias("only_landed"),
            F.count_if(~in_landed).alias("only_source"),
            (
                total("quantity", where=in_source) - total("quantity", where=in_landed)
            ).alias("unit_gap"),
        )
        .withColumn("state", state)
    )


def compute_daily_stock_drift(
    ingested_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Count out-of-stock products per day in the ingested reports, the service's current reports, or both.

    A product found only in ``current_df`` was missed, so its day is worth pulling again. One found only
    in ``ingested_df`` has since been withdrawn. Reports with a null product or date are ignored.
    """
    old_df, new_df = (
        df.dropna().select("product_id", truncate_to_day("date").alias("out_day"))
        for df in (ingested_df, current_df)
    )
    return (
        compare_rows(old_df, new_df)
        .groupBy("out_day")
        .agg(
            F.expr("count_if(in_old AND in_new) AS matched"),
            F.expr("count_if(NOT in_old) AS missed"),
            F.expr("count_if(NOT in_new) AS withdrawn"),
        )
    )


def reconcile_copies(
    originals: Mapping[str, DataFrame], copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``original_rows``, ``copied_rows`` and whether all values match (``is_equal``) for each dataset.

    Each side is reduced to an order-independent checksum, the sum of its row hashes, so only
    one partial sum per task is shuffled. The probability of missing a difference is 2^-64.
    """
    hash_dfs = []
    for name, original in originals.items():
        for is_copy, df in (
            (False, original),
            (True, copies[name].to(original.schema)),
        ):
            hashes = df.select(
                row_hash(original.columns).cast("decimal(28, 0)").alias("hash")
            )
            hash_dfs.append(
                hashes.selectExpr(
                    f"'{name}' AS dataset", f"{is_copy} AS is_copy", "hash"
                )
            )
    all_datasets = create_literal_df(
        hash_dfs[0].sparkSession, ([name] for name in originals), "dataset string"
    )
    return (
        union_all([*hash_dfs, all_datasets])
        .groupBy("dataset")
        .agg(
            F.expr("count_if(NOT is_copy) AS original_rows"),
            F.expr("count_if(is_copy) AS copied_rows"),
            F.expr(
                "sum(hash) FILTER (WHERE is_copy) <=> sum(hash) FILTER (WHERE NOT is_copy) AS is_equal"
            ),
        )
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return (
        repartition_by_all_columns(df)
        .groupBy(*map(quoted, df.columns))
        .agg(F.expr("count(*) AS copies"))
    )
