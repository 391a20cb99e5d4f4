"""Table profiling. Functions that take tables keyed by dataset name scan each table once, all in a single job."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tillhouse.datasets import TEXT, TIME
from tillhouse.functions.sql_text import quoted, string_literal
from tillhouse.functions.totals import total
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.sources.key_ranges import range_index

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

# A large scan has a million tasks, so their sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 1000


def compute_table_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute metrics for detecting data loss or corruption in a copy, one row per dataset, including empty ones.

    The metrics are ``row_count``, ``null_cells``, ``text_chars`` (code points in all string columns), and
    ``min_id`` and ``max_id`` of the first column if it is an integer.
    """
    row_metrics = _compute_row_metrics(tables)
    all_datasets = create_literal_df(
        row_metrics.sparkSession, ([name] for name in tables), "dataset string"
    )
    grouped = union_all([row_metrics, all_datasets]).groupBy("dataset")
    return grouped.agg(
        *_sums("row_count"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )


def compute_snapshot_metrics(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``silver_rows``, ``null_cells`` and ``text_chars`` for each dataset and ``ds`` that has rows."""
    return (
        _compute_row_metrics(snapshots, "ds")
        .groupBy("dataset", "ds")
        .agg(*_sums("silver_rows"))
    )


def union_snapshots(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Union all datasets into a common schema for comparing layers: ``dataset``, ``ds`` and three value columns.

    ``numbers`` joins the integer columns with commas, using an empty string for null. ``name`` and ``moment`` are the
    first string column and the first timestamp column, or null if the dataset has none.
    """

    def to_common_schema(dataset: str, df: DataFrame) -> DataFrame:
        integer_cols = (
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        )
        numbers_sql = ", ".join(f"string({name})" for name in integer_cols)
        first_col_by_type = {
            field.dataType: quoted(field.name) for field in reversed(df.schema.fields)
        }
        return df.selectExpr(
            f"{string_literal(dataset)} AS dataset",
            "ds",
            f"array_join(array({numbers_sql}), ',', '') AS numbers",
            f"string({first_col_by_type.get(TEXT, 'NULL')}) AS name",
            f"CAST({first_col_by_type.get(TIME, 'NULL')} AS TIMESTAMP_NTZ) AS moment",
        )

    return union_all(to_common_schema(dataset, df) for dataset, df in snapshots.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count, value range and maximum string length."""
    cells, column_metadata = _unpivot_tables(tables)
    is_null = F.expr("number IS NULL AND time IS NULL AND text IS NULL")
    profiles = (
        cells.groupBy("column_no", "number", "time", "text")
        .agg(F.count("*").alias("copies"))
        .groupBy("column_no")
        .agg(
            F.sum("copies").alias("row_count"),
            total("copies", where=is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_values"),
            *(
                F.expr(f"{agg}({column}) AS {agg}_{column}")
                for column in ("number", "time")
                for agg in ("min", "max")
            ),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    return (
        column_metadata.join(profiles, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_values"])
        .withColumn("max_length", F.when(F.col("is_text"), F.col("max_length")))
        .drop("column_no", "is_text")
    )


def estimate_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_sketch_expr(name: str) -> str:
        # Hash first, because the sketch supports few types and ignores empty strings.
        hash_expr = (
            f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) END"
        )
        return f"struct({string_literal(name)}, count({quoted(name)}), hll_sketch_agg({hash_expr}, {SKETCH_PRECISION}))"

    def compute_partial_sketches(dataset: str, df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(_merge_group()).agg(
            F.expr(f"array({', '.join(map(build_sketch_expr, df.columns))}) AS columns")
        )
        return aggregated.selectExpr(
            f"'{dataset}' AS dataset",
            "inline(columns) AS (column_name, filled, sketch)",
        )

    sketch_dfs = [
        compute_partial_sketches(dataset, df) for dataset, df in tables.items()
    ]
    dataset_columns = [
        (dataset, name) for dataset, df in tables.items() for name in df.columns
    ]
    all_columns = create_literal_df(
        sketch_dfs[0].sparkSession,
        dataset_columns,
        "dataset string, column_name string",
    )
    return (
        union_all([*sketch_dfs, all_columns])
        .groupBy("dataset", "column_name")
        .agg(
            total("filled").alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_support`` of the rows, with estimated counts.

    The error of a Misra-Gries sketch is at most 3.5 * row count / items tracked, here under a tenth of
    ``min_support``. No qualifying value is missed, and no value below half the threshold is returned.
    """
    max_items_tracked = math.ceil(40 / min_support)
    top_k = math.ceil(2 / min_support)
    sketch_aggs = (
        F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
        for name in columns
    )
    top_k_exprs = (
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k})"
        for name in columns
    )
    return (
        df.groupBy(_merge_group())
        .agg(F.count("*").alias("group_rows"), *sketch_aggs)
        # Group by a constant so that empty input yields no rows. Spark can't combine an empty set of sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("group_rows").alias("all_rows"),
            F.expr(f"map({', '.join(top_k_exprs)}) AS tops"),
        )
        .selectExpr("all_rows", "explode(tops) AS (column_name, top)")
        .selectExpr(
            "all_rows", "column_name", "inline(top) AS (key_value, row_estimate)"
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("row_estimate") >= 0.75 * min_support * F.col("all_rows"))
        )
        .drop("all_rows")
    )


def measure_partition_sizes(
    df: DataFrame, key: str, boundaries_by_method: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the key bounds and row count of every non-empty key range for each partitioning ``method``."""
    partition_exprs = (
        F.struct(
            F.lit(method).alias("method"),
            range_index(key, boundaries).alias("slice_no"),
        )
        for method, boundaries in boundaries_by_method.items()
    )
    return (
        df.select(F.col(quoted(key)).alias("key"), F.inline(F.array(*partition_exprs)))
        .groupBy("method", "slice_no")
        .agg(
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
            F.count("*").alias("row_count"),
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _compute_row_metrics(
    tables: Mapping[str, DataFrame], *passthrough_cols: str
) -> DataFrame:
    dfs = []
    for name, df in tables.items():
        null_flags = [f"int({quoted(column)} IS NULL)" for column in df.columns]
        lengths = [
            f"coalesce(length({quoted(field.name)}), 0)"
            for field in df.schema
            if field.dataType == TEXT
        ]
        sum_exprs = [
            f"{' + '.join(null_flags)} AS nulls",
            f"{' + '.join(['0L', *lengths])} AS chars",
        ]
        dfs.append(
            df.selectExpr(
                f"'{name}' AS dataset",
                *passthrough_cols,
                *sum_exprs,
                f"{_as_bigint_sql(df.schema[0])} AS id",
            )
        )
    return union_all(dfs)


def _sums(count_alias: str) -> list[Column]:
    return [
        F.count("nulls").alias(count_alias),
        total("nulls").alias("null_cells"),
        total("chars").alias("text_chars"),
    ]


def _as_bigint_sql(field: StructField) -> str:
    return f"bigint({quoted(field.name) if isinstance(field.dataType, IntegralType) else 'NULL'})"


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return one row per cell (``column_no`` and a ``number``, ``time`` or ``text``), plus metadata per ``column_no``."""

    def build_cell_expr(column_no: int, field: StructField) -> str:
        column = quoted(field.name)
        is_integer = isinstance(field.dataType, IntegralType)
        time_expr = column if field.dataType == TIME else "CAST(NULL AS TIMESTAMP_NTZ)"
        text_expr = "NULL" if is_integer or field.dataType == TIME else column
        values_sql = f"{_as_bigint_sql(field)} AS number, {time_expr} AS time, string({text_expr}) AS text"
        return f"struct({column_no} AS column_no, {values_sql})"

    column_metadata, dfs = [], []
    for name, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(column_metadata)))
        column_metadata += [
            (column_no, name, field.name, field.dataType == TEXT)
            for column_no, field in indexed_fields
        ]
        cells_sql = ", ".join(
            build_cell_expr(column_no, field) for column_no, field in indexed_fields
        )
        dfs.append(df.selectExpr(f"inline(array({cells_sql}))"))
    metadata_schema = (
        "column_no int, dataset string, column_name string, is_text boolean"
    )
    return union_all(dfs), create_literal_df(
        dfs[0].sparkSession, column_metadata, metadata_schema
    )
