"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.sql_text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a short list, such as datasets or dates."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def observe_metrics(df: DataFrame, /, **measures: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation of the SQL aggregates ``measures``, available once it is written.

    Do not add a shuffle downstream: retried tasks are counted exactly once only in the final stage.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
        ),
        observation,
    )


def optimizer_barrier(*columns: str) -> Column:
    """Select ``columns`` while hiding their source expressions from the optimizer.

    Otherwise, predicate pushdown moves a filter on a parsed column below the parsing step, repeating
    the parsing for each reference to the column. Filters on other columns are still pushed to the scan.
    """
    return F.expr(f"inline(array(struct({', '.join(map(quoted, columns))})))")


def lookup_join(
    facts: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table with one row per join key.

    Spark broadcasts the lookup table if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Above that, adaptive query execution (AQE) splits skewed partitions, unless doing so would add a
    shuffle, as when the table was just grouped by the key or the result is about to be. Wrapping
    each key in a no-op expression hides that partitioning, so skew handling still applies.
    """
    keys = [on] if isinstance(on, str) else on
    identity_exprs = {key: F.greatest(quoted(key), quoted(key)) for key in keys}
    return facts.join(lookup_df.withColumns(identity_exprs), keys, how).withColumns(
        identity_exprs
    )


def streamed_lookup_join(
    facts: DataFrame, lookup_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Run ``lookup_join`` on a narrow table, streaming the facts and holding only part of the table in each task.

    When it can't broadcast, Spark would use a sort-merge join, buffering all facts for a hot key that is below the
    skew threshold. The shuffle hash hint is omitted for small tables because it would prevent a broadcast.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    can_broadcast = (
        size_bytes <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return lookup_join(
        facts, lookup_df if can_broadcast else lookup_df.hint("shuffle_hash"), on
    )
