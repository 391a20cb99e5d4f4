"""Warehouse star schema: order line facts that reference products, clients and stores by surrogate key."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CLIENTS, ORDERS, PRODUCTS, STORES
from tillhouse.functions.totals import total
from tillhouse.operators.frames import lookup_join, union_all
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.operators.rows import nulls_last_sort_key
from tillhouse.session import map_concurrently
from tillhouse.sources.feed import Feed
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.warehouse import Warehouse

FACT_TABLE = "fact_orders"
STAR_DATASETS = (ORDERS, PRODUCTS, CLIENTS, STORES)

# Maps each dimension to its natural key column in orders and the surrogate key column that replaces it in the facts.
_FOREIGN_KEYS = {
    PRODUCTS.name: ("product_id", "product_no"),
    CLIENTS.name: ("client_id", "client_no"),
    STORES.name: ("store_id", "store_no"),
}


def dimension_table(name: str) -> str:
    return f"dim_{name}"


def load_star_schema(
    warehouse: Warehouse, feeds: Mapping[str, Feed], run_dates: Collection[date]
) -> None:
    """Merge the ``run_dates`` exports into the dimensions in one pass and rebuild the facts from the latest orders.

    An id becomes a dimension member on the first date it appears in a dimension export or an order, and its surrogate
    key ``member_no`` never changes. Its attributes are null until it appears in a dimension export. Facts with a null
    id get surrogate key 0. All four tables are replaced atomically. Dates before the last loaded run date are skipped,
    and reloading that date is idempotent.
    """
    last_loaded_date = warehouse.run_dates().get(FACT_TABLE)
    pending_dates = [
        day for day in run_dates if last_loaded_date is None or day >= last_loaded_date
    ]
    if warehouse.has_table(FACT_TABLE) and not pending_dates:
        return
    source_dfs = {
        name: feed.rows().filter(F.col("ds").isin(pending_dates))
        for name, feed in feeds.items()
    }
    orders = materialize(source_dfs[ORDERS.name])

    def build_dimension(name: str) -> DataFrame:
        table = dimension_table(name)
        referenced_keys = orders.select(
            F.col(_FOREIGN_KEYS[name][0]).alias("source_id"), "ds"
        )
        return _merge_dimension_members(
            warehouse.read(table) if warehouse.has_table(table) else None,
            source_dfs[name],
            referenced_keys,
        )

    dimensions = dict(
        zip(
            map(dimension_table, _FOREIGN_KEYS),
            map_concurrently(orders.sparkSession, build_dimension, _FOREIGN_KEYS),
        )
    )
    latest_export_date = max(
        feeds[ORDERS.name].dates.intersection(pending_dates), default=None
    )
    if latest_export_date is None and warehouse.has_table(FACT_TABLE):
        facts = warehouse.read(FACT_TABLE)
    else:
        facts = _build_fact_table(
            orders.filter(F.col("ds") == latest_export_date).drop("ds").distinct(),
            dimensions,
        )
    warehouse.replace(
        {**dimensions, FACT_TABLE: facts}, max(pending_dates, default=None)
    )


def aggregate_facts_by_member(warehouse: Warehouse) -> DataFrame:
    """Return every dimension member with the row count and total units of the facts that reference it."""
    tables = warehouse.read_together([FACT_TABLE, *map(dimension_table, _FOREIGN_KEYS)])
    stack_args = ", ".join(
        f"'{name}', {surrogate_key}"
        for name, (_, surrogate_key) in _FOREIGN_KEYS.items()
    )
    unpivot_expr = (
        f"stack({len(_FOREIGN_KEYS)}, {stack_args}) AS (dimension, member_no)"
    )
    grouped_facts = (
        tables[FACT_TABLE]
        .selectExpr(unpivot_expr, "quantity")
        .groupBy("dimension", "member_no")
    )
    fact_totals = grouped_facts.agg(
        F.count("*").alias("fact_rows"), total("quantity").alias("units")
    )
    columns = ["source_id", "member_no", "first_ds", "listed_ds"]
    members = union_all(
        tables[dimension_table(name)].select(F.lit(name).alias("dimension"), *columns)
        for name in _FOREIGN_KEYS
    )
    joined = members.join(fact_totals, ["dimension", "member_no"], "left").fillna(
        0, ["fact_rows", "units"]
    )
    return joined.select(*members.columns, "fact_rows", "units")


def _merge_dimension_members(
    existing_df: DataFrame | None, source_df: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    """Upsert dimension members. ``listed_ds`` and ``values_ds`` are a member's first and last dimension export dates."""
    _, key, *attribute_cols = source_df.columns
    date_exprs = (f"ds AS {name}" for name in ("first_ds", "listed_ds", "values_ds"))
    incoming_dfs = [
        source_df.selectExpr(
            f"{key} AS source_id",
            *date_exprs,
            *attribute_cols,
            "1 AS arrived",
            "bigint(NULL) AS member_no",
        ),
        referenced_keys.groupBy("source_id").agg(F.min("ds").alias("first_ds")),
    ]
    latest_cols = [f"latest.{name}" for name in ("values_ds", *attribute_cols)]
    merged, metrics = materialize_with_metrics(
        union_all(incoming_dfs if existing_df is None else [*incoming_dfs, existing_df])
        .dropna(subset="source_id")
        .withColumn("age", -F.unix_date("values_ds"))
        .groupBy("source_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("member_no", "first_ds", "listed_ds")
            ),
            F.min(
                nulls_last_sort_key(["age", "arrived", *attribute_cols, "values_ds"])
            ).alias("latest"),
        )
        .select("member_no", "source_id", "first_ds", "listed_ds", *latest_cols),
        last_no="coalesce(max(member_no), 0)",
    )
    new_members = merged.filter("member_no IS NULL").drop("member_no")
    new_members = with_row_numbers(
        new_members,
        ["first_ds", "source_id"],
        "member_no",
        first=metrics["last_no"] + 1,
    )
    return merged.filter("member_no IS NOT NULL").unionByName(new_members)


def _build_fact_table(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    facts = orders
    surrogate_keys = dict(_FOREIGN_KEYS.values())
    for name, (natural_key, surrogate_key) in _FOREIGN_KEYS.items():
        key_lookup = (
            dimensions[dimension_table(name)]
            .select("source_id", "member_no")
            .toDF(natural_key, surrogate_key)
        )
        facts = lookup_join(facts, key_lookup, natural_key)
    return facts.select(
        *(surrogate_keys.get(name, name) for name in orders.columns)
    ).fillna(0, list(surrogate_keys.values()))
