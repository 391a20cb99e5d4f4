"""Client purchase summaries and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import truncate_to_day
from tillhouse.functions.totals import sum_columns
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.frames import lookup_join, union_all
from tillhouse.operators.partitions import distinct_rows
from tillhouse.storage.scratch import materialize


def summarize_clients(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Return recency, frequency, volume and top store for every known client, including those with no orders.

    Orders are scanned once. Grouping sets count lines by client and each of order, product, store and day, and two
    more aggregations roll up those counts. This avoids skew from the walk-in client, which represents all anonymous
    buyers: its lines are never shuffled to a single task.
    """
    lines = distinct_rows(orders.filter("client_id IS NOT NULL")).withColumn(
        "day", truncate_to_day("order_date")
    )
    grouping_columns = ["order_id", "product_id", "store_id", "day"]
    grouped_lines = lines.groupingSets(
        [["client_id", column] for column in grouping_columns],
        "client_id",
        *grouping_columns,
    )
    partial_totals = (
        grouped_lines.agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .groupBy("client_id", "store_id", "day")
        .agg(
            F.count("order_id").alias("orders"),
            F.count("product_id").alias("products"),
            *sum_columns("lines", "units"),
        )
    )
    known_clients = clients.filter("id IS NOT NULL").selectExpr(
        "id AS client_id", "true AS is_known"
    )
    top_store_expr = (
        "(min(struct(-lines, store_id)) FILTER (WHERE store_id IS NOT NULL)).store_id"
    )
    return (
        union_all([known_clients, partial_totals])
        .groupBy("client_id")
        .agg(
            F.bool_or("is_known").alias("is_known"),
            *sum_columns("orders", "products", "units"),
            # The list is bounded: each client has at most one row per calendar day.
            F.sort_array(F.collect_list("day")).alias("days"),
            F.expr(top_store_expr).alias("usual_store_id"),
        )
        .filter("is_known")
        .selectExpr(
            "client_id",
            "orders AS order_count",
            "products AS product_count",
            # Each line was counted once per grouping set.
            f"units DIV {len(grouping_columns)} AS units",
            "array_min(days) AS first_day",
            "array_max(days) AS last_day",
            "array_max(transform(days, (day, i) -> datediff(day, get(days, i - 1)))) AS longest_gap",
            "usual_store_id",
        )
    )


def resolve_client_identities(clients: DataFrame) -> DataFrame:
    """Cluster client IDs that belong to the same person. Return each ID with its cluster's minimum ID and size.

    IDs match if they share an area and a name, ignoring case and spacing, and matches are transitive.
    Instead of being linked pairwise, IDs with the same name and area are linked to their minimum ID,
    the *anchor*. Only IDs with multiple anchors can connect groups, so only they form the graph.
    """
    normalized_name = F.lower(F.trim(F.regexp_replace("fullname", r"[ \t\r\n]+", " ")))
    normalized_clients = clients.dropna(subset="id").select(
        "id", normalized_name.alias("name"), "location_area_id"
    )
    matchable_clients = normalized_clients.filter(
        "name != '' AND location_area_id IS NOT NULL"
    )
    anchors = matchable_clients.groupBy("name", "location_area_id").agg(
        F.min("id").alias("anchor")
    )
    client_anchors = lookup_join(
        normalized_clients, anchors, ["name", "location_area_id"]
    )
    client_anchors = materialize(
        client_anchors.selectExpr("id", "coalesce(anchor, id) AS anchor").distinct()
    )

    min_anchors = client_anchors.groupBy("id").agg(F.min("anchor").alias("node"))
    roots = find_component_roots(
        lookup_join(client_anchors, min_anchors, "id").select("anchor", "node")
    )
    cluster_members = lookup_join(min_anchors, roots, "node").selectExpr(
        "id", "coalesce(root, node) AS cluster_id"
    )
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(cluster_members, cluster_sizes, "cluster_id").select(
        "id", "cluster_id", "cluster_size"
    )
