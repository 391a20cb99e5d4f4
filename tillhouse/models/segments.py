"""Cluster clients by the departments they buy from."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.dimensions import deduplicate_dimension
from tillhouse.marts.sales import filter_sold_lines
from tillhouse.operators.frames import lookup_join
from tillhouse.operators.numbering import with_row_numbers
from tillhouse.storage.scratch import materialize

# K-means converges once no centroid moves by more than 0.5% (features are shares of a client's order lines).
TOLERANCE = 0.005


def segment_clients(
    orders: DataFrame, products: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each client's line count, top department and k-means segment, ignoring lines without a department.

    Each feature is one department's share of the client's lines. The vectors are sparse, so spurious
    department ids add little overhead.
    """
    departments = (
        deduplicate_dimension(products).select("product_id", "department_id").dropna()
    )
    lines = lookup_join(
        filter_sold_lines(orders, "client_id"), departments, "product_id", "inner"
    )
    counts = materialize(
        lines.groupBy("client_id", "department_id").agg(F.count("*").alias("lines"))
    )
    feature_indices = with_row_numbers(
        counts.select("department_id").distinct(), ["department_id"], "axis"
    )
    num_features = feature_indices.count()
    profiles = _profiles(
        lookup_join(counts, feature_indices, "department_id"), num_features
    )
    if not num_features:
        return profiles.drop("profile").withColumn("segment", F.lit(0))

    vectors = materialize(profiles, profile=VectorUDT())
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=TOLERANCE,
        featuresCol="profile",
        predictionCol="segment",
    )
    return k_means.fit(vectors).transform(vectors).drop("profile")


def _profiles(counts: DataFrame, num_features: int) -> DataFrame:
    """Build each client's ``profile``: their share of lines per ``axis``, in the storage format of a sparse vector."""
    sparse_vector = F.expr(
        f"struct(0, {num_features}, parts.axis, transform(parts, part -> part.lines / line_count))"
    )
    # Repartition first: a client has at most one row per department, and partial lists would not shrink the shuffle.
    by_client = counts.repartition("client_id").groupBy("client_id")
    clients = by_client.agg(
        F.sum("lines").alias("line_count"),
        F.expr("min(struct(-lines, department_id)).department_id AS top_department_id"),
        F.expr("sort_array(collect_list(struct(axis, lines))) AS parts"),
    )
    return clients.withColumn(
        "profile", sparse_vector.cast(VectorUDT.sqlType().toNullable())
    ).drop("parts")
