"""Deduplicated dimension tables and denormalized order lines.

Deduplication keeps the row that sorts first for each ID, so joins neither drop nor duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.frames import lookup_join, streamed_lookup_join
from tillhouse.operators.partitions import distinct_rows
from tillhouse.operators.rows import deduplicate_by_key


def deduplicate_dimension(dimension: DataFrame) -> DataFrame:
    """Return one row per non-null ID, using the first column as the ID."""
    return deduplicate_by_key(dimension, dimension.columns[0])


def enrich_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add aisle and department names to each product. A name is null if its join key is null or unmatched."""
    enriched = lookup_join(
        lookup_join(
            deduplicate_dimension(products), deduplicate_dimension(aisles), "aisle_id"
        ),
        deduplicate_dimension(departments),
        "department_id",
    )
    return enriched.select(*products.columns, "aisle", "department")


def denormalize_order_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct order lines with their aisle, department, store type, store area and client area.

    Growing dimensions are joined first and contribute only IDs, which keeps name columns out of their shuffles.
    """
    areas = deduplicate_dimension(tables["location_areas"])
    dimensions = [
        deduplicate_dimension(tables["products"]).drop("product_name"),
        deduplicate_dimension(tables["clients"]).selectExpr(
            "id AS client_id", "location_area_id AS client_area_id"
        ),
        deduplicate_dimension(tables["stores"]).withColumnRenamed(
            "location_area_id", "store_area_id"
        ),
        deduplicate_dimension(tables["aisles"]),
        deduplicate_dimension(tables["departments"]),
        deduplicate_dimension(tables["store_types"]).withColumnRenamed(
            "type", "store_type"
        ),
        areas.toDF("store_area_id", "store_area"),
        areas.toDF("client_area_id", "client_area"),
    ]
    lines = distinct_rows(tables["orders"])
    for dimension in dimensions:
        lines = streamed_lookup_join(lines, dimension, dimension.columns[0])
    return lines.select(
        *tables["orders"].columns,
        "aisle",
        "department",
        "store_type",
        "store_area",
        "client_area",
    )
