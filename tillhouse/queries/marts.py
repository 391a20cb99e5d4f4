"""Dimensions, facts and reports on sales and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    AISLES,
    CLIENTS,
    DEPARTMENTS,
    ORDERS,
    OUT_OF_STOCK,
    PRODUCTS,
    SHOP_DATASETS,
    STORES,
)
from tillhouse.marts import baskets, clients, dimensions, footfall, sales, stock
from tillhouse.queries.inputs import (
    build_environment,
    product_snapshots,
    collect_run_dates,
    table,
    tables,
)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension: exactly one row per product, enriched with aisle and department names."""
    source_dfs = tables(spark, data_dir, [PRODUCTS, AISLES, DEPARTMENTS])
    return _publish_and_read(
        spark, data_dir, "product_dimension", dimensions.enrich_products(**source_dfs)
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order lines joined to all their dimensions, without row loss or join fan-out."""
    order_lines_df = dimensions.denormalize_order_lines(
        tables(spark, data_dir, SHOP_DATASETS)
    )
    return _publish_and_read(spark, data_dir, "order_facts", order_lines_df)


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the client ids that belong to the same person."""
    return clients.resolve_client_identities(table(spark, data_dir, CLIENTS))


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, clients, units and returns per store and day."""
    return sales.aggregate_daily_store_sales(table(spark, data_dir, ORDERS))


def department_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales by department and aisle, with subtotals and a grand total."""
    return sales.build_monthly_rollup(
        table(spark, data_dir, ORDERS), table(spark, data_dir, PRODUCTS)
    )


def sales_by_historic_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by each product's department as of the order date."""
    snapshots_df = product_snapshots(spark, data_dir)
    return sales.aggregate_sales_by_historic_department(
        table(spark, data_dir, ORDERS), snapshots_df, collect_run_dates(snapshots_df)
    )


def top_products_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each area's stores."""
    return sales.rank_best_sellers(
        table(spark, data_dir, ORDERS), table(spark, data_dir, STORES)
    )


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client's recency, frequency, volume and most frequent store."""
    return clients.summarize_clients(
        table(spark, data_dir, CLIENTS), table(spark, data_dir, ORDERS)
    )


def product_moving_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily units and rolling totals for replenishment."""
    return sales.compute_rolling_demand(table(spark, data_dir, ORDERS))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.find_frequent_product_pairs(table(spark, data_dir, ORDERS))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sets that occur in at least five orders and have at least 0.1% support."""
    return baskets.find_frequent_product_sets(table(spark, data_dir, ORDERS))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of units per order for each store."""
    return baskets.estimate_basket_size_quantiles(table(spark, data_dir, ORDERS))


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a client sketch per store and day, then estimate weekly distinct clients from the sketches alone."""
    lake = build_environment(spark, data_dir).lake
    footfall.write_client_sketches(lake, table(spark, data_dir, ORDERS))
    return footfall.estimate_weekly_clients(footfall.client_sketches_table(lake).read())


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive stockout days into periods with a start date, end date and duration."""
    return stock.find_stockout_periods(table(spark, data_dir, OUT_OF_STOCK))


def stockout_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's weekly stockout rate as a share of product-days."""
    return stock.compute_weekly_stockout_rates(
        table(spark, data_dir, OUT_OF_STOCK), table(spark, data_dir, PRODUCTS)
    )


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's unit sales lost to stockouts."""
    return stock.estimate_lost_sales(
        table(spark, data_dir, ORDERS), table(spark, data_dir, OUT_OF_STOCK)
    )


def _publish_and_read(
    spark: SparkSession, data_dir: str, name: str, rows: DataFrame
) -> DataFrame:
    warehouse = build_environment(spark, data_dir).warehouse
    warehouse.publish({name: rows})
    return warehouse.read(name)
