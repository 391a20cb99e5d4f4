"""Prediction and segmentation queries. Each prediction is made as of a cutoff date so it can be backtested."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDERS, OUT_OF_STOCK, PRODUCTS
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_clients
from tillhouse.models.shortage_risk import predict_stockouts
from tillhouse.queries.inputs import FIRST_FORECAST_DAY, table


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each product's daily units for the two weeks from ``first_day``, using prior sales and stockouts."""
    return forecast_demand(
        table(spark, data_dir, ORDERS), table(spark, data_dir, OUT_OF_STOCK), first_day
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict each product's one-day-ahead stockout probability for the two weeks from ``first_day``."""
    return predict_stockouts(
        table(spark, data_dir, PRODUCTS),
        table(spark, data_dir, OUT_OF_STOCK),
        first_day,
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Recommend the ten products each client is most likely to order on or after ``first_day``."""
    return recommend(table(spark, data_dir, ORDERS), first_day)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into six segments based on the departments they buy from."""
    return segment_clients(
        table(spark, data_dir, ORDERS), table(spark, data_dir, PRODUCTS)
    )
