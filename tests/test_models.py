"""Tests that models match SQL on deterministic columns, avoid data leakage and beat baselines on held-out days."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, to_multiset, create_df, run_duckdb_query
from tillhouse.datasets import ORDERS, OUT_OF_STOCK, PRODUCTS
from tillhouse.models.demand import forecast_chain, forecast_demand
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_clients
from tillhouse.models.shortage_risk import predict_stockouts
from tillhouse.queries import inputs, models
from tillhouse.queries.inputs import FIRST_FORECAST_DAY

CUTOFF_DATE_SQL = f"DATE '{FIRST_FORECAST_DAY}'"
VALID_SALES_SQL = "(SELECT DISTINCT * FROM shop_orders WHERE quantity > 0 AND product_id IS NOT NULL AND order_date IS NOT NULL)"
PURCHASES_CTE = f"""
    known AS (SELECT DISTINCT client_id, product_id FROM {VALID_SALES_SQL} WHERE client_id IS NOT NULL AND order_date < {CUTOFF_DATE_SQL}),
    held_out AS (SELECT DISTINCT client_id, product_id FROM {VALID_SALES_SQL} WHERE order_date >= {CUTOFF_DATE_SQL})
"""
DEPARTMENT_LINES_CTE = """
    listed AS (
        FROM shop_products
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, aisle_id, department_id) = 1
    ),
    counts AS (
        SELECT client_id, department_id, count(*) AS lines
        FROM (SELECT DISTINCT * FROM shop_orders) JOIN listed USING (product_id)
        WHERE quantity > 0 AND client_id IS NOT NULL AND department_id IS NOT NULL GROUP BY ALL
    )
"""


def test_chain_forecast_extrapolates_trend_and_seasonality_despite_outlier():
    seasonality = [1, 1, 1, 1, 2, 3, 1]
    history = [(10 + week) * units for week in range(8) for units in seasonality]
    history[30] *= 10
    assert forecast_chain(history, 14) == pytest.approx(
        [(10 + week) * units for week in (8, 9) for units in seasonality]
    )
    assert forecast_chain([0.0] * 28, 3) == [0.0] * 3


def test_every_sold_product_has_finite_forecast_with_actuals_and_baseline(
    spark, data_dir
):
    expected_sql = f"""
        WITH daily AS (SELECT product_id, order_date::DATE AS day, sum(quantity) AS units FROM {VALID_SALES_SQL} GROUP BY ALL),
        expected AS (
            SELECT product_id, {CUTOFF_DATE_SQL} + unnest(range(14))::INTEGER AS day,
                coalesce(sum(units) FILTER (daily.day >= {CUTOFF_DATE_SQL} - 28), 0) / 28 AS baseline_units
            FROM daily WHERE daily.day < {CUTOFF_DATE_SQL} GROUP BY product_id
        )
        SELECT product_id, day AS forecast_day, coalesce(units, 0)::BIGINT AS actual_units, baseline_units
        FROM expected LEFT JOIN daily USING (product_id, day)
    """
    forecast_df = models.demand_forecast(spark, data_dir).filter(
        "forecast_units >= 0 AND forecast_units < double('inf')"
    )
    assert_matches_sql(forecast_df.drop("forecast_units"), expected_sql, data_dir)


def test_forecast_beats_trailing_mean_baseline(spark, large_sample_tables):
    metrics_sql = """
        SELECT sum((forecast_units - actual_units) ^ 2) / sum((baseline_units - actual_units) ^ 2),
            sum(forecast_units) / sum(actual_units)
        FROM forecast
    """
    forecast_df = models.demand_forecast(spark, large_sample_tables)
    ((relative_error, relative_total),) = run_duckdb_query(
        metrics_sql, large_sample_tables, forecast=forecast_df
    )
    assert relative_error < 1
    assert relative_total == pytest.approx(1, abs=0.15)


def test_every_product_has_risk_score_with_reported_stockouts(spark, data_dir):
    expected_sql = f"""
        WITH outs AS (SELECT product_id, date::DATE AS day FROM out_of_stock)
        SELECT *, EXISTS (FROM outs WHERE product_id = expected.product_id AND day = target_day) AS is_out,
            EXISTS (FROM outs WHERE product_id = expected.product_id AND day = target_day - 1) AS was_out
        FROM (SELECT DISTINCT product_id, {CUTOFF_DATE_SQL} + unnest(range(14))::INTEGER AS target_day FROM shop_products) expected
        WHERE product_id IS NOT NULL
    """
    risks_df = models.stockout_risk(spark, data_dir).filter("risk BETWEEN 0 AND 1")
    assert_matches_sql(risks_df.drop("risk"), expected_sql, data_dir)


@pytest.mark.parametrize("tables", ["sample_tables", "large_sample_tables"])
def test_stockout_risk_beats_persistence_and_constant_baselines(spark, request, tables):
    brier_sql = "SELECT avg((risk - is_out::INT) ^ 2), avg((was_out != is_out)::INT), var_pop(is_out::INT) FROM risks"
    data_dir = request.getfixturevalue(tables)
    ((model_brier, persistence_brier, constant_brier),) = run_duckdb_query(
        brier_sql, data_dir, risks=models.stockout_risk(spark, data_dir)
    )
    assert model_brier <= 0.95 * persistence_brier
    assert model_brier < constant_brier


def test_every_client_gets_ten_distinct_known_products_ranked_by_score(spark, data_dir):
    violations_sql = f"""
        WITH {PURCHASES_CTE},
        lists AS (
            SELECT client_id, list(place ORDER BY place) AS places, list(score ORDER BY place) AS scores,
                count(DISTINCT product_id) FILTER (product_id IN (SELECT product_id FROM known)) AS products
            FROM suggested WHERE isfinite(score) GROUP BY client_id
        )
        SELECT * FROM lists FULL JOIN (SELECT DISTINCT client_id, true AS is_known FROM known) USING (client_id)
        WHERE (
            is_known AND places = range(1, products + 1) AND scores = list_reverse_sort(scores)
            AND products = (SELECT least(10, count(DISTINCT product_id)) FROM known)
        ) IS NOT TRUE
    """
    assert (
        run_duckdb_query(
            violations_sql,
            data_dir,
            suggested=models.product_recommendations(spark, data_dir),
        )
        == []
    )


@pytest.mark.parametrize("tables", ["sample_tables", "large_sample_tables"])
def test_recommendations_beat_popularity_baseline(spark, request, tables):
    hits_sql = f"""
        WITH {PURCHASES_CTE},
        popular AS (SELECT product_id FROM known GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 10)
        SELECT (SELECT count(*) FROM held_out JOIN suggested USING (client_id, product_id)),
            (SELECT count(*) FROM held_out SEMI JOIN known USING (client_id) SEMI JOIN popular USING (product_id))
    """
    data_dir = request.getfixturevalue(tables)
    ((model_hits, baseline_hits),) = run_duckdb_query(
        hits_sql, data_dir, suggested=models.product_recommendations(spark, data_dir)
    )
    assert model_hits > baseline_hits


def test_every_client_with_order_lines_gets_a_segment(spark, data_dir):
    expected_sql = f"""
        WITH {DEPARTMENT_LINES_CTE}
        SELECT client_id, sum(lines)::BIGINT AS line_count,
            first(department_id ORDER BY lines DESC, department_id) AS top_department_id
        FROM counts GROUP BY client_id
    """
    segments_df = models.client_segments(spark, data_dir).filter(
        "segment BETWEEN 0 AND 5"
    )
    assert_matches_sql(segments_df.drop("segment"), expected_sql, data_dir)


@pytest.mark.parametrize("tables", ["sample_tables", "large_sample_tables"])
def test_six_segments_explain_a_quarter_of_variance_and_never_split_identical_profiles(
    spark, request, tables
):
    # The within-cluster sum of squares is computed as sum(x^2) - sum(x)^2 / n.
    metrics_sql = f"""
        WITH {DEPARTMENT_LINES_CTE},
        shares AS (
            SELECT *, lines / line_count AS share FROM counts JOIN (
                SELECT *, count(*) OVER (PARTITION BY segment) AS members, count(*) OVER () AS clients FROM segments
            ) USING (client_id)
        ),
        by_segment AS (SELECT sum(share) ^ 2 / members AS mass FROM shares GROUP BY segment, members, department_id),
        overall AS (SELECT sum(share) ^ 2 / clients AS mass FROM shares GROUP BY clients, department_id),
        profiles AS (
            SELECT DISTINCT segment, list((department_id, share) ORDER BY department_id) AS profile
            FROM shares GROUP BY client_id, segment
        )
        SELECT count(DISTINCT segment), (SELECT count(*) - count(DISTINCT profile) FROM profiles),
            (sum(share ^ 2) - (SELECT sum(mass) FROM by_segment)) / (sum(share ^ 2) - (SELECT sum(mass) FROM overall))
        FROM shares
    """
    data_dir = request.getfixturevalue(tables)
    ((segment_count, split_profile_count, unexplained_ratio),) = run_duckdb_query(
        metrics_sql, data_dir, segments=models.client_segments(spark, data_dir)
    )
    assert (segment_count, split_profile_count) == (6, 0)
    assert unexplained_ratio <= 0.75


def test_predictions_do_not_leak_future_data(spark, sample_tables):
    orders_df, reports_df, products_df = inputs.tables(
        spark, sample_tables, [ORDERS, OUT_OF_STOCK, PRODUCTS]
    ).values()

    def collect_predictions(orders_df, reports_df):
        forecast_df = forecast_demand(orders_df, reports_df, FIRST_FORECAST_DAY).drop(
            "actual_units"
        )
        risks_df = (
            predict_stockouts(products_df, reports_df, FIRST_FORECAST_DAY)
            .filter(f"target_day = {CUTOFF_DATE_SQL}")
            .drop("is_out")
        )
        # Round before comparing, since floating-point sums vary slightly with row order.
        forecast_df = forecast_df.withColumn(
            "forecast_units", F.format_number("forecast_units", 6)
        )
        return (
            to_multiset(forecast_df),
            to_multiset(risks_df),
            to_multiset(recommend(orders_df, FIRST_FORECAST_DAY)),
        )

    pre_cutoff_dfs = orders_df.filter(
        f"date(order_date) < {CUTOFF_DATE_SQL}"
    ), reports_df.filter(f"date(date) < {CUTOFF_DATE_SQL}")
    assert collect_predictions(*pre_cutoff_dfs) == collect_predictions(
        orders_df, reports_df
    )


def test_segments_separate_clients_differing_only_in_low_volume_departments(spark):
    products_df = create_df(spark, [(i, "", 1, i) for i in range(206)], PRODUCTS.schema)
    product_id_expr = "explode(array_append(sequence(0L, 199L), 200 + id % 6))"
    orders_df = (
        spark.range(1200)
        .selectExpr("id", product_id_expr, "id", "1L", "1", "NULL")
        .toDF(*ORDERS.columns)
    )
    groups = (
        segment_clients(orders_df, products_df)
        .selectExpr("client_id % 6", "segment")
        .distinct()
        .collect()
    )
    assert sorted(group.segment for group in groups) == list(range(6))


def test_two_year_old_sales_and_stockouts_affect_predictions(spark):
    old_dates = [datetime(2020, month, 1) for month in range(1, 7)]
    sales = [(1, 1, 1, 1, 500, old_dates[0]), (2, 2, 1, 1, 5, datetime(2022, 2, 20))]
    stockouts = [
        *((1, day) for day in old_dates),
        *((9, day.replace(day=i)) for day in old_dates for i in range(2, 20)),
    ]
    orders_df = create_df(spark, sales, ORDERS.schema)
    reports_df = create_df(spark, stockouts, OUT_OF_STOCK.schema)
    products_df = create_df(
        spark, [(product_id, "", 1, 1) for product_id in (1, 2)], PRODUCTS.schema
    )

    forecast_df = forecast_demand(orders_df, reports_df, FIRST_FORECAST_DAY)
    assert not forecast_df.filter("product_id = 1 AND forecast_units > 0").isEmpty()
    with_stockouts, without_stockouts = sorted(
        predict_stockouts(products_df, reports_df, FIRST_FORECAST_DAY, days=1).collect()
    )
    assert with_stockouts.risk > without_stockouts.risk
