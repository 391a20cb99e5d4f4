"""Tests that approximate query results are within their error bounds of the exact SQL results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_matches_sql, run_duckdb_query
from tillhouse.queries import marts, quality, quality_sql, silver


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request):
    """Use the large sample in place of the small one, where sketches would still be exact."""
    return request.getfixturevalue(f"{request.param}_tables")


def index_by_key(rows, num_key_columns: int) -> dict:
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    exact_sql = f"SELECT dataset, column_name, row_count - null_count, distinct_values FROM ({quality_sql.COLUMN_PROFILES})"
    expected = index_by_key(run_duckdb_query(exact_sql, data_dir), 2)
    actual = index_by_key(
        quality.approx_column_cardinality(spark, data_dir).collect(), 2
    )
    assert actual.keys() == expected.keys()
    for column, (non_null_count, distinct_count) in expected.items():
        assert actual[column] == (
            non_null_count,
            pytest.approx(distinct_count, rel=0.05),
        ), column


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, data_dir
):
    exact_sql = """
        SELECT name, value, count(*) FROM (UNPIVOT shop_orders ON client_id, product_id, store_id) GROUP BY name, value
    """
    ((total_rows,),) = run_duckdb_query("SELECT count(*) FROM shop_orders", data_dir)
    counts = index_by_key(run_duckdb_query(exact_sql, data_dir), 2)
    actual = index_by_key(quality.approx_heavy_keys(spark, data_dir).collect(), 2)
    assert actual.keys() >= {
        key for key, (count,) in counts.items() if count >= 0.01 * total_rows
    }
    for key, (estimate,) in actual.items():
        (count,) = counts[key]
        assert count >= 0.005 * total_rows
        assert abs(estimate - count) <= 0.001 * total_rows


def test_weekly_client_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(store_id) = 0, 'store', 'chain'), date_trunc('week', order_date)::DATE AS week, store_id,
            count(DISTINCT order_date::DATE), count(DISTINCT client_id)
        FROM shop_orders WHERE client_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY GROUPING SETS ((week, store_id), (week))
    """
    expected = index_by_key(run_duckdb_query(exact_sql, data_dir), 3)
    actual = index_by_key(marts.approx_weekly_clients(spark, data_dir).collect(), 3)
    assert actual.keys() == expected.keys()
    for group, (day_count, client_count) in expected.items():
        assert actual[group] == (
            day_count,
            pytest.approx(client_count, rel=0.05),
        ), group


def test_basket_quantiles_are_observed_sizes_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT store_id, list(size ORDER BY size) FROM (
            SELECT store_id, sum(quantity) AS size FROM (SELECT DISTINCT * FROM shop_orders)
            WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND quantity > 0 GROUP BY store_id, order_id
        ) GROUP BY store_id
    """
    expected = index_by_key(run_duckdb_query(exact_sql, data_dir), 1)
    actual = index_by_key(marts.approx_basket_quantiles(spark, data_dir).collect(), 1)
    assert actual.keys() == expected.keys()
    for store, (sizes,) in expected.items():
        count, max_size, *estimates = actual[store]
        assert (count, max_size) == (len(sizes), sizes[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in sizes
            assert bisect_right(sizes, estimate) >= (quantile - 0.005) * count
            assert bisect_left(sizes, estimate) <= (quantile + 0.005) * count


def test_daily_partition_stats_are_exact_except_for_file_count(spark, data_dir):
    exact_sql = """
        SELECT order_date::DATE AS order_day, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
            min(order_id) AS min_order_id, max(order_id) AS max_order_id
        FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_day
    """
    partitions_df = silver.orders_day_layout(spark, data_dir).filter("file_count > 0")
    assert_matches_sql(partitions_df.drop("file_count"), exact_sql, data_dir)
