"""Tests that the approximate analyses stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from orderstar.analysis import estimates, queries
from orderstar.star.model import Star
from tests.builders import make_star
from tests.comparison import collect_rows, run_sql

ORDERS_WITH_LOCATION = "hist_fact_orders JOIN hist_dim_location USING (location_id)"


def collect_rows_by_key(table) -> dict:
    return {key: values for key, *values in collect_rows(table)}


def assert_frequent_items(result_df, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimated_counts = {
        (restaurant_id, dish_id): count
        for restaurant_id, dish_id, count in collect_rows(result_df)
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimated_counts)
    for item, estimate in estimated_counts.items():
        assert exact_counts[item] >= 0.0005 * total
        assert abs(estimate - exact_counts[item]) <= 0.00025 * total


def test_active_members(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT restaurant_id), count(DISTINCT dish_id),
               count(DISTINCT restaurant_id || '/' || dish_id)
        FROM (SELECT *, unnest([strftime(full_date, '%Y-%m'), year::TEXT, 'all']) AS period
              FROM hist_fact_orders JOIN hist_dim_date USING (date_id))
        GROUP BY 1"""
    assert collect_rows_by_key(queries.approx_active_members(spark, data_dir)) == {
        period: [
            order_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]
        for period, order_count, *distinct_counts in collect_rows(
            run_sql(exact_sql, data_dir)
        )
    }


def test_price_quantiles(spark, data_dir):
    exact_sql = f"SELECT city, list(price_inr) FROM {ORDERS_WITH_LOCATION} WHERE price_inr IS NOT NULL GROUP BY 1"
    prices_by_city = {
        city: sorted(prices)
        for city, prices in collect_rows(run_sql(exact_sql, data_dir))
    }
    result = collect_rows_by_key(queries.approx_price_quantiles(spark, data_dir))
    assert result.keys() == prices_by_city.keys()
    for city, (n, *quantiles) in result.items():
        assert n == len(prices_by_city[city]) and quantiles == sorted(quantiles)
        for q, price in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(prices_by_city[city], price) + 1
            max_rank = bisect_right(prices_by_city[city], price)
            assert min_rank <= max_rank
            assert min_rank - 0.005 * n - 1 <= q * n <= max_rank + 0.005 * n + 1


def test_top_menu_items(spark, data_dir):
    exact_sql = """
        SELECT restaurant_id, dish_id, count(*) FROM hist_fact_orders
        WHERE restaurant_id IS NOT NULL AND dish_id IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2] for row in collect_rows(run_sql(exact_sql, data_dir))
    }
    assert_frequent_items(queries.approx_top_menu_items(spark, data_dir), exact_counts)


def test_top_menu_items_when_cardinality_exceeds_sketch_capacity(spark):
    facts_df = spark.range(0, 400_000, numPartitions=3).selectExpr(
        "-1L AS restaurant_id",
        "if(id % 5 = 0, -floor(sqrt(id % 20000)), id) AS dish_id",
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(facts_df.groupBy(*facts_df.columns).count())
    }
    assert_frequent_items(
        estimates.top_menu_items(Star.of(fact_orders=facts_df)), exact_counts
    )


def test_active_members_when_cardinality_exceeds_sketch_registers(spark, warehouse):
    facts_df = spark.range(300_000).selectExpr(
        "1L date_id", "id % 7 restaurant_id", "id dish_id"
    )
    star = make_star(spark, []).with_tables(fact_orders=facts_df)
    result_df = estimates.estimate_active_members(
        estimates.store_monthly_activity(warehouse, star)
    )
    assert collect_rows_by_key(result_df)["all"] == pytest.approx(
        [300_000, 7, 300_000, 300_000], rel=0.05
    )


def test_sampled_state_kpis(spark, data_dir):
    exact_sql = f"""
        SELECT state, count(*), avg(price_inr), stddev_pop(price_inr), avg(rating),
               stddev_pop(rating)
        FROM {ORDERS_WITH_LOCATION} GROUP BY 1"""
    exact_stats = collect_rows_by_key(run_sql(exact_sql, data_dir))
    result = collect_rows_by_key(queries.sampled_state_kpis(spark, data_dir))
    assert result.keys() == exact_stats.keys()
    for state, (
        total,
        avg_price,
        price_stddev,
        avg_rating,
        rating_stddev,
    ) in exact_stats.items():
        sample_size = min(total, max(200, math.ceil(total / 100)))
        tolerance_factor = 0 if sample_size == total else 4 / math.sqrt(sample_size)
        assert result[state] == [
            total,
            sample_size,
            pytest.approx(avg_price, abs=tolerance_factor * price_stddev + 1e-6),
            pytest.approx(avg_rating, abs=tolerance_factor * rating_stddev + 1e-6),
        ]
