"""Test that the models outperform naive baselines on held-out data without data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.models import queries
from orderstar.models.categories import repair_categories, suggest_categories
from orderstar.models.forecast import forecast_city_orders
from orderstar.models.imputation import predict_prices, predict_ratings
from orderstar.models.segments import restaurant_segments
from tests.builders import make_date_member, fact, order, orders, make_star
from tests.comparison import (
    assert_matches_sql,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)

ORDERS_WITH_DATE = "hist_fact_orders JOIN hist_dim_date USING (date_id)"
CUTOFF_DATE = date(2025, 2, 1)
DATE_DIM_ROWS = [
    make_date_member(1, CUTOFF_DATE - timedelta(1)),
    make_date_member(2, CUTOFF_DATE),
]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def scalar(sql: str, data_dir: str) -> float:
    return float(collect_rows(run_sql(sql, data_dir))[0][0])


@pytest.mark.parametrize(
    ("query", "measure", "known", "low", "high"),
    [
        (queries.predict_order_price, "price_inr", "price_inr > 0", 0.01, 1e8),
        (queries.predict_order_rating, "rating", "rating BETWEEN 1 AND 5", 1, 5),
    ],
    ids=["price", "rating"],
)
def test_predictions_cover_all_missing_values_and_test_orders(
    spark, data_dir, query, measure, known, low, high
):
    expected = f"""
        SELECT order_id, if({measure} IS NULL, 'missing', 'test') AS kind, {measure}, true AS sound
        FROM {ORDERS_WITH_DATE}
        WHERE ({measure} IS NULL OR {known} AND full_date >= '2023-10-01')
          AND EXISTS (FROM {ORDERS_WITH_DATE} WHERE {known} AND full_date < '2023-10-01')"""
    result = query(spark, data_dir)
    in_range = result[-1].between(low, high).alias("sound")
    assert_matches_sql(
        result.select(*result.columns[:-1], in_range), expected, data_dir
    )


def test_price_mae_is_at_most_half_of_median_baseline(spark, sample_dir):
    train_clause = (
        f"FROM {ORDERS_WITH_DATE} WHERE price_inr > 0 AND full_date < '2023-10-01'"
    )
    median = scalar(f"SELECT median(price_inr) {train_clause}", sample_dir)
    test_pdf = (
        queries.predict_order_price(spark, sample_dir).where("kind = 'test'").toPandas()
    )
    actual = test_pdf.price_inr.astype(float)
    assert (actual - test_pdf.predicted_price).abs().mean() <= 0.5 * (
        actual - median
    ).abs().mean()


def test_rating_rmse_beats_mean_baseline(spark, sample_dir):
    train_clause = f"FROM {ORDERS_WITH_DATE} WHERE rating BETWEEN 1 AND 5 AND full_date < '2023-10-01'"
    mean = scalar(f"SELECT avg(rating) {train_clause}", sample_dir)
    test_pdf = (
        queries.predict_order_rating(spark, sample_dir)
        .where("kind = 'test'")
        .toPandas()
    )
    actual = test_pdf.rating.astype(float)
    assert root_mean_square(
        actual - test_pdf.predicted_rating
    ) <= 0.8 * root_mean_square(actual - mean)


@pytest.mark.parametrize(
    ("predict", "learnt"), [(predict_prices, 100), (predict_ratings, 4)]
)
def test_predictions_use_only_training_orders(spark, predict, learnt):
    null_fields = dict.fromkeys(["price_inr", "rating", "location_id", "dish_id"])
    facts = [
        fact(1),
        fact(2, price_inr=-5, rating=0),
        fact(3, date_id=2, price_inr=900, rating=1),
        fact(4, **null_fields, restaurant_id=99),
    ]
    predictions = collect_rows(
        predict(make_star(spark, facts, dim_date=DATE_DIM_ROWS), CUTOFF_DATE)
    )
    assert {row[0]: row[-1] for row in predictions} == pytest.approx(
        {3: learnt, 4: learnt}
    )
    assert (
        predict(
            make_star(spark, facts[1:], dim_date=DATE_DIM_ROWS), CUTOFF_DATE
        ).count()
        == 0
    )


def test_category_suggestions_meet_minimum_holdout_accuracy(spark, sample_dir):
    dishes = queries.suggest_dish_category(spark, sample_dir).toPandas()
    held_out = dishes[dishes.held_out]
    assert held_out.known_category.notna().all()
    assert 0.15 <= len(held_out) / dishes.known_category.count() <= 0.25
    assert (held_out.suggested_category == held_out.known_category).mean() >= 0.6
    assert set(dishes.suggested_category) <= set(
        dishes[~dishes.held_out].known_category.dropna()
    )


def test_category_suggestion_uses_name_tokens_with_majority_class_fallback(spark):
    menu = [
        *[("Veg Soup", "Soups"), ("VEG SOUP ", "soups"), ("Veg Soup", "Offers")],
        *[("Naan", "Breads"), ("Roti", "Breads"), ("Crab Soup", " "), ("🌶", None)],
        *[(None, "Soups"), ("  ", "Soups")],
    ]
    raw_df = orders(
        spark, *(order(dish_name=dish, category=category) for dish, category in menu)
    )
    assert collect_sorted_rows(suggest_categories(raw_df)) == [
        ("crab soup", None, False, "soups"),
        ("naan", "breads", False, "breads"),
        ("roti", "breads", False, "breads"),
        ("veg soup", "soups", False, "soups"),
        ("🌶", None, False, "breads"),
    ]
    unlabelled_df = orders(spark, order(category=None))
    assert collect_rows(suggest_categories(unlabelled_df)) == [
        ("dosa", None, False, None)
    ]


def test_repair_fills_only_missing_categories_and_preserves_all_orders(spark):
    menu = [
        ("Veg Soup", "Soups"),
        *[("veg soup ", None)] * 2,
        ("Crab Soup", " "),
        (None, ""),
    ]
    raw_df = orders(
        spark, *(order(dish_name=dish, category=category) for dish, category in menu)
    )
    assert collect_sorted_rows(
        repair_categories(raw_df).select("dish_name", "category", "repaired_from")
    ) == [
        (None, "", None),
        ("Crab Soup", "Soups", "dish_name"),
        ("Veg Soup", "Soups", None),
        *[("veg soup ", "Soups", "same_dish")] * 2,
    ]


def test_repair_fills_missing_category_for_every_named_dish(spark, data_dir):
    expected = """
        SELECT * REPLACE (true AS category) FROM raw_orders
        WHERE coalesce(rtrim(category, ' '), '') = '' AND rtrim(dish_name, ' ') <> ''"""
    repaired_df = queries.repair_order_categories(spark, data_dir).drop("repaired_from")
    assert_matches_sql(
        repaired_df.withColumn("category", F.col("category") != ""), expected, data_dir
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    raw_df = orders(
        spark, *(order(dish_name=f"dish{k}", category=f"own{k}") for k in range(50))
    )
    result = suggest_categories(raw_df).selectExpr(
        "held_out", "known_category = suggested_category"
    )
    assert collect_sorted_rows(result) == [(False, True)] * 40 + [(True, False)] * 10


def test_forecast_covers_full_horizon_for_every_city_with_history(spark, data_dir):
    expected = f"""
        WITH sales AS (FROM {ORDERS_WITH_DATE} JOIN hist_dim_location USING (location_id)),
        grid AS (
            SELECT city, DATE '2023-12-04' + unnest(range(28))::INT AS full_date
            FROM (SELECT DISTINCT city FROM sales WHERE full_date < '2023-12-04'))
        SELECT city, full_date, count(order_id) AS actual_orders, true AS forecast_orders
        FROM grid LEFT JOIN sales USING (city, full_date) WHERE city IS NOT NULL GROUP BY 1, 2"""
    in_range = F.col("forecast_orders").between(0, 1e6)
    result = queries.forecast_city_orders(spark, data_dir).withColumn(
        "forecast_orders", in_range
    )
    assert_matches_sql(result, expected, data_dir)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    last_week_sql = f"""
        SELECT city, full_date, count(*) FROM {ORDERS_WITH_DATE} JOIN hist_dim_location USING (location_id)
        WHERE full_date BETWEEN '2023-11-27' AND '2023-12-03' GROUP BY ALL"""
    naive = {
        (city, day.weekday()): n
        for city, day, n in collect_rows(run_sql(last_week_sql, sample_dir))
    }
    rows = collect_rows(queries.forecast_city_orders(spark, sample_dir))
    errors = [actual - forecast for _, _, actual, forecast in rows]
    naive_errors = [
        actual - naive.get((city, day.weekday()), 0) for city, day, actual, _ in rows
    ]
    assert root_mean_square(errors) <= root_mean_square(naive_errors)


def test_forecast_extrapolates_trend_and_ignores_orders_after_cutoff(spark):
    daily_counts = {-21: 1, -20: 2, -14: 2, -13: 4, -7: 3, -6: 6, 2: 50}
    date_rows = [
        make_date_member(day, CUTOFF_DATE + timedelta(day)) for day in daily_counts
    ]
    order_days = [day for day, count in daily_counts.items() for _ in range(count)]
    star = make_star(
        spark,
        [fact(k, date_id=day) for k, day in enumerate(order_days)],
        dim_date=date_rows,
    )
    forecast = [
        row[-1]
        for row in collect_sorted_rows(forecast_city_orders(star, CUTOFF_DATE, days=9))
    ]
    assert forecast == pytest.approx([4, 8, 0, 0, 0, 0, 0, 5, 10])


def test_old_orders_contribute_to_forecast(spark):
    date_rows = [make_date_member(1, CUTOFF_DATE - timedelta(140))]
    forecast_df = forecast_city_orders(
        make_star(spark, map(fact, range(50)), dim_date=date_rows), CUTOFF_DATE, 7
    )
    first_day, *other_days = (row[-1] for row in collect_sorted_rows(forecast_df))
    assert 0 < first_day < 5 and not any(other_days)


def test_every_restaurant_with_enough_orders_gets_a_segment(spark, data_dir):
    expected = """
        SELECT restaurant_id, count(*) AS total_orders, avg(price_inr) AS avg_price,
               avg(rating) AS avg_rating, true AS segment
        FROM hist_fact_orders
        WHERE restaurant_id IS NOT NULL AND price_inr > 0 AND rating IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 5"""
    result = queries.restaurant_segments(spark, data_dir)
    assert_matches_sql(
        result.withColumn("segment", result.segment < 5), expected, data_dir
    )


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    pdf = queries.restaurant_segments(spark, sample_dir).toPandas()
    points = np.column_stack([pdf.avg_price, pdf.avg_rating, np.log(pdf.total_orders)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.square(points - centroids[pdf.segment]).sum()
        <= 0.5 * np.square(points).sum()
    )
    nearest_centroid = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == pdf.segment).mean() >= 0.95


@pytest.mark.parametrize(
    ("prices", "segments"), [([100, 100, 100], 1), ([100, 100, 900], 2)]
)
def test_clustering_handles_fewer_distinct_points_than_segments(
    spark, prices, segments
):
    facts = [fact(k, restaurant_id=k % 3, price_inr=prices[k % 3]) for k in range(15)]
    result = restaurant_segments(make_star(spark, facts))
    assert (result.count(), result.select("segment").distinct().count()) == (
        3,
        segments,
    )
