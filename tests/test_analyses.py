"""Test the intended behavior of the analyses, beyond their arithmetic, on hand-built star schemas."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from orderstar.analysis.listings import top_merged_restaurants
from orderstar.analysis.time_series import daily_order_anomalies, revenue_bridge
from tests.builders import make_date_member, fact, make_dataframe, make_star
from tests.comparison import collect_rows, collect_sorted_rows


def test_flags_only_days_with_missing_or_duplicated_loads(spark):
    rng = random.Random(3)
    days = [date(2025, 1, 1) + timedelta(k) for k in range(120)]
    counts = [
        round(rng.gauss(5000, 250) * (1.3 if day.weekday() > 4 else 1)) for day in days
    ]
    counts[40], counts[75], counts[118], counts[119] = 0, 2 * counts[75], 0, 0
    base_star = make_star(
        spark,
        [fact(0)],
        dim_date=[make_date_member(*day) for day in enumerate(days[:119])],
    )
    daily_counts_df = make_dataframe(
        spark, "date_id bigint, orders int", enumerate(counts)
    )
    facts_df = daily_counts_df.join(base_star.facts.drop("date_id")).withColumn(
        "orders", F.explode(F.array_repeat("orders", "orders"))
    )
    star = base_star.with_tables(fact_orders=facts_df)

    def collect_anomalies(**options) -> list[tuple]:
        anomalies_df = daily_order_anomalies(star, **options).filter(
            "anomaly IS NOT NULL"
        )
        return collect_sorted_rows(anomalies_df.select("full_date", "anomaly"))

    expected = [(days[40], "dip"), (days[75], "spike"), (days[118], "dip")]
    assert collect_anomalies() == expected
    assert collect_anomalies(until=days[119]) == [*expected, (days[119], "dip")]


def test_revenue_bridge_reconciles_across_quarters_without_sales(spark):
    days = [date(2024, 2, 1), date(2024, 11, 1), date(2025, 1, 1)]
    facts = [
        *(fact(1), fact(2, dish_id=2, price_inr=50)),
        *(fact(3, date_id=2), fact(4, date_id=2, dish_id=2, price_inr=60)),
        *(fact(k, date_id=3, price_inr=110) for k in (5, 6, 7)),
        fact(8, date_id=3, dish_id=3, price_inr=25),
    ]
    star = make_star(
        spark, facts, dim_date=[make_date_member(*day) for day in enumerate(days, 1)]
    )
    assert collect_sorted_rows(revenue_bridge(star)) == [
        (date(2024, 1, 1), None, None, None, None, None, 150),
        (date(2024, 4, 1), 150, 0, 0, 0, 150, 0),
        (date(2024, 7, 1), 0, 0, 0, 0, 0, 0),
        (date(2024, 10, 1), 0, 0, 0, 160, 0, 160),
        (date(2025, 1, 1), 160, 30, 200, 25, 60, 355),
    ]


def test_merging_misspelled_listings_improves_restaurant_rank(spark):
    names = [
        "Spice Gardn",
        "Spice Garden",
        "SPICE GARDEN",
        "Tandoori Nights",
        "Wok",
        "Woks",
    ]
    orders_by_id = {1: 2, 2: 3, 3: 1, 4: 5, 5: 4, 6: 3}
    restaurant_ids = [
        restaurant_id
        for restaurant_id, count in orders_by_id.items()
        for _ in range(count)
    ]
    facts = [
        fact(k, restaurant_id=restaurant_id)
        for k, restaurant_id in enumerate(restaurant_ids)
    ]
    star = make_star(spark, facts, dim_restaurant=list(enumerate(names, 1)))
    assert collect_rows(top_merged_restaurants(star, n=3)) == [
        (1, "Spice Garden", 6, 3),
        (4, "Tandoori Nights", 5, 0),
        (5, "Wok", 4, 0),
    ]
