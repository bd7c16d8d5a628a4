"""End-to-end tests on a 14-row sample dataset, from the raw table to the reports."""

from decimal import Decimal

import pytest

from orderstar.plans.full_analysis import analyse
from orderstar.quality import checks, cleaning, losses
from orderstar.reports import breakdowns, leaders, trends
from orderstar.reports.pack import REPORTS
from orderstar.sources.warehouse import Warehouse
from orderstar.star.storage import read_star
from tests.builders import orders
from tests.comparison import collect_rows, collect_sorted_rows

ROWS = [
    *[
        (
            "KA",
            "Bengaluru",
            "2024-12-31",
            "Udupi",
            "Central",
            "South",
            "Dosa",
            99.99,
            4,
            10,
        )
    ]
    * 3,
    ("KA", "Bengaluru", "2025-01-01", "Udupi", "Central", "South", "Idli", 100, 5, 10),
    *[
        (
            "KA",
            "Bengaluru",
            "2025-01-04",
            "Tandoor",
            "Central",
            "North",
            "Naan",
            199,
            None,
            None,
        )
    ]
    * 2,
    ("KA", "Bengaluru", "2025-01-05", "Wok", "East", "Chinese", "Noodles", 199.5, 5, 3),
    ("KA", "Bengaluru", "2025-01-05", "Zaika", "East", "North", "Dal", 200, 4, 8),
    ("MH", "Aurangabad", "2025-04-01", "Udupi", "Central", "South", "Dosa", 399, 5, 2),
    (
        "BR",
        "Aurangabad",
        "2025-04-01",
        "Tandoor",
        "Central",
        "North",
        "Thali",
        450,
        4,
        5,
    ),
    ("MH", "Pune", "2025-04-02", "Wok", "West", "Chinese", "", 500, 3, 1),
    ("MH", "Pune", "2025-05-02", "Wok", "West", "Chinese", "Rice", None, 4.5, 1),
    ("MH", "Pune", None, "Wok", "West", "Chinese", "Soup", 120, 4, 1),
    ("MH", None, "2025-06-01", "Wok", "West", "Chinese", "Rice", 130, 4, 1),
]

EXPECTED_REPORTS = {
    "total_orders": [(9,)],
    "total_revenue": [("0.00 INR Million",)],
    "avg_dish_price": [("268.44 INR",)],
    "avg_rating": [(Decimal("4.3125"),)],
    "monthly_orders": [
        (2024, 12, "December", 1),
        (2025, 1, "January", 4),
        (2025, 4, "April", 3),
        (2025, 5, "May", 1),
    ],
    "quarterly_orders": [(2024, 4, 1), (2025, 1, 4), (2025, 2, 4)],
    "yearly_orders": [(2024, 1), (2025, 8)],
    "orders_by_weekday": [
        ("Sunday", 2),
        ("Tuesday", 3),
        ("Wednesday", 2),
        ("Friday", 1),
        ("Saturday", 1),
    ],
    "running_revenue": [
        (2024, 12, "December", Decimal("99.99"), Decimal("99.99")),
        (2025, 1, "January", Decimal("698.50"), Decimal("798.49")),
        (2025, 4, "April", Decimal("1349.00"), Decimal("2147.49")),
        (2025, 5, "May", None, Decimal("2147.49")),
    ],
    "top_cities": [("Bengaluru", 5), ("Aurangabad", 2), ("Pune", 2)],
    "top_restaurants": [("Udupi", 3), ("Wok", 3), ("Tandoor", 2), ("Zaika", 1)],
    "revenue_by_state": [("MH", 899), ("KA", Decimal("798.49")), ("BR", 450)],
    "cuisine_performance": [
        ("Chinese", 3, Decimal("4.166667")),
        ("North", 3, Decimal("4")),
        ("South", 3, Decimal("4.666667")),
    ],
    "orders_by_price_range": [
        ("500+", 4),
        ("100 - 199", 2),
        ("200 - 299", 1),
        ("300 - 399", 1),
        ("Under 100", 1),
    ],
    "rating_distribution": [(4, 3), (5, 3), (None, 1), (3, 1), (Decimal("4.5"), 1)],
}


@pytest.fixture(scope="module")
def raw(spark):
    return orders(spark, *ROWS)


@pytest.fixture(scope="module")
def analysed(spark, raw):
    warehouse = Warehouse.scratch(spark)
    return warehouse, dict(collect_rows(analyse(warehouse, raw)))


@pytest.fixture(scope="module")
def star(analysed):
    return read_star(analysed[0])


def test_quality_checks_detect_nulls_blanks_and_duplicates_in_raw_data(raw):
    assert collect_rows(checks.null_counts(raw)) == [(0, 1, 1, 0, 0, 0, 0, 1, 2, 2)]
    assert collect_rows(checks.blank_rows(raw).select("price_inr")) == [(500,)]
    duplicates_df = cleaning.duplicate_groups(raw).select(
        "dish_name", "duplicate_count"
    )
    assert collect_sorted_rows(duplicates_df) == [("Dosa", 3), ("Naan", 2)]


def test_preview_returns_source_rows(raw):
    assert collect_sorted_rows(checks.preview(raw)) == collect_sorted_rows(raw)
    assert collect_rows(checks.preview(raw, 2, ["dish_name"]).select("dish_name")) == [
        ("",),
        ("Dal",),
    ]


def test_rows_with_a_null_key_are_rejected(raw):
    rejected_df = losses.rejected_rows(raw).select("dish_name", "null_keys")
    assert collect_sorted_rows(rejected_df) == [
        ("Rice", "city"),
        ("Soup", "order_date"),
    ]


def test_row_counts_per_stage(analysed):
    assert analysed[1] == {
        "raw": 14,
        "blank": 1,
        "duplicate_groups": 2,
        "clean": 11,
        "unfit": 0,
        "rejected": 2,
        "dim_date": 8,
        "dim_location": 6,
        "dim_restaurant": 4,
        "dim_category": 3,
        "dim_dish": 9,
        "fact_orders": 9,
    }


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(star, name):
    assert collect_rows(REPORTS[name](star)) == EXPECTED_REPORTS[name]


def test_every_report_is_published_in_full(analysed, star):
    assert len(REPORTS) == 19
    for name, report in REPORTS.items():
        assert collect_sorted_rows(analysed[0].read(name)) == collect_sorted_rows(
            report(star)
        )


def test_top_restaurants_per_city_breaks_ties_alphabetically(star):
    bengaluru_df = (
        leaders.top_restaurants_per_city(star).filter("city = 'Bengaluru'").drop("city")
    )
    assert collect_rows(bengaluru_df) == [
        ("Udupi", 2, 1),
        ("Tandoor", 1, 2),
        ("Wok", 1, 3),
    ]


def test_weeks_can_start_on_monday(star):
    days = [day for day, _ in collect_rows(trends.orders_by_weekday(star, "monday"))]
    assert days == ["Tuesday", "Wednesday", "Friday", "Saturday", "Sunday"]


def test_custom_price_buckets_cover_all_orders(star):
    buckets_df = breakdowns.orders_by_price_range(star, edges=[200, 500])
    assert collect_rows(buckets_df) == [
        ("under_200", 4),
        ("from_200", 3),
        (None, 1),
        ("from_500", 1),
    ]
