"""Registry of the standard reports. Each is published as a table named after its function."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderstar.reports import breakdowns, kpis, leaders, trends
from orderstar.star.model import Star

Report = Callable[[Star], DataFrame]


class ReportGroup(NamedTuple):
    """Reports that can share one fact table aggregate, grouped by `keys` and summing `summed`."""

    keys: tuple[str, ...]
    summed: tuple[str, ...]
    reports: tuple[Report, ...]


REPORT_GROUPS = (
    ReportGroup(
        keys=("price_inr", "rating"),
        summed=("price_inr", "rating"),
        reports=(
            kpis.total_orders,
            kpis.total_revenue,
            kpis.avg_dish_price,
            kpis.avg_rating,
            breakdowns.orders_by_price_range,
            breakdowns.rating_distribution,
        ),
    ),
    ReportGroup(
        keys=("date_id",),
        summed=("price_inr",),
        reports=(
            trends.monthly_orders,
            trends.quarterly_orders,
            trends.yearly_orders,
            trends.orders_by_weekday,
            trends.running_revenue,
        ),
    ),
    ReportGroup(
        keys=("location_id", "restaurant_id"),
        summed=("price_inr",),
        reports=(
            breakdowns.revenue_by_state,
            leaders.top_cities,
            leaders.top_restaurants,
            leaders.top_restaurants_per_city,
        ),
    ),
    ReportGroup(
        keys=("category_id", "dish_id"),
        summed=("rating",),
        reports=(
            breakdowns.orders_by_category,
            breakdowns.cuisine_performance,
            leaders.top_dishes,
            leaders.top_dishes_per_category,
        ),
    ),
)

REPORTS = {
    report.__name__: report for group in REPORT_GROUPS for report in group.reports
}
