"""Analysis queries over the star schema stored for a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.analysis import (
    dish_variants,
    estimates,
    geography,
    listings,
    prices,
    restaurants,
    time_series,
)
from orderstar.sources.datasets import menu_listings, read_stored_star
from orderstar.sources.warehouse import Warehouse


def geo_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs at the country, state, city and neighbourhood levels."""
    return geography.geo_kpi_rollup(read_stored_star(spark, data_dir))


def city_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's orders in contiguous price bands."""
    return geography.city_price_mix(read_stored_star(spark, data_dir))


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's price index, adjusted for dish mix."""
    return geography.city_price_index(read_stored_star(spark, data_dir))


def weekly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's weekly share of orders."""
    return time_series.weekly_category_share(read_stored_star(spark, data_dir))


def city_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year order growth per city."""
    return time_series.city_monthly_growth(read_stored_star(spark, data_dir))


def rolling_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily revenue with 7-day, 28-day and running totals."""
    return time_series.rolling_city_revenue(read_stored_star(spark, data_dir))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily order count with its baseline and flag dips and spikes."""
    return time_series.daily_order_anomalies(read_stored_star(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly revenue change into price, volume, new-item and lost-item effects."""
    return time_series.revenue_bridge(read_stored_star(spark, data_dir))


def city_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants per city and month, with their previous month's rank."""
    return time_series.city_leader_changes(read_stored_star(spark, data_dir))


def category_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact price percentiles for each category."""
    return prices.category_price_percentiles(read_stored_star(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders priced far from their dish's median price."""
    return prices.price_outliers(read_stored_star(spark, data_dir))


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change history for each outlet and dish."""
    return prices.menu_price_history(read_stored_star(spark, data_dir))


def restaurant_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants by revenue, with the cumulative revenue share."""
    return restaurants.revenue_pareto(read_stored_star(spark, data_dir))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs per restaurant."""
    return restaurants.scorecard(read_stored_star(spark, data_dir))


def menu_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of restaurants with near-identical menus."""
    return listings.menu_overlap_pairs(read_stored_star(spark, data_dir))


def restaurant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants with their misspelt listings."""
    return listings.name_clusters(read_stored_star(spark, data_dir))


def top_merged_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants by order count after merging misspelt listings."""
    return listings.top_merged_restaurants(read_stored_star(spark, data_dir))


def match_dish_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dish variants that differ by brand prefix, portion or spelling."""
    return dish_variants.match_dish_variants(read_stored_star(spark, data_dir))


def match_menu_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurant menu listings by canonical dish."""
    return dish_variants.group_variants(menu_listings(spark, data_dir), "listing_id")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 prices per city."""
    return estimates.city_price_quantiles(read_stored_star(spark, data_dir))


def approx_top_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (restaurant, dish) pairs with at least 0.1% of all orders, using approximate counts."""
    return estimates.top_menu_items(read_stored_star(spark, data_dir))


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active restaurant, dish and menu item counts per month, per year and overall."""
    warehouse = Warehouse.scratch(spark)
    star = read_stored_star(spark, data_dir)
    return estimates.estimate_active_members(
        estimates.store_monthly_activity(warehouse, star)
    )


def sampled_state_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's mean price and rating from a stored sample of its orders."""
    sample = estimates.store_state_sample(
        Warehouse.scratch(spark), read_stored_star(spark, data_dir)
    )
    return estimates.estimate_state_kpis(sample)
