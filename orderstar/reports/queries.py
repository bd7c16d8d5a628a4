"""Entry points that run the standard reports on the star schema stored in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.reports import breakdowns, kpis, leaders, trends
from orderstar.sources.datasets import read_stored_star


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders."""
    return kpis.total_orders(read_stored_star(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue in millions of rupees as a formatted string."""
    return kpis.total_revenue(read_stored_star(spark, data_dir))


def avg_dish_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per order as a formatted string."""
    return kpis.avg_dish_price(read_stored_star(spark, data_dir))


def avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating."""
    return kpis.avg_rating(read_stored_star(spark, data_dir))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month."""
    return trends.monthly_orders(read_stored_star(spark, data_dir))


def quarterly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per quarter."""
    return trends.quarterly_orders(read_stored_star(spark, data_dir))


def yearly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per year."""
    return trends.yearly_orders(read_stored_star(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of the week, starting with Sunday."""
    return trends.orders_by_weekday(read_stored_star(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its running total."""
    return trends.running_revenue(read_stored_star(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per state."""
    return breakdowns.revenue_by_state(read_stored_star(spark, data_dir))


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per menu category."""
    return breakdowns.orders_by_category(read_stored_star(spark, data_dir))


def cuisine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and average rating per menu category."""
    return breakdowns.cuisine_performance(read_stored_star(spark, data_dir))


def orders_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in each of the five standard price ranges."""
    return breakdowns.orders_by_price_range(read_stored_star(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per rating."""
    return breakdowns.rating_distribution(read_stored_star(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by order count."""
    return leaders.top_cities(read_stored_star(spark, data_dir))


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants by order count."""
    return leaders.top_restaurants(read_stored_star(spark, data_dir))


def top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dishes by order count."""
    return leaders.top_dishes(read_stored_star(spark, data_dir))


def top_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants per city by order count."""
    return leaders.top_restaurants_per_city(read_stored_star(spark, data_dir))


def top_dishes_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes in each category's top five dense ranks, including ties."""
    return leaders.top_dishes_per_category(read_stored_star(spark, data_dir))
