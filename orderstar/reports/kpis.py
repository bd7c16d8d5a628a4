"""The headline KPIs. Each reads only the fact table and returns one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import exact_mean_rating, safe_divide
from orderstar.functions.money import format_amount
from orderstar.star.model import Star
from orderstar.star.totals import ADDITIVE_MEASURES, sum_measures_by


def total_orders(star: Star) -> DataFrame:
    """Count all orders, regardless of their measure and key values."""
    return sum_measures_by(star, [], "total_orders")


def total_revenue(star: Star) -> DataFrame:
    """Return total revenue formatted like "1,234.50 INR Million"; null if no order has a price."""
    formatted = format_amount(F.col("total_revenue") / 1_000_000, "INR Million")
    return sum_measures_by(star, [], "total_revenue").select(
        formatted.alias("total_revenue")
    )


def avg_dish_price(star: Star) -> DataFrame:
    """Return the average price per order (not per dish), formatted like "268.44 INR"."""
    formatted = format_amount(F.try_divide("total_revenue", "priced_orders"), "INR")
    return sum_measures_by(star, [], "total_revenue", "priced_orders").select(
        formatted.alias("avg_dish_price")
    )


def avg_rating(star: Star) -> DataFrame:
    """Return the average rating of rated orders to six decimal places, not weighted by votes."""
    mean_rating = exact_mean_rating("rating_sum", "rated_orders")
    return sum_measures_by(star, [], "rating_sum", "rated_orders").select(
        mean_rating.alias("avg_rating")
    )


def compute_kpis(star: Star) -> DataFrame:
    """Compute all four KPIs in one scan, as numeric values instead of formatted strings."""
    return sum_measures_by(star, [], *ADDITIVE_MEASURES).select(
        "total_orders",
        "total_revenue",
        safe_divide("total_revenue", "priced_orders").alias("avg_dish_price"),
        safe_divide("rating_sum", "rated_orders").alias("avg_rating"),
    )
