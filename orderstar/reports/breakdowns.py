"""Orders and revenue by state, category, price and rating, sorted by descending total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import exact_mean_rating
from orderstar.functions.money import price_band, standard_price_range
from orderstar.operators.ranking import sort_by_score_desc
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by, sum_revenue_by, sum_measures_by


def revenue_by_state(star: Star) -> DataFrame:
    """Return revenue per state as an amount, not a share of the total."""
    return sort_by_score_desc(sum_revenue_by(star, "state"), "total_revenue", "state")


def orders_by_category(star: Star) -> DataFrame:
    """Count orders per menu category."""
    return sort_by_score_desc(
        count_orders_by(star, "category"), "total_orders", "category"
    )


def cuisine_performance(star: Star) -> DataFrame:
    """Return the order count and average rating per category.

    Unrated orders are included in the count but excluded from the average.
    """
    totals_df = sum_measures_by(
        star, ["category"], "total_orders", "rating_sum", "rated_orders"
    )
    avg_rating = exact_mean_rating("rating_sum", "rated_orders").alias("avg_rating")
    categories_df = totals_df.select("category", "total_orders", avg_rating)
    return sort_by_score_desc(categories_df, "total_orders", "category")


def orders_by_price_range(star: Star, edges: Sequence[int] | None = None) -> DataFrame:
    """Count orders per price range.

    The five standard ranges have gaps; prices in those gaps and null prices count as "500+".
    Pass `edges` to use contiguous bands instead, with a null band for null prices.
    """
    price = F.col("price_inr")
    range_label = (
        standard_price_range(price) if edges is None else price_band(price, edges)
    )
    grouped_by_range = count_orders_by(star, "price_inr").groupBy(
        range_label.alias("price_range")
    )
    counts_df = grouped_by_range.agg(F.sum("total_orders").alias("total_orders"))
    return sort_by_score_desc(counts_df, "total_orders", "price_range")


def rating_distribution(star: Star) -> DataFrame:
    """Count orders per exact rating, including null. `rating_count` counts orders, not votes."""
    counts_df = count_orders_by(star, "rating").withColumnRenamed(
        "total_orders", "rating_count"
    )
    return sort_by_score_desc(counts_df, "rating_count", "rating")
