"""Top-N cities, restaurants and dishes by order count.

All reports group by name, so branches of a chain are aggregated together, as are cities with
the same name in different states.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.ranking import (
    sort_by_score_desc,
    top_n_per_group,
    top_n_dense_ranks_per_group,
)
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by


def top_cities(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` cities by order count."""
    return _top_n_by_orders(star, "city", n)


def top_restaurants(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` restaurants by order count."""
    return _top_n_by_orders(star, "restaurant_name", n)


def top_dishes(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` dishes by order count."""
    return _top_n_by_orders(star, "dish_name", n)


def top_restaurants_per_city(star: Star, n: int = 3) -> DataFrame:
    """Return at most `n` top restaurants per city by order count, breaking ties by ascending name."""
    counts_df = count_orders_by(star, "city", "restaurant_name")
    ranked_df = top_n_per_group(
        counts_df, ["city"], "total_orders", "restaurant_name", n
    )
    return ranked_df.orderBy("city", "rn")


def top_dishes_per_category(star: Star, n: int = 5) -> DataFrame:
    """Return the dishes in each category's top `n` dense ranks by order count.

    Ties share a rank, so a category can have more than `n` rows.
    """
    counts_df = count_orders_by(star, "category", "dish_name")
    ranked_df = top_n_dense_ranks_per_group(counts_df, ["category"], "total_orders", n)
    return ranked_df.orderBy("category", F.desc("total_orders"), "dish_name")


def _top_n_by_orders(star: Star, column: str, n: int) -> DataFrame:
    return sort_by_score_desc(
        count_orders_by(star, column), "total_orders", column
    ).limit(n)
