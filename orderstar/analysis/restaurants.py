"""Restaurant performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import weighted_mode, safe_divide
from orderstar.operators.joins import Lookup, join_lookups, join_null_safe
from orderstar.operators.numbering import with_running_total
from orderstar.schema import DISH, REVENUE_TYPE, RUNNING_REVENUE_TYPE
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by, sum_revenue_by, aggregate_by


def revenue_pareto(star: Star) -> DataFrame:
    """Rank all restaurants by revenue, with the cumulative revenue share at each rank."""
    revenue = sum_revenue_by(star, "restaurant_name").withColumn(
        "total_revenue", F.zeroifnull("total_revenue")
    )
    sort_order = [F.desc("total_revenue"), "restaurant_name"]
    return with_running_total(revenue, "total_revenue", sort_order).select(
        "restaurant_name",
        "total_revenue",
        F.col("rank").alias("revenue_rank"),
        F.col("running_total").cast(RUNNING_REVENUE_TYPE).alias("running_revenue"),
        safe_divide("running_total", "grand_total").alias("running_share"),
    )


def scorecard(star: Star) -> DataFrame:
    """Return each restaurant's orders, revenue, outlets, dishes, rating and best-selling dish.

    Ratings are weighted by vote count. Orders with an unknown dish are included in every metric
    except `top_dish`.
    """
    votes = F.when(
        F.isnotnull("rating") & (F.col("rating_count") > 0), F.col("rating_count")
    )
    aggregations = {
        "orders": F.count("*"),
        "revenue": F.sum("price_inr"),
        "votes": F.sum(votes),
        "points": F.sum(votes * F.col("rating")),
    }
    by_dish_id = materialize(
        aggregate_by(star, ["restaurant_name", "dish_id"], **aggregations)
    )
    by_dish_name = (
        join_lookups(by_dish_id, Lookup(star.members(DISH), ["dish_id"]), how="left")
        .groupBy("restaurant_name", "dish_name")
        .agg(
            F.count("dish_id").alias("dishes"),
            *(F.sum(name).alias(name) for name in aggregations)
        )
    )
    restaurant_kpis = by_dish_name.groupBy("restaurant_name").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        F.sum("dishes").alias("dishes"),
        safe_divide(F.sum("points"), F.sum("votes")).alias("weighted_rating"),
        weighted_mode("dish_name", "orders").alias("top_dish"),
    )
    outlet_counts = (
        count_orders_by(star, "restaurant_name", "location_id")
        .groupBy("restaurant_name")
        .agg(F.count("location_id").alias("outlets"))
    )
    return join_null_safe(restaurant_kpis, outlet_counts, ["restaurant_name"]).select(
        "restaurant_name",
        "total_orders",
        "total_revenue",
        "outlets",
        "dishes",
        "weighted_rating",
        "top_dish",
    )
