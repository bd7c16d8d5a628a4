"""Price distributions, outliers and history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups
from orderstar.operators.quantiles import exact_quantiles
from orderstar.star.facts import join_dimension_labels
from orderstar.star.model import Star
from orderstar.star.totals import aggregate_by

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
MENU_ITEM = ("restaurant_id", "location_id", "dish_id")


def category_price_percentiles(star: Star) -> DataFrame:
    """Return the exact price quartiles and 99th percentile for each category.

    Percentiles are observed prices, without interpolation.
    """
    histogram = _price_histogram(star, "category")
    return exact_quantiles(
        histogram, ["category"], "price_inr", "priced_orders", PERCENTILES
    )


def price_outliers(star: Star, factor: int = 4, min_orders: int = 5) -> DataFrame:
    """Return orders priced more than `factor` times above or below their dish's median price.

    Only dishes with at least `min_orders` priced orders and a positive median are considered.
    """
    orders = star.facts.select("order_id", "dish_id", "price_inr").dropna()
    histogram = _price_histogram(star.with_tables(fact_orders=orders), "dish_id")
    medians = exact_quantiles(
        histogram, ["dish_id"], "price_inr", "priced_orders", {"median_price": 0.5}
    )
    price = F.col("price_inr")
    median = F.col("median_price")
    valid_medians = medians.filter(
        (F.col("priced_orders") >= min_orders) & (median > 0)
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_lookups(orders, Lookup(valid_medians, ["dish_id"], derived_from=orders))
        .select(*orders.columns, "median_price", direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def menu_price_history(star: Star) -> DataFrame:
    """Build an SCD Type 2 price history per outlet and dish, including the previous price.

    The daily price is the maximum paid, since lower prices are discounts. Each period runs from
    `valid_from` to `valid_to` (exclusive), which is null for the current price.
    """
    orders = join_dimension_labels(star, "full_date").dropna(
        subset=[*MENU_ITEM, "price_inr"]
    )
    daily_prices = orders.groupBy(
        *MENU_ITEM, F.col("full_date").alias("valid_from")
    ).agg(F.max("price_inr").alias("price_inr"))
    item_window = Window.partitionBy(*MENU_ITEM).orderBy("valid_from")
    changes = daily_prices.withColumn(
        "previous_price", F.lag("price_inr").over(item_window)
    ).filter("price_inr IS DISTINCT FROM previous_price")
    valid_to = F.lead("valid_from").over(item_window).alias("valid_to")
    return changes.select(
        *MENU_ITEM, "valid_from", valid_to, "price_inr", "previous_price"
    )


def _price_histogram(star: Star, group_column: str) -> DataFrame:
    counts = aggregate_by(star, [group_column, "price_inr"], priced_orders=F.count("*"))
    return counts.filter("price_inr IS NOT NULL")
