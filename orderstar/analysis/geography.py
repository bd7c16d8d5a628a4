"""KPIs and price levels by geography."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.aggregates import safe_divide
from orderstar.functions.money import price_band, price_band_names
from orderstar.operators.joins import Lookup, join_lookups
from orderstar.schema import LOCATION, REVENUE_TYPE
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star
from orderstar.star.totals import ADDITIVE_MEASURES, sum_measures_by, aggregate_by

# Number of price index iterations between lineage truncations.
ITERATIONS_PER_PLAN = 5


def geo_kpi_rollup(star: Star) -> DataFrame:
    """Roll up KPIs and revenue share to each `level`: all, state, city and location.

    Columns below a row's level are null; `level` distinguishes these from nulls in the data.
    """
    location_totals = materialize(
        sum_measures_by(star, LOCATION.natural_key, *ADDITIVE_MEASURES)
    )
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .when(F.grouping("location") == 1, "city")
        .otherwise("location")
    )
    kpis = location_totals.rollup(*LOCATION.natural_key).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES)
    )
    return kpis.select(
        "level",
        *LOCATION.natural_key,
        "total_orders",
        F.col("total_revenue").cast(REVENUE_TYPE),
        safe_divide("total_revenue", "priced_orders").alias("avg_price"),
        safe_divide("rating_sum", "rated_orders").alias("avg_rating"),
        safe_divide(
            "total_revenue", location_totals.agg(F.sum("total_revenue")).scalar()
        ).alias("revenue_share"),
    )


def city_price_mix(
    star: Star, edges: Sequence[int] = (100, 200, 300, 400, 500)
) -> DataFrame:
    """Count orders per city, with one column per contiguous price band plus `no_price`."""
    band = price_band(F.col("price_inr"), edges)
    counts = {name: F.count_if(band == name) for name in price_band_names(edges)}
    return aggregate_by(
        star, ["city"], **counts, no_price=F.count_if(F.isnull("price_inr"))
    )


def city_price_index(star: Star, iterations: int = 10) -> DataFrame:
    """Compute a like-for-like price index per city, where 1 is the order-weighted mean.

    A city's mean price reflects both its price level and its dish mix. The Geary-Khamis method
    separates them by alternately estimating each dish's base price and each city's mark-up. It is
    scale-invariant, so normalizing once at the end is equivalent to normalizing every iteration.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    priced_star = star.with_tables(fact_orders=star.facts.filter("price_inr > 0"))
    revenue = F.sum(F.col("price_inr").cast("double"))
    sales = aggregate_by(
        priced_star, ["city", "dish_id"], orders=F.count("*"), paid=revenue
    )
    sales = materialize(sales).filter("city IS NOT NULL AND dish_id IS NOT NULL")
    # Iterations in one plan reuse this shuffle. Each dish's window is small: one row per city.
    sales = sales.repartition("dish_id")

    city_indexes = _update_price_index(sales.withColumn("price_index", F.lit(1.0)))
    for iteration in range(1, iterations):
        if iteration % ITERATIONS_PER_PLAN == 0:
            city_indexes = materialize(city_indexes)
        index_lookup = Lookup(
            city_indexes, ["city"], derived_from=star.members(LOCATION)
        )
        city_indexes = _update_price_index(join_lookups(sales, index_lookup))

    city_indexes = materialize(city_indexes)
    mean_index = city_indexes.selectExpr(
        "sum(price_index * total_orders) / sum(total_orders)"
    ).scalar()
    return city_indexes.withColumn("price_index", F.col("price_index") / mean_index)


def _update_price_index(sales: DataFrame) -> DataFrame:
    """Compute each city's next `price_index` from the current value on each row of `sales`."""
    dish_window = Window.partitionBy("dish_id")
    base_price = F.expr("sum(paid / price_index)").over(dish_window) / F.sum(
        "orders"
    ).over(dish_window)
    return (
        sales.withColumn("base_price", base_price)
        .groupBy("city")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.expr("sum(paid) / sum(orders * base_price)").alias("price_index"),
        )
    )
