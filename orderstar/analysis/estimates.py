"""Approximate aggregations with known error bounds, using sketches and samples."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import safe_divide
from orderstar.operators.quantiles import exact_quantiles
from orderstar.operators.sampling import stratified_sample
from orderstar.sources.scratch import materialize, scratch_scope
from orderstar.sources.warehouse import Warehouse
from orderstar.star.facts import join_dimension_labels
from orderstar.star.model import Star

ACTIVITY_TABLE = "monthly_activity"
SAMPLE_TABLE = "sampled_orders"

# 2^14 HyperLogLog registers have a standard error of 0.8% and take about 8 KB.
REGISTER_BITS = 14
# The sketch and the SUMMARY_PRICES-point summary each add at most 1 / QUANTILE_ACCURACY rank error.
QUANTILE_ACCURACY = 1000
SUMMARY_PRICES = 500
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-partition sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256

_SKETCHES = ("restaurants", "dishes", "menu_items")


def store_monthly_activity(warehouse: Warehouse, star: Star) -> DataFrame:
    """Store and return monthly order counts and HLL sketches of active dimension members."""
    restaurant_id = F.col("restaurant_id")
    dish_id = F.col("dish_id")
    menu_item_hash = F.when(
        restaurant_id.isNotNull() & dish_id.isNotNull(),
        F.xxhash64(restaurant_id, dish_id),
    )
    star = star.with_date_labels(month_start=F.trunc("full_date", "month"))
    partial_sketches = (
        _with_merge_group(join_dimension_labels(star, "month_start"))
        .groupBy("month_start", "merge_group")
        .agg(
            F.count("*").alias("total_orders"),
            *(
                F.hll_sketch_agg(key, REGISTER_BITS).alias(name)
                for name, key in zip(
                    _SKETCHES, (restaurant_id, dish_id, menu_item_hash)
                )
            ),
        )
    )
    return warehouse.replace(
        ACTIVITY_TABLE, _merge_activity_sketches(partial_sketches, "month_start")
    )


def estimate_active_members(monthly_activity: DataFrame) -> DataFrame:
    """Estimate distinct restaurants, dishes and menu items per month, per year and for "all".

    Merges the stored monthly sketches without scanning the fact table.
    """
    month, year = (
        F.date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    periods = monthly_activity.withColumn(
        "period", F.explode(F.array(month, year, F.lit("all")))
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in _SKETCHES}
    return _merge_activity_sketches(periods, "period").withColumns(estimates)


def city_price_quantiles(star: Star) -> DataFrame:
    """Return approximate p50, p90 and p99 prices per city, each a price observed in that city.

    Each merge group summarizes a city as evenly spaced quantiles weighted by its order count, so
    no single task has to merge all the sketches.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(n + 0.5) / SUMMARY_PRICES}D' for n in range(SUMMARY_PRICES))})"
    )
    partial_summaries = (
        _with_merge_group(
            join_dimension_labels(star, "city").filter("price_inr IS NOT NULL")
        )
        .groupBy("city", "merge_group")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("price_inr", probabilities, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    weighted_prices = partial_summaries.select(
        "city", "orders", F.explode("prices").alias("price")
    )
    histogram = materialize(
        weighted_prices.groupBy("city", "price").agg(F.sum("orders").alias("weight"))
    )
    city_quantiles = exact_quantiles(histogram, ["city"], "price", "weight", QUANTILES)
    return city_quantiles.selectExpr(
        "city", f"weight DIV {SUMMARY_PRICES} AS priced_orders", *QUANTILES
    )


def top_menu_items(star: Star, min_share: float = 0.001) -> DataFrame:
    """Find (restaurant, dish) pairs with at least `min_share` of all orders in a single scan.

    Only frequent-item sketches are shuffled, not the pairs. The count error is at most
    `min_share / 4` of all orders, so there are no false negatives and no pair below
    `min_share / 2` is returned.
    """
    max_error = min_share / 4
    threshold = min_share - max_error
    # Tracking k items bounds the error by 3.5 / k of the orders.
    max_items_tracked = math.ceil(3.5 / max_error)
    max_results = math.ceil(2 / min_share)
    item_expr = "concat(restaurant_id, ' ', dish_id)"
    partial_sketches = (
        _with_merge_group(star.facts.dropna(subset=["restaurant_id", "dish_id"]))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("orders"),
            F.expr(f"approx_top_k_accumulate({item_expr}, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("orders").alias("orders"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    ids = F.split("item", " ").cast("array<bigint>")
    return (
        merged.selectExpr(
            "orders", f"inline(approx_top_k_estimate(sketch, {max_results}))"
        )
        .filter(F.col("count") >= threshold * F.col("orders"))
        .select(ids[0], ids[1], "count")
        .toDF("restaurant_id", "dish_id", "est_orders")
    )


def store_state_sample(
    warehouse: Warehouse,
    star: Star,
    fraction: float = 0.01,
    min_rows: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Store and return a random sample of orders, stratified by state.

    Samples `fraction` of each state's orders, with a minimum of `min_rows`. The sample is
    deterministic for a given star and seed. `stratum_rows` is the state's total order count.
    """

    def sample_size(order_count: Column) -> Column:
        return F.greatest(
            F.ceil(order_count * Decimal(str(fraction))).cast("bigint"), F.lit(min_rows)
        )

    with scratch_scope(warehouse.spark):
        orders = join_dimension_labels(star, "state")
        sample = stratified_sample(orders, ["state"], "order_id", sample_size, seed)
        return warehouse.replace(SAMPLE_TABLE, sample)


def estimate_state_kpis(sample: DataFrame) -> DataFrame:
    """Estimate each state's mean price and rating from the output of `store_state_sample`."""
    return sample.groupBy("state").agg(
        F.max("stratum_rows").alias("total_orders"),
        F.count("*").alias("sampled_orders"),
        safe_divide(F.sum("price_inr"), F.count("price_inr")).alias("est_price"),
        safe_divide(F.sum("rating"), F.count("rating")).alias("est_rating"),
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def _merge_activity_sketches(activity: DataFrame, period_column: str) -> DataFrame:
    sketches = (F.hll_union_agg(name).alias(name) for name in _SKETCHES)
    return activity.groupBy(period_column).agg(
        F.sum("total_orders").alias("total_orders"), *sketches
    )
