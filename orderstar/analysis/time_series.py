"""Time series analyses by city, category and restaurant."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.aggregates import safe_divide
from orderstar.operators.joins import join_null_safe
from orderstar.operators.ranking import get_label_ranks, top_n_per_group
from orderstar.schema import DATE, REVENUE_TYPE
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by, aggregate_by

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826


def weekly_category_share(star: Star) -> DataFrame:
    """Return each category's weekly order count and its share of that week's orders."""
    week_total = F.sum("total_orders").over(Window.partitionBy("year", "week"))
    counts = count_orders_by(star, "year", "week", "category")
    return counts.withColumn("order_share", F.col("total_orders") / week_total)


def city_monthly_growth(star: Star) -> DataFrame:
    """Return monthly order counts per city with month-over-month and year-over-year growth.

    A growth rate is null if the city had no orders in the comparison month.
    """
    window = Window.partitionBy("city").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def growth_rate(months_back: int) -> Column:
        previous = F.first("total_orders").over(
            window.rangeBetween(-months_back, -months_back)
        )
        return F.col("total_orders") / previous - 1

    counts = count_orders_by(_with_month_start(star), "city", "month_start")
    return counts.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )


def rolling_city_revenue(star: Star) -> DataFrame:
    """Return each city's daily, rolling and cumulative revenue from its first order to its last.

    Days without orders are filled with 0, so the windows run over one row per city and day.
    """
    window = Window.partitionBy("city").orderBy("full_date")
    totals = aggregate_by(
        star,
        ["city", "full_date"],
        total_orders=F.count("*"),
        revenue=F.sum("price_inr"),
    )
    daily = _fill_missing_days(totals, "full_date", "total_orders", "revenue")
    starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "running_revenue": Window.unboundedPreceding,
    }
    return daily.withColumns(
        {
            name: F.sum("revenue").over(window.rowsBetween(start, Window.currentRow))
            for name, start in starts.items()
        }
    )


def daily_order_anomalies(
    star: Star, weeks: int = 4, threshold: float = 5.0, until: date | None = None
) -> DataFrame:
    """Flag anomalies in each city's daily order count using a robust z-score.

    The baseline is the median for the same weekday over `weeks` weeks before and after, so one
    outlier has little effect on other days. Dates run from the city's first order to `until`
    (default: the last date in the date dimension), so missing trailing batches are also detected.

    `deviation` is scaled by the largest of the window's MAD-based standard deviation, Poisson noise
    and 10% of the baseline. If its magnitude exceeds `threshold`, `anomaly` is "dip" or "spike",
    which often indicates a missing or duplicated batch.
    """
    last_day = (
        F.lit(until) if until else star.members(DATE).agg(F.max("full_date")).scalar()
    )
    counts = count_orders_by(star, "city", "full_date").withColumn("last_day", last_day)
    daily = _fill_missing_days(
        counts.filter("full_date <= last_day"), "last_day", "total_orders"
    )
    weekday_window = (
        Window.partitionBy("city", F.dayofweek("full_date"))
        .orderBy("full_date")
        .rowsBetween(-weeks, weeks)
    )
    orders, expected, deviation = map(
        F.col, ("total_orders", "expected_orders", "deviation")
    )
    abs_deviations = F.transform("nearby", lambda x: F.abs(x - expected))
    scale = F.greatest(
        MAD_TO_SIGMA * _median(abs_deviations), F.sqrt(expected + 1), expected / 10
    )
    return (
        daily.withColumn("nearby", F.collect_list(orders).over(weekday_window))
        .withColumn("expected_orders", _median(F.col("nearby")))
        .withColumn("deviation", (orders - expected) / scale)
        .withColumn(
            "anomaly",
            F.when(deviation < -threshold, "dip").when(deviation > threshold, "spike"),
        )
        .drop("nearby")
    )


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose the quarter-over-quarter revenue change into price, volume and menu effects.

    A menu item is a (restaurant, dish) pair. Items sold in both quarters contribute a
    `price_effect` and a `volume_effect`, the latter at the previous quarter's mean price. `revenue`
    equals `previous_revenue` plus both effects and `new_item_revenue`, minus `lost_item_revenue`.
    Orders with a null price are excluded.

    Every quarter from the first sale to the last has a row, so consecutive rows reconcile. The
    first quarter has no baseline, so all its measures except `revenue` are null.
    """
    item_keys = ["restaurant_id", "dish_id"]
    priced_star = star.with_tables(
        fact_orders=star.facts.filter("price_inr IS NOT NULL")
    )
    sales = aggregate_by(
        priced_star.with_date_labels(quarter_start=F.trunc("full_date", "quarter")),
        ["quarter_start", *item_keys],
        orders=F.count("*"),
        paid=F.sum("price_inr"),
    )
    shifted_sales = sales.withColumn("quarter_start", F.add_months("quarter_start", 3))
    previous = shifted_sales.withColumnsRenamed(
        {"orders": "orders_before", "paid": "paid_before"}
    )
    at_prior_prices = F.col("orders") * safe_divide("paid_before", "orders_before")

    def sum_revenue(amount: Column | str) -> Column:
        return F.zeroifnull(F.sum(amount)).cast(REVENUE_TYPE)

    measures = ("orders", "paid", "orders_before", "paid_before")
    bridge = (
        sales.unionByName(previous, allowMissingColumns=True)
        .groupBy("quarter_start", *item_keys)
        .agg(*(F.max(measure).alias(measure) for measure in measures))
        .groupBy("quarter_start")
        .agg(
            sum_revenue("paid_before").alias("previous_revenue"),
            F.zeroifnull(F.sum(F.col("paid") - at_prior_prices)).alias("price_effect"),
            F.zeroifnull(F.sum(at_prior_prices - F.col("paid_before"))).alias(
                "volume_effect"
            ),
            sum_revenue(F.when(F.isnull("paid_before"), F.col("paid"))).alias(
                "new_item_revenue"
            ),
            sum_revenue(F.when(F.isnull("paid"), F.col("paid_before"))).alias(
                "lost_item_revenue"
            ),
            sum_revenue("paid").alias("revenue"),
        )
    )

    # The unpartitioned window has one row per quarter, ending with the quarter after the last sale.
    window = Window.orderBy("quarter_start")
    span_end = F.add_months(F.lead("quarter_start").over(window), -1)
    spans = bridge.withColumns(
        {"until": span_end, "number": F.row_number().over(window)}
    )
    quarters = F.posexplode(F.expr("sequence(quarter_start, until, INTERVAL 3 MONTHS)"))
    amount_columns = bridge.columns[1:]

    def fill_amount(name: str) -> Column:
        is_known = (F.col("number") > 1) | F.lit(name == "revenue")
        return F.when(F.col("later") > 0, 0).when(is_known, F.col(name)).alias(name)

    all_quarters = spans.select(
        quarters.alias("later", "quarter_start"), "number", *amount_columns
    )
    return all_quarters.select("quarter_start", *map(fill_amount, amount_columns))


def city_leader_changes(star: Star, n: int = 3) -> DataFrame:
    """Return the top `n` restaurants by orders per city and month, with their prior-month rank.

    `previous_rn` can exceed `n`, and is null if the restaurant had no orders in that city in the
    prior month.
    """
    group_keys = ["city", "month_start"]
    name_col = "restaurant_name"
    counts = materialize(
        count_orders_by(_with_month_start(star), *group_keys, name_col)
    )
    leaders = top_n_per_group(counts, group_keys, "total_orders", name_col, n)
    prior_counts = counts.withColumn("month_start", F.add_months("month_start", 1))
    prior_ranks = get_label_ranks(
        leaders, prior_counts, group_keys, "total_orders", name_col
    )
    joined = join_null_safe(
        leaders,
        prior_ranks.withColumnRenamed("rn", "previous_rn"),
        [*group_keys, name_col],
        "left",
    )
    return joined.select(*group_keys, "rn", name_col, "total_orders", "previous_rn")


def _fill_missing_days(df: DataFrame, end_date_col: str, *measures: str) -> DataFrame:
    """Fill each city's missing days with 0, up to the `end_date_col` value of its latest row."""
    next_date = F.lead("full_date").over(
        Window.partitionBy("city").orderBy("full_date")
    )
    spans = df.withColumn(
        "quiet_until", F.coalesce(F.date_sub(next_date, 1), end_date_col)
    )
    days = F.posexplode(F.sequence("full_date", "quiet_until")).alias(
        "days_after", "full_date"
    )
    filled = {
        name: F.zeroifnull(F.when(F.col("days_after") == 0, F.col(name)))
        for name in measures
    }
    return spans.select("city", days, *measures).withColumns(filled).drop("days_after")


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    size = F.size(values)
    return (ordered[F.shiftright(size - 1, 1)] + ordered[F.shiftright(size, 1)]) / 2


def _with_month_start(star: Star) -> Star:
    return star.with_date_labels(month_start=F.trunc("full_date", "month"))
