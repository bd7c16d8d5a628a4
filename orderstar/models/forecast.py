"""Forecast each city's daily orders from its recent level, trend and weekly seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.sources.scratch import materialize
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by

# Pseudo-count of orders that shrinks a city's trend and seasonality towards the national values.
PRIOR_ORDERS = 2000
# Lower bound on the trend line, as a fraction of the weighted mean, however steep the decline.
MIN_GROWTH = 0.1


def forecast_city_orders(
    star: Star, start_date: date, days: int = 28, half_life_weeks: float = 8
) -> DataFrame:
    """Forecast daily orders per city for `days` days from `start_date`.

    Returns (`city`, `full_date`, `actual_orders`, `forecast_orders`). The forecast uses all orders
    before `start_date`, and only those, and covers every city with such history. A linear trend
    fitted to a city's weekly totals gives each future week's total, which is split by the city's
    weekday shares. Weekly weights decay exponentially with a half-life of `half_life_weeks`.
    """
    counts = count_orders_by(star, "city", "full_date").filter("city IS NOT NULL")
    daily = materialize(
        counts.withColumn("day", F.datediff("full_date", F.lit(start_date)))
    )
    history = daily.filter("day < 0")
    history_days = -(history.agg(F.min("day")).first()[0] or 0)
    weights = _WeekWeights(history_days, half_life_weeks)

    growth = F.greatest(1 + F.col("trend") * weights.lateness(), F.lit(MIN_GROWTH))
    forecast = F.col("weekly_orders") * growth * F.get("weekday_shares", _weekday())
    return (
        _build_demand_profiles(history, weights)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .join(daily.filter("day >= 0"), ["city", "day"], "left")
        .select(
            "city",
            F.date_add(F.lit(start_date), "day").alias("full_date"),
            F.zeroifnull("total_orders").alias("actual_orders"),
            forecast.alias("forecast_orders"),
        )
    )


class _WeekWeights:
    """Exponential decay weights for the weeks of history. The oldest week may be partial."""

    def __init__(self, history_days: int, half_life_weeks: float):
        self._decay = 0.5 ** (1 / half_life_weeks)
        weeks = np.arange(-max(history_days, 7), 0) // 7
        weights = self._decay ** -(weeks + 1.0) / 7
        self.total = float(weights.sum())
        self._middle = float(np.average(weeks, weights=weights))
        self.variance = float(np.average((weeks - self._middle) ** 2, weights=weights))

    def weight(self) -> Column:
        """Return the weight of each `day`'s week. The latest week of history has weight 1."""
        return F.pow(F.lit(self._decay), -(F.floor(F.col("day") / 7) + 1))

    def lateness(self) -> Column:
        """Return each `day`'s week index, centered on the weighted mean week of the history."""
        return F.floor(F.col("day") / 7) - self._middle


def _build_demand_profiles(history: DataFrame, weights: _WeekWeights) -> DataFrame:
    """Return mean `weekly_orders`, relative weekly `trend` and seven `weekday_shares` per city."""
    weighted = F.col("total_orders") * weights.weight()
    by_weekday = {
        f"weekday_{k}": F.when(_weekday() == k, weighted).otherwise(0) for k in range(7)
    }
    terms = {
        "orders": weighted,
        "lateness": weighted * weights.lateness(),
        **by_weekday,
    }
    sums = [F.sum(term).alias(name) for name, term in terms.items()]
    national_totals = history.agg(*sums).first()

    def smoothed_mean(name: str) -> Column:
        prior = (
            national_totals[name] / national_totals.orders
            if national_totals.orders
            else 0.0
        )
        return (F.col(name) + PRIOR_ORDERS * prior) / (F.col("orders") + PRIOR_ORDERS)

    # Least squares: slope / level is the mean centered week index divided by the week variance.
    # With barely a week of history, the variance is too small to estimate a slope.
    trend = (
        smoothed_mean("lateness") / weights.variance
        if weights.variance > 0.2
        else F.lit(0.0)
    )
    city_totals = history.groupBy("city").agg(*sums)
    return city_totals.select(
        "city",
        (F.col("orders") / weights.total).alias("weekly_orders"),
        trend.alias("trend"),
        F.array(*map(smoothed_mean, by_weekday)).alias("weekday_shares"),
    )


def _weekday() -> Column:
    return F.pmod("day", F.lit(7))
