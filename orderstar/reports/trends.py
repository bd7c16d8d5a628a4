"""Orders and revenue over time. Periods without orders are omitted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import weekday_number
from orderstar.star.model import Star
from orderstar.star.totals import count_orders_by, sum_revenue_by


def monthly_orders(star: Star) -> DataFrame:
    """Count orders per month, in chronological order."""
    return count_orders_by(star, "year", "month", "month_name").orderBy("year", "month")


def quarterly_orders(star: Star) -> DataFrame:
    """Count orders per quarter, in chronological order."""
    return count_orders_by(star, "year", "quarter").orderBy("year", "quarter")


def yearly_orders(star: Star) -> DataFrame:
    """Count orders per year, in chronological order."""
    return count_orders_by(star, "year").orderBy("year")


def orders_by_weekday(star: Star, week_start: str = "sunday") -> DataFrame:
    """Count orders per day of the week across all years, starting with `week_start`."""
    star = star.with_date_labels(
        day_name=F.date_format("full_date", "EEEE"),
        weekday=weekday_number("full_date", week_start),
    )
    return (
        count_orders_by(star, "weekday", "day_name").orderBy("weekday").drop("weekday")
    )


def running_revenue(star: Star) -> DataFrame:
    """Return monthly revenue and its running total, in chronological order."""
    return with_running_revenue(sum_revenue_by(star, "year", "month", "month_name"))


def with_running_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add `running_total_revenue` to monthly revenue. It ignores nulls and does not reset yearly.

    The unpartitioned window is safe because the input has only one row per month.
    """
    running_total = F.sum("total_revenue").over(Window.orderBy("year", "month"))
    return monthly_df.withColumn("running_total_revenue", running_total).orderBy(
        "year", "month"
    )
