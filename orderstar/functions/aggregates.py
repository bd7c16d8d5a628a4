"""Aggregates and ratios that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mode(value: str, weight: str) -> Column:
    """Aggregate to the non-null `value` with the highest `weight`, taking the smallest on ties."""
    return F.min_by(
        value, F.when(F.isnotnull(value), F.struct(F.negative(weight), value))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    numerator_col = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator_col.cast("double"), denominator)


def exact_mean_rating(rating_sum: Column | str, rated_orders: Column | str) -> Column:
    """Return the mean rating, rounded half-up to six decimal places.

    Spark's `avg` divides low-precision decimals in floating point, which can round a tie in the
    last digit incorrectly.
    """
    return F.try_divide(rating_sum, rated_orders).cast("decimal(8,6)")
