"""Row-level validation rules for loading denormalized orders into the fact table."""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.text import is_blank
from orderstar.schema import KEY_COLUMNS, MEASURE_TYPES, TEXT_COLUMNS, TEXT_LIMITS

UNFIT = "unfit"
NULL_KEY = "null_key"

# Exclusive bounds per measure: values at or beyond them overflow its type when rounded half-up.
OVERFLOW_BOUNDS = {
    "price_inr": (Decimal("-99999999.995"), Decimal("99999999.995")),
    "rating": (Decimal("-99.995"), Decimal("99.995")),
    "rating_count": (-(2**31) - 1, 2**31),
}


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of `columns` is null."""
    return reduce(or_, map(F.isnull, columns))


def any_blank(columns: Iterable[str] = TEXT_COLUMNS) -> Column:
    """Return true if any of `columns` is empty or contains only spaces."""
    return reduce(or_, map(is_blank, columns))


def has_null_key() -> Column:
    """Return true if a natural key (the date or a label) is null, so a dimension lookup fails."""
    return any_null(KEY_COLUMNS)


def oversize_checks() -> dict[str, Column]:
    """Return per-column predicates for values exceeding the schema's length or range limits."""
    length_checks = {
        column: F.expr(f"length(rtrim({column})) > {limit}")
        for column, limit in TEXT_LIMITS.items()
    }
    return length_checks | _overflow_checks()


def measures_in_range() -> Column:
    """Return true if no measure overflows its target type. Nulls count as in range."""
    return ~reduce(or_, _overflow_checks().values()).eqNullSafe(True)


def rejection_reason() -> Column:
    """Return `UNFIT` or `NULL_KEY`, in that order of precedence, or null for a valid order."""
    return F.when(reduce(or_, oversize_checks().values()), UNFIT).when(
        has_null_key(), NULL_KEY
    )


def is_loadable() -> Column:
    """Return true if the order fits the star schema's types and has no null keys."""
    return rejection_reason().isNull()


def cast_measures() -> dict[str, Column]:
    """Return expressions that cast in-range measures to their target types, rounding half-up."""
    return {
        column: F.col(column).cast(data_type)
        for column, data_type in MEASURE_TYPES.items()
    }


def _overflow_checks() -> dict[str, Column]:
    return {
        column: F.expr(f"{column} <= {low} OR {column} >= {high}")
        for column, (low, high) in OVERFLOW_BOUNDS.items()
    }
