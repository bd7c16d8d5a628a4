"""Read-only data quality checks for flat orders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import any_blank, has_null_key, oversize_checks
from orderstar.functions.text import normalize_text, is_blank
from orderstar.schema import KEY_COLUMNS, MEASURE_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS

WHOLE_ROW = "*"

# Abbreviated column names used in the null report.
SHORT_NAMES = {
    "restaurant_name": "restaurant",
    "dish_name": "dish",
    "price_inr": "price",
}


def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] = ()) -> DataFrame:
    """Return `n` arbitrary rows, or the first `n` sorted by `order_by` if given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def null_counts(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Return one row with a `null_<column>` count per column. Counts are null for empty input."""
    return df.agg(
        *(
            F.sum(F.isnull(column).cast("int")).alias(
                f"null_{SHORT_NAMES.get(column, column)}"
            )
            for column in columns
        )
    )


def blank_rows(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return rows where any of `columns` is empty or only spaces. Nulls do not count as blank."""
    return df.filter(any_blank(columns))


def type_violations(orders: DataFrame) -> DataFrame:
    """Count the values per `column_name` that exceed the star schema's length or range limits."""
    checks = {("type", column): check for column, check in oversize_checks().items()}
    return count_violations(orders, checks).drop("check_name")


def count_missing_measures(orders: DataFrame) -> DataFrame:
    """Count the nulls in each measure column."""
    return count_violations(
        orders, {("null", name): F.isnull(name) for name in MEASURE_COLUMNS}
    )


def count_missing_keys(orders: DataFrame) -> DataFrame:
    """Count nulls per key column, blanks per text column, and rows containing any blank."""
    checks = {
        **{("null", column): F.isnull(column) for column in KEY_COLUMNS},
        **{("blank", column): is_blank(column) for column in TEXT_COLUMNS},
        ("blank_rows", WHOLE_ROW): any_blank(),
    }
    return count_violations(orders, checks)


def count_violations(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return (`check_name`, `column_name`, `violations`) for each check, including zero counts.

    A check is either a predicate that is true for invalid rows or a per-row violation count.
    """
    result_structs = (
        F.struct(
            F.lit(check_name).alias("check_name"),
            F.lit(column_name).alias("column_name"),
            F.zeroifnull(F.sum(check.cast("bigint"))).alias("violations"),
        )
        for (check_name, column_name), check in checks.items()
    )
    return df.agg(F.array(*result_structs).alias("findings")).select(
        F.inline("findings")
    )


def conflicting_orders(orders: DataFrame) -> DataFrame:
    """Find orders with the same date and normalized labels but multiple `versions` of the measures.

    Deduplication keeps every version, so these orders may be counted more than once.
    """
    versions = normalize_text(
        orders.filter(~has_null_key()).select(*ORDER_COLUMNS)
    ).distinct()
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("versions"),
            F.min("price_inr").alias("min_price"),
            F.max("price_inr").alias("max_price"),
        )
        .filter("versions > 1")
    )
