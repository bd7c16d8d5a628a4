"""Exact quantiles per group, without sorting a group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import join_null_safe

# With two decimal places, a band of this width has at most 100,000 distinct values.
BAND_WIDTH = 1000


def exact_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's total count n and, per named quantile q, the value at rank ceil(q * n).

    `histogram` has one row per group and distinct non-null value, with its frequency in
    `count_col`. Values are bucketed into bands, and cumulative counts are computed separately
    within and across bands, which bounds the size of both windows.
    """
    banded = histogram.withColumn(
        "_band", F.floor(F.col(value_col).cast("double") / BAND_WIDTH)
    )
    band_counts = banded.groupBy(*group_cols, "_band").agg(
        F.sum(count_col).alias("_in_band")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = band_counts.select(
        *group_cols,
        "_band",
        (
            F.sum("_in_band").over(group_window.orderBy("_band")) - F.col("_in_band")
        ).alias("_below"),
        F.sum("_in_band").over(group_window).alias("_total"),
    )
    band_cumsum = F.sum(count_col).over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    ranked = join_null_safe(banded, offsets, [*group_cols, "_band"]).withColumn(
        "_last_place", F.col("_below") + band_cumsum
    )

    def quantile(q: float) -> Column:
        reaches_rank = F.col("_last_place") >= F.col("_total") * Decimal(str(q))
        return F.min(F.when(reaches_rank, F.col(value_col)))

    quantile_exprs = (quantile(q).alias(name) for name, q in quantiles.items())
    return ranked.groupBy(*group_cols).agg(
        F.sum(count_col).alias(count_col), *quantile_exprs
    )
