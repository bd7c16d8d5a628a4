"""Detection and revenue reconciliation of orders excluded from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import (
    NULL_KEY,
    UNFIT,
    any_blank,
    has_null_key,
    rejection_reason,
)
from orderstar.functions.text import normalized_columns
from orderstar.operators.partitioning import compact_partitions
from orderstar.quality.cleaning import deduplicate
from orderstar.quality.spellings import apply_spelling_map, find_spelling_variants
from orderstar.schema import KEY_COLUMNS, ORDER_COLUMNS, REVENUE_TYPE
from orderstar.sources.scratch import materialize


def rejected_rows(orders: DataFrame) -> DataFrame:
    """Return cleaned orders with a null date or label. `null_keys` lists the null columns."""
    null_key_rows = materialize(compact_partitions(orders.filter(has_null_key())))
    rejected = deduplicate(
        apply_spelling_map(null_key_rows, materialize(find_spelling_variants(orders)))
    )
    null_keys = F.concat_ws(
        ",", *(F.when(F.isnull(column), column) for column in KEY_COLUMNS)
    )
    return rejected.withColumn("null_keys", null_keys)


def materialize_invalid_rows(orders: DataFrame) -> DataFrame:
    """Materialize the small subset of rows that contain a blank or cannot be loaded as facts.

    Checks that only need these rows can then share a single scan of `orders`.
    """
    return materialize(
        compact_partitions(orders.filter(any_blank() | rejection_reason().isNotNull()))
    )


def get_unloadable_rows(orders: DataFrame) -> DataFrame:
    """Return rows that cannot be loaded as facts, unchanged, with their rejection `reason`."""
    return orders.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def get_unloadable_orders(orders: DataFrame) -> DataFrame:
    """Return one original row per distinct unloadable order, with its row count in `copies`."""
    unloadable = get_unloadable_rows(orders).withColumn(
        "delivered", F.struct(*ORDER_COLUMNS, "reason")
    )
    deduplicated = unloadable.groupBy(*normalized_columns(ORDER_COLUMNS)).agg(
        F.min("delivered").alias("delivered"), F.count("*").alias("copies")
    )
    return deduplicated.select("delivered.*", "copies")


def load_reconciliation(orders: DataFrame) -> DataFrame:
    """Break down monthly raw row counts into duplicate, oversized, rejected and loaded rows.

    Undated orders are grouped into one row. Revenue uses the same price rounding as the fact table.
    """
    deduplicated = orders.groupBy(*normalized_columns(ORDER_COLUMNS)).agg(
        F.count("*").alias("copies")
    )
    reason = F.col("reason")
    is_rejected = reason == NULL_KEY
    is_loaded = reason.isNull()
    return (
        deduplicated.withColumn("reason", rejection_reason())
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            (F.sum("copies") - F.count("*")).alias("duplicate_rows"),
            F.count_if(reason == UNFIT).alias("unfit_rows"),
            F.count_if(is_rejected).alias("rejected_rows"),
            F.count_if(is_loaded).alias("loaded_rows"),
            _sum_revenue_where(is_rejected).alias("rejected_revenue"),
            _sum_revenue_where(is_loaded).alias("loaded_revenue"),
        )
    )


def _sum_revenue_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.round("price_inr", 2)))).cast(
        REVENUE_TYPE
    )
