"""Consecutive global row numbers and running totals without a single-partition window.

Each task numbers its own partition. As in `RDD.zipWithIndex`, one aggregate per partition is
collected to the driver to compute partition offsets; the rows themselves stay distributed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderstar.operators.partitioning import bounded_tasks
from orderstar.sources.scratch import materialize

# `monotonically_increasing_id` stores the 0-based row index within a partition in its low 33 bits.
_ROWS_PER_TASK = 2**33


def add_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str] = (), after: int = 0
) -> DataFrame:
    """Prepend `id_col` to `df`, with consecutive ids starting at `after + 1`.

    The ids are deterministic if `order_by` has no ties. Without `order_by`, there is no shuffle and
    the assignment is arbitrary, but stable once this function returns.
    """
    indexed = _materialize_with_positions(df, order_by)
    return indexed.select(
        (_global_row_number(indexed) + after).alias(id_col), *df.columns
    )


def with_running_total(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank`, and the `running_total` and `grand_total` of `value_col`.

    `value_col` must not contain nulls.
    """
    indexed = _materialize_with_positions(df, order_by)
    offset, total = _partition_offset_and_total(indexed, F.sum(value_col))
    partition_cumsum = F.sum(value_col).over(
        Window.partitionBy("_slice").orderBy("_position")
    )
    return indexed.select(
        *df.columns,
        _global_row_number(indexed).alias("rank"),
        (offset + partition_cumsum).alias("running_total"),
        total.alias("grand_total"),
    )


def _materialize_with_positions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize `df` with each row's partition id and position within that partition.

    Range boundaries are sampled and task retries can reorder rows, so the partition sizes and the
    rows must come from the same evaluation. That evaluation includes upstream transformations such
    as `distinct`, so the task sizing applies to them too.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    position = F.monotonically_increasing_id() % _ROWS_PER_TASK + 1
    index_cols = {"_slice": F.spark_partition_id(), "_position": position}
    with bounded_tasks(df):
        return materialize(ordered.withColumns(index_cols))


def _global_row_number(indexed: DataFrame) -> Column:
    offset, _ = _partition_offset_and_total(indexed, F.count("*"))
    return offset + F.col("_position")


def _partition_offset_and_total(
    indexed: DataFrame, agg_expr: Column
) -> tuple[Column, Column]:
    """Return the sum of `agg_expr` over the preceding partitions and over all partitions."""
    partition_stats = indexed.groupBy("_slice").agg(agg_expr.alias("amount"))
    partition_totals = dict(partition_stats.collect())
    partition_ids = range(max(partition_totals, default=0) + 1)
    prefix_sums = accumulate(
        (partition_totals.get(i, 0) for i in partition_ids), initial=0
    )
    # Pass the offsets as one string, since a list literal costs one JVM call per element.
    array_type = ArrayType(partition_stats.schema["amount"].dataType)
    offsets = F.split(F.lit(" ".join(map(str, prefix_sums))), " ").cast(array_type)
    return F.get(offsets, "_slice"), F.get(offsets, len(partition_ids))
