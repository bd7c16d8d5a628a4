"""Build and extend dimensions from flat orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import calendar_parts
from orderstar.functions.text import normalize_text, normalized_columns
from orderstar.operators.joins import join_null_safe, prefilter_by_batch_keys
from orderstar.operators.numbering import add_sequential_ids
from orderstar.quality.spellings import select_canonical_spellings
from orderstar.schema import DATE, TEXT_LIMITS, Dimension
from orderstar.star.model import Star


def build_dimension(
    orders: DataFrame,
    dimension: Dimension,
    set_aside: DataFrame | None = None,
    week_start: str = "sunday",
) -> DataFrame:
    """Build a dimension with one member per distinct natural key, with ids from 1 in key order.

    Labels are matched after normalization and stored in their canonical spelling. Null and empty
    strings are valid members, but a null date is not. `set_aside` is a subset of `orders`, with a
    `copies` count, that contributes to spelling frequencies but does not create members.
    """
    return build_dimension_with_counts(orders, dimension, set_aside, week_start).drop(
        "count"
    )


def build_dimension_with_counts(
    orders: DataFrame,
    dimension: Dimension,
    set_aside: DataFrame | None = None,
    week_start: str = "sunday",
) -> DataFrame:
    """Like `build_dimension`, but include each member's order `count` for detecting key skew."""
    return _assign_member_ids(
        _members(orders, dimension, set_aside), dimension, 0, week_start
    )


def build_new_members(
    star: Star, dimension: Dimension, orders: DataFrame, max_id: int
) -> DataFrame:
    """Build the members in `orders` missing from the star, with consecutive ids from `max_id + 1`.

    Keys that contain a null or a label exceeding its length limit are skipped.
    """

    def add_normalized_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "key", F.struct(*normalized_columns(dimension.natural_key))
        )

    candidates = _members(orders, dimension).drop("count").dropna()
    for column in dimension.text_columns:
        candidates = candidates.filter(F.length(column) <= TEXT_LIMITS[column])
    existing_keys = add_normalized_key(star.natural_keys(dimension)).select("key")
    filtered_keys = prefilter_by_batch_keys(
        existing_keys, add_normalized_key(orders), ["key"]
    )
    new_members = (
        add_normalized_key(candidates)
        .join(filtered_keys, "key", "left_anti")
        .drop("key")
    )
    return _assign_member_ids(new_members, dimension, max_id)


def _members(
    orders: DataFrame, dimension: Dimension, set_aside: DataFrame | None = None
) -> DataFrame:
    """Return the canonical natural keys with their `count`, scanning the key columns once."""
    key = dimension.natural_key
    counts = orders.groupBy(*key).agg(F.count("*").alias("row_count"))
    net_counts = (
        counts
        if set_aside is None
        else counts.union(set_aside.select(*key, -F.col("copies")))
    )
    grouped = normalize_text(net_counts, dimension.text_columns).groupBy(*key)
    members = grouped.agg(F.sum("row_count").alias("count")).filter("count > 0")
    for column in dimension.text_columns:
        spellings = select_canonical_spellings(counts, column).withColumnRenamed(
            "family", column
        )
        joined = join_null_safe(members, spellings, [column])
        members = joined.drop(column).withColumnRenamed("canonical", column)
    members = members.select(*key, "count")
    return members.dropna() if dimension == DATE else members


def _assign_member_ids(
    members: DataFrame, dimension: Dimension, max_id: int, week_start: str = "sunday"
) -> DataFrame:
    with_ids = add_sequential_ids(
        members, dimension.id_column, dimension.natural_key, max_id
    )
    if dimension != DATE:
        return with_ids
    dates = with_ids.withColumnRenamed("order_date", "full_date")
    return dates.withColumns(calendar_parts("full_date", week_start))
