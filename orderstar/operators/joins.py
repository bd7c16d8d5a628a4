"""Join helpers that broadcast tables after a size check and otherwise salt skewed keys."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import any_null
from orderstar.operators.partitioning import get_shuffle_partitions
from orderstar.sources.scratch import materialize

# A key is hot if it has more than this fraction of the rows, so there are fewer than 1,000 of them.
HOT_KEY_SHARE = 0.001
# Target salt buckets per partition. Many small buckets let hashing spread hot keys evenly.
SALTS_PER_PARTITION = 128

_EXACT_TYPES = ("int", "bigint", "decimal", "date")

JoinType = Literal["inner", "left"]


class Lookup(NamedTuple):
    """A lookup table that is unique on `keys`.

    For a computed table, `derived_from` is a stored table that gives a rough upper bound on its
    size. If that bound is too large to broadcast, the lookup is materialized to measure its size.

    `key_counts` is an optional stored table with the `count` of left-side rows per join key, used
    to detect hot keys. Approximate counts can leave some skew but never affect correctness.
    """

    table: DataFrame
    keys: Sequence[str]
    derived_from: DataFrame | None = None
    key_counts: DataFrame | None = None


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `table`, sized by its files, is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_lookups(df: DataFrame, *lookups: Lookup, how: JoinType = "inner") -> DataFrame:
    """Join each lookup table to `df`, handling skewed join keys.

    Small lookups are broadcast. Large ones use a salted shuffle join that spreads hot keys across
    partitions. Null keys never match. Every join key must be a column of the original `df`, which
    is scanned again for each large lookup without `key_counts`.
    """
    joined = df
    for lookup_df, keys, derived_from, key_counts in lookups:
        can_broadcast = fits_broadcast(
            lookup_df if derived_from is None else derived_from
        )
        if not can_broadcast and derived_from is not None:
            lookup_df = materialize(lookup_df)
            can_broadcast = fits_broadcast(lookup_df)
        if can_broadcast:
            joined = joined.join(F.broadcast(lookup_df), list(keys), how)
        else:
            counts = df.groupBy(*keys).count() if key_counts is None else key_counts
            joined = join_salted(joined, lookup_df, keys, counts, how)
    return joined


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: JoinType = "inner",
) -> DataFrame:
    """Join one lookup with salting and no broadcast check, for tables that grow with `df`."""
    keys, hot_keys = list(keys), _find_skewed_keys(key_counts, keys)
    # The salt must be deterministic so that task retries partition rows the same way. Hash the
    # exact numeric and date columns, plus the input partition id to spread duplicate rows.
    hash_cols = (
        column for column, dtype in df.dtypes if dtype.startswith(_EXACT_TYPES)
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *hash_cols)
    num_salts = F.coalesce("_salts", F.lit(1))
    salt = F.when(any_null(keys), row_hash).otherwise(F.pmod(row_hash, num_salts))
    salted = df.join(F.broadcast(hot_keys), keys, "left").withColumn("_salt", salt)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = lookup_df.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{name}`" for key, name in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large `existing` table by the keys of a small `batch` to avoid a full shuffle.

    The result contains every row that matches the batch on `keys`, and may contain others.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(existing) or not fits_broadcast(batch_keys):
        return existing
    return join_null_safe(
        existing, F.broadcast(batch_keys.distinct()), keys, "left_semi"
    )


def find_new_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct `keys` in `batch` that are not in `existing`, treating nulls as equal.

    Unlike `subtract`, this deduplicates both inputs map-side before a single shuffle.
    """
    existing_keys = prefilter_by_batch_keys(
        existing.select(*keys), batch, keys
    ).withColumn("_stored", F.lit(True))
    all_keys = existing_keys.union(batch.select(*keys, F.lit(False)))
    flagged_keys = all_keys.groupBy(*keys).agg(F.bool_or("_stored").alias("_stored"))
    return flagged_keys.filter("NOT _stored").drop("_stored")


def filter_new_rows(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return `batch` rows whose `key` is not in `existing`. The key must be unique and non-null."""
    return batch.join(
        prefilter_by_batch_keys(existing.select(key), batch, [key]), key, "left_anti"
    )


def _find_skewed_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, each with a salt count (`_salts`) proportional to its row count.

    The result is materialized so that both sides of the join see the same keys.
    """
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(counts)
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.filter(row_fraction > HOT_KEY_SHARE)
    return materialize(
        hot_keys.select(*keys, F.ceil(row_fraction * total_salts).alias("_salts"))
    )
