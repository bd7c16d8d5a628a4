"""Blocking keys for matching strings within edit distance 1, without pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.partitioning import repartition_by_hash


def one_edit_blocks(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per blocking key (`block`) of `text_col`.

    A block is a prefix and a suffix separated by at most one character. Two strings share a block
    if and only if they are equal or differ by one insertion, deletion or substitution. All strings
    in a block therefore match each other, and any of them can represent it. A string of length n
    belongs to 2n + 1 blocks, each identified by a 128-bit hash.
    """
    gap = F.col("_gap")
    prefix = F.substring(text_col, 1, F.shiftright(gap, 1))
    suffix = F.substr(F.col(text_col), F.shiftright(gap + 1, 1) + 1)
    block_key = F.struct(
        F.xxhash64(prefix, suffix), F.xxhash64(F.lit(1), suffix, prefix)
    )
    exploded = repartition_by_hash(df).withColumn(
        "_gap", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col)))
    )
    return exploded.withColumn("block", block_key).drop("_gap")
