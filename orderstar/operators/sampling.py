"""Exact-size stratified sampling (Meng, "Scalable Simple Random Sampling", ICML 2013)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups
from orderstar.sources.scratch import materialize

# A stratum's true cutoff falls outside the thresholds with probability below exp(-CONFIDENCE).
CONFIDENCE = 60.0


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_col: str,
    sample_size: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample `min(sample_size(n), n)` rows from each stratum of n rows and add `stratum_rows`.

    Each row gets a pseudorandom key from its unique id and the seed. The lowest keys are selected,
    so the sample is independent of partitioning. During the scan, keys well below the expected
    cutoff are accepted and those well above it are rejected. Only the remaining
    O(sqrt(sample size)) rows are ranked.
    """
    keyed = df.withColumn("_stratum", F.struct(*strata_cols))
    sizes = keyed.groupBy("_stratum").agg(F.count("*").alias("stratum_rows"))
    thresholds = materialize(
        sizes.withColumns(_sampling_thresholds(F.col("stratum_rows"), sample_size))
    )

    random_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / 2.0**53
    with_random_key = join_lookups(keyed, Lookup(thresholds, ["_stratum"])).withColumn(
        "_draw", random_key
    )
    candidates = materialize(with_random_key.filter("_draw < _reject_from"))

    is_accepted = F.col("_draw") < F.col("_accept_below")
    accepted_counts = candidates.groupBy("_stratum").agg(
        F.count_if(is_accepted).alias("_taken")
    )
    window = Window.partitionBy("_stratum").orderBy("_draw", id_col)
    accepted_by_rank = (
        candidates.filter(~is_accepted)
        .join(accepted_counts, "_stratum")
        .withColumn("_place", F.col("_taken") + F.row_number().over(window))
        .filter("_place <= _wanted")
    )
    columns = [*df.columns, "stratum_rows"]
    return (
        candidates.filter(is_accepted)
        .select(columns)
        .union(accepted_by_rank.select(columns))
    )


def _sampling_thresholds(
    stratum_size: Column, sample_size: Callable[[Column], Column]
) -> dict[str, Column]:
    target_size = F.least(sample_size(stratum_size), stratum_size)
    rate = target_size / stratum_size
    reject_margin = CONFIDENCE / stratum_size
    accept_margin = reject_margin * 2 / 3
    return {
        "_wanted": target_size,
        "_accept_below": rate
        + accept_margin
        - F.sqrt(accept_margin * accept_margin + 3 * accept_margin * rate),
        "_reject_from": rate
        + reject_margin
        + F.sqrt(reject_margin * reject_margin + 2 * reject_margin * rate),
    }
