"""Ranking and top-N selection by score, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import fits_broadcast, join_null_safe
from orderstar.sources.scratch import materialize

GROUP_SALTS = 64


def sort_by_score_desc(scores: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Sort by `score_col` descending (nulls last), then by `label_col` ascending (nulls first)."""
    return scores.orderBy(F.desc(score_col), label_col)


def top_n_per_group(
    scores: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group in `sort_by_score_desc` order, with row number `rn`.

    Spark also applies the limit before the shuffle, so a group's task receives at most `n` rows
    from each input partition, regardless of group size.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), label_col)
    return scores.withColumn("rn", F.row_number().over(window)).filter(F.col("rn") <= n)


def top_n_dense_ranks_per_group(
    scores: DataFrame, group_cols: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Return all rows with one of their group's top `n` distinct scores, with dense rank `rnk`.

    Any number of rows can tie, so the window runs over distinct scores only.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col))
    top_scores = (
        scores.select(*group_cols, score_col)
        .distinct()
        .withColumn("rnk", F.row_number().over(window))
        .filter(F.col("rnk") <= n)
    )
    return join_null_safe(scores, top_scores, [*group_cols, score_col])


def get_label_ranks(
    labels: DataFrame,
    scores: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
) -> DataFrame:
    """Return the rank (`rn`) in `scores` of a few `labels` per group, with no top-N limit.

    Ranks are computed by counting the rows that sort at or before each label, which avoids a sort.
    The target rows are broadcast if they fit; otherwise the join is salted.
    """
    sort_key = F.struct(F.negative(score_col), label_col)
    targets = join_null_safe(
        scores,
        labels.select(*group_cols, label_col),
        [*group_cols, label_col],
        "left_semi",
    )
    targets = materialize(targets)
    all_sort_keys = scores.select(*group_cols, sort_key.alias("_rival"))
    if fits_broadcast(targets):
        pairs = join_null_safe(all_sort_keys, F.broadcast(targets), group_cols)
    else:
        salted = all_sort_keys.withColumn(
            "_salt", F.pmod(F.hash("_rival"), F.lit(GROUP_SALTS))
        )
        replicated = targets.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(GROUP_SALTS - 1)))
        )
        pairs = join_null_safe(salted, replicated, [*group_cols, "_salt"])
    at_or_before = pairs.filter(F.col("_rival") <= sort_key)
    return at_or_before.groupBy(*group_cols, label_col).agg(
        F.count("*").cast("int").alias("rn")
    )
