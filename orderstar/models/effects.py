"""An additive model that stores its parameters as tables to support high-cardinality factors.

A coefficient vector over every restaurant and dish would have to fit on one machine. Instead, each
factor's effects are a DataFrame: fitting is a grouped aggregation, and prediction is a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups
from orderstar.sources.scratch import materialize

# Pseudo-count of zero-effect rows added to each level, which shrinks rare levels towards zero.
PRIOR_ROWS = 0.5


@dataclass(frozen=True)
class EffectsModel:
    """Additive model: prediction = intercept + slope * covariate + one effect per factor."""

    covariate: str
    intercept: float
    slope: float
    effects: tuple[Lookup, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to `df`. Null and unseen levels have zero effect."""
        baseline = self.intercept + self.slope * F.col(self.covariate)
        effects = (
            F.zeroifnull(_effect_column(index)) for index in range(len(self.effects))
        )
        joined = join_lookups(df, *self.effects, how="left")
        return joined.select(*df.columns, sum(effects, baseline).alias("prediction"))


def fit_effects(
    df: DataFrame, target: Column, covariate: str, factors: Sequence[Sequence[str]]
) -> EffectsModel | None:
    """Fit a linear baseline, then fit each factor to the residuals. Return None if `df` is empty.

    A factor is a combination of columns. List coarse factors first, so that rare or unseen levels
    of finer factors fall back on them. `target` and `covariate` must not be null.
    """
    training = df.withColumn("_target", target)
    stats = training.agg(
        F.avg("_target"),
        F.avg(covariate),
        F.zeroifnull(F.regr_slope("_target", covariate)),
    )
    mean_target, mean_covariate, slope = stats.first()
    if mean_target is None:
        return None
    intercept = mean_target - slope * mean_covariate

    # The model is linear, so counts and means per combination of levels are sufficient statistics.
    factor_columns = dict.fromkeys(column for factor in factors for column in factor)
    groups = training.groupBy(*factor_columns).agg(
        F.count("*").alias("_rows"),
        F.avg("_target").alias("_target"),
        F.avg(covariate).alias(covariate),
    )
    groups = materialize(groups)
    effect = F.expr("sum(_rows * (_target - prediction))") / (
        F.sum("_rows") + PRIOR_ROWS
    )
    model = EffectsModel(covariate, intercept, slope, ())
    for index, factor in enumerate(factors):
        levels = (
            model.predict(groups)
            .groupBy(*factor)
            .agg(effect.alias(_effect_column(index)))
        )
        effects = (*model.effects, Lookup(materialize(levels.dropna()), factor))
        model = EffectsModel(covariate, intercept, slope, effects)
    return model


def _effect_column(index: int) -> str:
    return f"_effect_{index}"
