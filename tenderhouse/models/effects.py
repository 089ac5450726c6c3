"""An additive model for high-cardinality categorical features.

The prediction is the training mean plus one effect per feature. Features are fitted sequentially,
each on the residuals of the previous ones. An effect is its group's mean residual, shrunk towards
zero by empirical Bayes. It is close to zero for a small group, or for a feature whose groups
differ only by sampling noise. Effects are stored as DataFrames and fitted with aggregations and
joins, so the model stays distributed and supports millions of levels per feature.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.scratch import materialize_with_metrics


def _level(feature: str) -> Column:
    """Hash a feature value into a compact join key, treating null as its own level."""
    return F.xxhash64(feature)


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model. ``mean`` is ``None`` if there was no training data."""

    mean: float | None
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str, row_key: str) -> DataFrame:
        """Add the prediction as ``output_col``. Levels unseen in training have zero effect."""
        scored = df.withColumn(output_col, F.lit(self.mean).cast("double"))
        for feature, effects in self.effects.items():
            keyed = scored.withColumn("_level", _level(feature))
            scored = (
                lookup_join(keyed, effects, ["_level"], row_key=row_key)
                .withColumn(output_col, F.col(output_col) + null_to_zero("_effect"))
                .drop("_level", "_effect")
            )
        return scored


def fit_effects(
    df: DataFrame, target: Column, features: Sequence[str], row_key: str
) -> EffectsModel:
    """Fit a model of ``target``. List coarse features first, so that fine ones only refine them.

    Each feature takes one pass over a few columns and shuffles one row per level per task.
    """
    df = df.select(row_key, *features, target.cast("double").alias("_target"))
    model = EffectsModel(df.agg(F.avg("_target")).first()[0])
    if model.mean is None:
        return model
    for feature in features:
        effects = _fit_feature(model.predict(df, "_fitted", row_key), feature)
        if effects is not None:
            model = EffectsModel(model.mean, {**model.effects, feature: effects})
    return model


def _fit_feature(df: DataFrame, feature: str) -> DataFrame | None:
    """Return the shrunken effects of one feature, or ``None`` if it explains no variance."""
    residual = F.col("_target") - F.col("_fitted")
    group_stats, prior_weight = estimate_shrinkage(
        df.groupBy(_level(feature).alias("_level")).agg(
            F.count("*").alias("n"),
            F.sum(residual).alias("residual"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    effect = F.col("residual") / (F.col("n") + prior_weight)
    return (
        None
        if prior_weight == math.inf
        else group_stats.select("_level", effect.alias("_effect"))
    )


def estimate_shrinkage(group_stats: DataFrame) -> tuple[DataFrame, float]:
    """Return the materialized ``group_stats`` and the empirical Bayes prior weight.

    Each input row holds a group's size ``n``, sum of residuals ``residual`` and sum of squared
    residuals ``squares``. The prior weight is the group size at which a group's own mean gets
    half the weight. It is the ratio of within-group to between-group variance from a one-way
    ANOVA, and is infinite if the groups differ only by sampling noise.
    """
    n = F.col("n")
    group_stats, metrics = materialize_with_metrics(
        group_stats,
        groups=F.count("*"),
        rows=F.sum(n),
        squared_sizes=F.sum(n**2),
        total=F.sum("squares"),
        between=F.sum(F.col("residual") ** 2 / n),
    )
    if not 1 < metrics["groups"] < metrics["rows"]:
        return group_stats, math.inf
    within_var = max(metrics["total"] - metrics["between"], 0) / (
        metrics["rows"] - metrics["groups"]
    )
    effective_rows = metrics["rows"] - metrics["squared_sizes"] / metrics["rows"]
    between_var = (
        metrics["between"] - (metrics["groups"] - 1) * within_var
    ) / effective_rows
    return group_stats, within_var / between_var if between_var > 0 else math.inf
