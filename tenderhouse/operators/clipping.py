"""Sigma clipping: remove outliers and recompute statistics until convergence.

A group's retained values always form an interval, so no row is ever rewritten. Each iteration runs
one aggregation over the distinct values and narrows the interval of each unconverged group.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize_with_metrics, staged

# Prevents floating-point error from clipping a value that is exactly on the boundary.
TOLERANCE = 1e-12


def _compute_moments(value_counts: DataFrame) -> DataFrame:
    """Compute mean and stddev per group, centred on its previous ``mean`` to preserve precision."""
    weight, x = F.col("count"), F.col("x")
    offset = x - F.col("mean")
    shift = F.sum(weight * offset) / F.sum(weight)
    variance = F.sum(weight * offset * offset) / F.sum(weight) - shift * shift
    has_variance = F.min(x) < F.max(x)
    return value_counts.groupBy("_group").agg(
        F.coalesce(F.max("n"), F.sum(weight)).alias("n"),
        F.sum(weight).alias("kept"),
        F.when(has_variance, F.max("mean") + shift).otherwise(F.min(x)).alias("mean"),
        F.when(has_variance, F.sqrt(F.greatest(variance, F.lit(0.0))))
        .otherwise(0.0)
        .alias("stddev"),
        F.min(x).alias("least"),
        F.max(x).alias("greatest"),
    )


def sigma_clip(
    df: DataFrame, value: Column, group_cols: Sequence[str], sigmas: float
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their group's mean.

    Returns one row per group with the initial row count ``n``, the number of rows ``kept``, their
    ``mean`` and population ``stddev``, and the number of ``iterations`` that removed a row.
    """

    def in_bounds(x: Column) -> Column:
        return F.abs(x - F.col("mean")) <= sigmas * F.col("stddev") + TOLERANCE

    has_converged = (F.col("stddev") == 0) | (
        in_bounds(F.col("least")) & in_bounds(F.col("greatest"))
    )
    is_inlier = F.col("x").between(F.col("least"), F.col("greatest")) & in_bounds(
        F.col("x")
    )
    value_counts = df.groupBy(
        F.struct(*group_cols).alias("_group"), value.cast("double").alias("x")
    ).count()

    converged_dfs = []
    with staged(value_counts.filter(F.col("x").isNotNull())) as values:
        remaining = values.withColumns(
            {"mean": F.lit(0.0), "n": F.lit(None).cast("bigint")}
        )
        for iteration in count():
            stats, metrics = materialize_with_metrics(
                _compute_moments(remaining), open=F.count_if(~has_converged)
            )
            converged_dfs.append(
                stats.filter(has_converged).withColumn("iterations", F.lit(iteration))
            )
            if not metrics["open"]:
                break
            remaining = lookup_join(
                values, stats.filter(~has_converged), ["_group"], "inner"
            ).filter(is_inlier)
    return union(converged_dfs).select(
        "_group.*", "n", "kept", "mean", "stddev", "iterations"
    )
