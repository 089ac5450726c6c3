"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
uses two passes instead. The first counts values in narrow logarithmic buckets to locate each
target rank. The second counts the distinct values in those few buckets to find the value at that
rank. Both passes aggregate before the shuffle, so no task has to hold a whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.operators.joins import null_safe_join

# Buckets are 0.4% wide: amounts from 1 to 1e10 span at most 6,000 of them, and the bucket around
# a median of 5,000 holds at most 2,000 distinct amounts at cent precision.
BUCKETS_PER_LOG_UNIT = 256

QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}

Scale = Callable[[Column], Column]


def _bucket(value: Column) -> Column:
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)


def _rank_bounds(
    by: Sequence[str], order_by: str, offset: Column | int = 0
) -> dict[str, Column]:
    """Return the first and last zero-based rank of rows that each represent ``_count`` values."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_count = F.sum("_count").over(window) + offset
    return {"_first": cumulative_count - F.col("_count"), "_last": cumulative_count - 1}


def _interpolation_terms(
    value: Column, probability: float
) -> tuple[Column, Column, Column]:
    """Return aggregates for a quantile's lower value, upper value and upper-value weight."""
    position = (F.col("n") - 1) * float(probability)
    return (
        F.max(F.when(F.col("_first") <= position, value)),
        F.min(F.when(F.col("_last") >= position, value)),
        F.max(position % 1),
    )


def _find_quantile_buckets(
    values_df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the buckets containing a target rank (at most two per quantile) with group totals."""
    group_window = Window.partitionBy(*by)
    n = F.col("n")
    mean = F.col("total").cast("double") / n
    sum_of_squares = F.col("_count") * (
        F.col("_variance") + (F.col("_mean") - mean) ** 2
    )
    positions = F.transform(
        F.lit([float(p) for p in probabilities]), lambda p: (n - 1) * p
    )
    has_target_rank = F.exists(
        positions, lambda pos: (F.col("_first") - 1 < pos) & (pos < F.col("_last") + 1)
    )
    return (
        values_df.groupBy(*by, "_bucket")
        .agg(
            F.count("*").alias("_count"),
            F.sum("_value").alias("_sum"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
            F.avg(F.col("_value").cast("double")).alias("_mean"),
            F.var_pop("_value").alias("_variance"),
        )
        .withColumns(
            {
                **_rank_bounds(by, "_bucket"),
                "n": F.sum("_count").over(group_window),
                "total": F.sum("_sum").over(group_window),
                "minimum": F.min("_min").over(group_window),
                "maximum": F.max("_max").over(group_window),
            }
        )
        .withColumn("_squares", F.sum(sum_of_squares).over(group_window))
        .filter(has_target_rank)
        .select(
            *by, "_bucket", "_first", "n", "total", "minimum", "maximum", "_squares"
        )
    )


def summarize(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Compute ``n``, ``total``, ``minimum``, ``maximum``, ``stddev`` and quantiles per group.

    Null values are ignored. Each quantile is a struct of the two adjacent values and the weight
    of the upper one, which :func:`interpolate` converts to a number on any scale.

    Set ``few_groups`` if the grouping has a fixed domain, such as years or contract types. The
    target buckets are then broadcast and only their values are shuffled. Otherwise all values
    are counted first and then joined to the buckets.
    """
    values_df = (
        df.select(*by, F.col(value_col).alias("_value"))
        .filter(F.col("_value").isNotNull())
        .withColumn("_bucket", _bucket(F.col("_value")))
    )
    bucket_keys = [*by, "_bucket"]
    buckets_df = _find_quantile_buckets(values_df, by, list(quantiles.values()))
    count = F.count("*").alias("_count")
    if few_groups or not by:
        bucket_stats = [
            F.max(name).alias(name)
            for name in buckets_df.columns
            if name not in bucket_keys
        ]
        candidates_df = null_safe_join(values_df, F.broadcast(buckets_df), bucket_keys)
        counts_df = candidates_df.groupBy(*bucket_keys, "_value").agg(
            count, *bucket_stats
        )
    else:
        counts_df = null_safe_join(
            values_df.groupBy(*bucket_keys, "_value").agg(count),
            buckets_df,
            bucket_keys,
        )
    ranked_df = counts_df.withColumns(
        _rank_bounds(bucket_keys, "_value", offset=F.col("_first"))
    )

    def build_quantile_struct(probability: float) -> Column:
        low, high, weight = _interpolation_terms(F.col("_value"), probability)
        return F.struct(low.alias("low"), high.alias("high"), weight.alias("weight"))

    sum_of_squares = F.when(
        F.col("minimum") < F.col("maximum"), F.col("_squares")
    ).otherwise(0.0)
    return ranked_df.groupBy(*by).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        *[F.max(name).alias(name) for name in ("total", "minimum", "maximum")],
        F.max(F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1))).alias("stddev"),
        *[
            build_quantile_struct(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def interpolate(quantile: str) -> Column:
    """Interpolate a quantile struct from :func:`summarize` into a double of the same name."""
    low, high = (F.col(quantile)[bound].cast("double") for bound in ("low", "high"))
    return (low + (high - low) * F.col(quantile)["weight"]).alias(quantile)


def box_statistics(
    df: DataFrame, value_col: str, by: Sequence[str], scale: Scale = lambda value: value
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of the scaled values per group.

    ``by`` must have a fixed domain, and ``scale`` must preserve order. Whiskers end at the
    furthest values within 1.5 interquartile ranges of the box. ``raw_median`` is the median
    before scaling.
    """

    def interpolate_quartile(name: str) -> Column:
        # Weights are multiples of 0.25, so decimal fences are exact and values on them are inliers.
        low, high = (scale(F.col(name)[bound]) for bound in ("low", "high"))
        return (low + (high - low) * F.col(name)["weight"].cast("decimal(3,2)")).alias(
            name
        )

    quartiles_df = summarize(df, value_col, QUARTILES, by, few_groups=True).select(
        *by,
        *map(interpolate_quartile, QUARTILES),
        interpolate("mediana").alias("raw_median"),
    )
    scaled = scale(F.col(value_col))
    fence_margin = (F.col("q3") - F.col("q1")) * F.expr("1.5")
    is_inlier = scaled.between(F.col("q1") - fence_margin, F.col("q3") + fence_margin)
    return (
        null_safe_join(df.select(*by, value_col), F.broadcast(quartiles_df), by)
        .groupBy(*by)
        .agg(
            F.count(value_col).alias("n"),
            *[F.max(name).cast("double").alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, scaled)).cast("double").alias("whisker_low"),
            F.max(F.when(is_inlier, scaled)).cast("double").alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
            F.max("raw_median").alias("raw_median"),
        )
    )


def with_histogram_quantiles(
    histogram_df: DataFrame,
    value_col: str,
    count_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Add each group's exact quantiles to a histogram with a bounded number of values."""
    group_window = Window.partitionBy(*by)

    def compute_quantile(probability: float) -> Column:
        low, high, weight = (
            term.over(group_window)
            for term in _interpolation_terms(F.col(value_col), probability)
        )
        return low + (high - low) * weight

    return (
        histogram_df.withColumn("_count", F.col(count_col))
        .withColumns(
            {**_rank_bounds(by, value_col), "n": F.sum("_count").over(group_window)}
        )
        .select(
            *histogram_df.columns,
            *[compute_quantile(p).alias(name) for name, p in quantiles.items()],
        )
    )
