"""Top-N selection, deduplication and global row numbering for tables too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.scratch import materialize

Order = Sequence[Column | str]

# Broadcast partition offsets up to this size, enough for about a million range partitions.
OFFSET_BYTES = 16 * 1024 * 1024


def top_n(
    df: DataFrame, n: int, order_by: Order, rank_col: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``rank_col`` if given. Each task emits up to ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return (
        top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
        if rank_col
        else top_df
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[Column | str], n: int, order_by: Order, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so a skewed
    group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, by: Sequence[Column | str], order_by: Order
) -> DataFrame:
    """Keep the first row per key by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_n_per_group(df, by, 1, order_by, "_position").drop("_position")


def _exclusive_prefix_sum(value_col: str, order_by: Order) -> Column:
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def with_sequential_id(
    df: DataFrame, id_col: str, order_by: Order, after: int = 0
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``. ``order_by`` must have no ties.

    Rows are shuffled once into range partitions that are sorted, numbered and materialized in
    parallel, then offset by the preceding row count. The result is clustered by ``order_by``.
    """
    # The generated id holds the partition id in its upper bits and the row index in the lower 33.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_id", 33))

    # One row per shuffle partition.
    counts_df = partitioned_df.groupBy("_range").count()
    offsets_df = counts_df.select(
        "_range", _exclusive_prefix_sum("count", ["_range"]).alias("_offset")
    )
    sequential_id = F.col("_offset") + F.col("_id") % (1 << 33) + (after + 1)
    joined_df = lookup_join(
        partitioned_df, offsets_df, ["_range"], "inner", "_id", OFFSET_BYTES
    )
    return joined_df.select(*df.columns, sequential_id.alias(id_col))


def with_running_total(df: DataFrame, value_col: str, order_by: Order) -> DataFrame:
    """Add ``rank``, ``running_total`` and ``grand_total``. ``order_by`` must have no ties.

    Each range partition computes its own running total, which is then offset by the totals of
    the preceding partitions. The partitions are materialized first because Spark resamples the
    range boundaries on every execution.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    # One row per shuffle partition.
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.sum(value_col).alias("amount"))
        .select(
            "_range",
            _exclusive_prefix_sum("rows", ["_range"]).alias("_rows_before"),
            _exclusive_prefix_sum("amount", ["_range"]).alias("_amount_before"),
            F.sum("amount").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("_amount_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
