"""Monthly row counts and partitioning. The number of months is bounded regardless of data size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.runtime.sizing import rows_per_split


def count_rows_by_month(df: DataFrame, month_col: str) -> dict[str, int]:
    """Return the row count for each month."""
    return dict(df.groupBy(month_col).count().collect())


def repartition_by_month(
    df: DataFrame, month_col: str, row_counts: Mapping[str, int], row_key: str
) -> DataFrame:
    """Repartition for writing, using one task for a small month and several for a large one.

    Each month is split in proportion to its share of ``row_counts``, which may be approximate.
    Adaptive query execution then coalesces and splits partitions to the advisory size.
    """
    split_size = rows_per_split(df.sparkSession, sum(row_counts.values()))
    split_counts = [max(count // split_size, 1) for count in row_counts.values()]
    splits_by_month = F.map_from_arrays(
        F.lit(list(row_counts)), F.lit(split_counts)
    ).cast("map<string,int>")
    salt = F.pmod(
        F.xxhash64(row_key), F.try_element_at(splits_by_month, F.col(month_col))
    )
    return (
        df.withColumn("_piece", salt)
        .hint("rebalance", month_col, "_piece")
        .drop("_piece")
    )
