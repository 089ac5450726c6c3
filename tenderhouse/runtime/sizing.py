"""DataFrame size estimation and partition sizing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each split of a skewed group is a quarter of a shuffle partition, subject to a minimum row count.
SPLITS_PER_PARTITION = 4
MIN_SPLIT_ROWS = 1_000

ROW_GROUP_BYTES = 128 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes.

    File scans use the actual file size, while aggregations and joins tend to be overestimated.
    Rows added by ``explode`` are not counted, so materialize an exploded DataFrame first.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ahead of expensive work if the input would leave at least half the cores idle.

    A Parquet row group is read by one task and can decompress to a gigabyte of JSON. Large
    inputs are returned unchanged; for smaller ones, non-empty partitions are counted first.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= num_cores * ROW_GROUP_BYTES:
        return df
    # The lower 33 bits of monotonically_increasing_id are zero for each partition's first row.
    non_empty_partitions = df.filter(
        F.monotonically_increasing_id() % (1 << 33) == 0
    ).count()
    return (
        df.repartition(num_cores, partition_key)
        if non_empty_partitions <= num_cores / 2
        else df
    )


def rows_per_split(spark: SparkSession, row_count: int) -> int:
    """Return a split size in rows that keeps hash-partitioned shuffles roughly balanced."""
    return max(
        row_count // (SPLITS_PER_PARTITION * shuffle_partitions(spark)), MIN_SPLIT_ROWS
    )
