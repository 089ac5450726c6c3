"""Tests for repartitioning inputs that would leave cores idle."""

from pyspark.sql import functions as F

from tenderhouse.runtime.sizing import ensure_parallelism


def test_ensure_parallelism_repartitions_only_skewed_input(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 1000 * cores, 1, cores)
    assert ensure_parallelism(balanced_df, "id") is balanced_df

    repartitioned_df = ensure_parallelism(balanced_df.filter("id < 1000"), "id")
    assert repartitioned_df.count() == 1000
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == cores
    assert ensure_parallelism(balanced_df.filter("id < 0"), "id").isEmpty()
