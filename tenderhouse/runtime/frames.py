"""Helpers for creating small DataFrames and unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def strings_to_df(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from a few strings without starting Python workers."""
    values_array = F.lit(sorted(values)).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(F.explode(values_array).alias(column))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
