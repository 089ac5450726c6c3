"""Check the star schema's primary and foreign key constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.runtime.frames import union
from tenderhouse.schemas import DATE_COLUMNS
from tenderhouse.sources.star import Star

FACT_TABLE = "fato_contratos"
DIMENSION_TABLES = (
    "dim_orgaos",
    "dim_fornecedores",
    "dim_modalidades",
    "dim_situacoes",
)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).count()


def _constraint_result(
    counts: DataFrame, is_violation: Column, kind: str, table: str, column: str
) -> DataFrame:
    return counts.agg(
        F.lit(kind).alias("kind"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        null_to_zero(F.sum("count")).alias("checked"),
        null_to_zero(F.sum(F.when(is_violation, F.col("count")))).alias("violations"),
        F.count(F.when(is_violation, F.col("value"))).alias("distinct_values"),
    )


def check_primary_key(df: DataFrame, table: str) -> DataFrame:
    """Count rows whose primary key (the first column) is null or duplicated."""
    key = df.columns[0]
    is_violation = F.col("value").isNull() | (F.col("count") > 1)
    return _constraint_result(
        _value_counts(df, key), is_violation, "primary", table, key
    )


def check_foreign_key(
    df: DataFrame, table: str, column: str, parent: DataFrame
) -> DataFrame:
    """Count non-null foreign keys with no match in the first column of ``parent``.

    Values are aggregated before the join, so a hot key is a single row and cannot cause skew.
    """
    parent_keys = parent.select(F.col(parent.columns[0]).alias("known")).distinct()
    counts = _value_counts(df.filter(F.col(column).isNotNull()), column)
    joined = counts.join(parent_keys, F.col("value") == F.col("known"), "left")
    return _constraint_result(joined, F.col("known").isNull(), "foreign", table, column)


def check_star(star: Star, calendar: DataFrame) -> DataFrame:
    """Return one result row per key constraint. Fact dates are checked against ``calendar``."""
    parents = {
        star.table(name).columns[0]: star.table(name) for name in DIMENSION_TABLES
    }
    parents.update(dict.fromkeys(DATE_COLUMNS, calendar))
    results = [
        *[
            check_primary_key(star.table(name), name)
            for name in (FACT_TABLE, *DIMENSION_TABLES)
        ],
        *[
            check_foreign_key(star.facts, FACT_TABLE, key, parent)
            for key, parent in parents.items()
        ],
    ]
    return union(results).withColumn("passed", F.col("violations") == 0)
