"""Reconcile row counts for the record feed and quarantine the rows dropped during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.functions.dates import read_timestamp
from tenderhouse.functions.numbers import read_number
from tenderhouse.operators.joins import lookup_join
from tenderhouse.plans.cleaning import contract_id, over_cap
from tenderhouse.runtime.scratch import staged
from tenderhouse.sources.store import TableStore

QUARANTINE_TABLE = "quarantine"
RECONCILIATION_TABLE = "reconciliation"


def classify_records(feed_df: DataFrame) -> DataFrame:
    """Return one narrow row per record with ``deliveries``, ``verdict`` and parse failure flags."""
    flags_df = feed_df.select(
        "ordem",
        "ano_mes",
        over_cap(read_number("valor_global")).alias("is_over_cap"),
        read_number("valor_global").isNull().alias("no_amount"),
        read_timestamp("data_assinatura").isNull().alias("no_date"),
    )
    records_df = flags_df.groupBy(*flags_df.columns).agg(
        F.count("*").alias("deliveries")
    )

    # Join back on the unique sequence number rather than the contract id, which may be skewed.
    first_records_df = (
        feed_df.groupBy("ano_mes", contract_id())
        .agg(F.min("ordem").alias("ordem"))
        .select("ordem", F.lit(True).alias("is_first"))
    )
    verdict = (
        F.when(F.col("is_first").isNull(), "duplicate")
        .when(F.col("is_over_cap"), "over_cap")
        .otherwise("kept")
    )
    return (
        records_df.join(first_records_df, "ordem", "left")
        .withColumn("verdict", verdict)
        .drop("is_first", "is_over_cap")
    )


def reconcile_monthly_counts(classified_df: DataFrame) -> DataFrame:
    """Count outcomes by month. ``raw_rows`` equals ``redelivered + duplicates + over_cap + kept``."""
    is_kept = F.col("verdict") == "kept"
    return classified_df.groupBy("ano_mes").agg(
        F.sum("deliveries").alias("raw_rows"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        F.count_if(F.col("verdict") == "duplicate").alias("duplicates"),
        F.count_if(F.col("verdict") == "over_cap").alias("over_cap"),
        F.count_if(is_kept).alias("kept"),
        F.count_if(is_kept & F.col("no_amount")).alias("amount_defaulted"),
        F.count_if(is_kept & F.col("no_date")).alias("date_nulled"),
    )


def build_quarantine(feed_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return the full rejected rows with their ``reason``; ``copies`` counts identical rows."""

    def build_rejection(reason: Column, copies: Column) -> Column:
        return F.struct(reason.alias("reason"), copies.cast("bigint").alias("copies"))

    rejections = F.array(
        build_rejection(F.lit("redelivered"), F.col("deliveries") - 1),
        build_rejection(F.col("verdict"), F.col("verdict") != "kept"),
    )
    reasons_df = classified_df.select("ordem", F.inline(rejections)).filter(
        F.col("copies") > 0
    )
    return lookup_join(
        feed_df, reasons_df, ["ordem"], "inner", row_key="ordem"
    ).distinct()


def reconcile(store: TableStore, feed_df: DataFrame) -> DataFrame:
    """Write the quarantine and reconciliation tables and return the monthly reconciliation."""
    with staged(classify_records(feed_df)) as classified_df:
        store.publish(
            {
                QUARANTINE_TABLE: build_quarantine(feed_df, classified_df),
                RECONCILIATION_TABLE: reconcile_monthly_counts(classified_df),
            }
        )
    return store.read(RECONCILIATION_TABLE)
