"""Predefined validation and profiling queries over a directory of tables.

Queries that write a report save it to the store at ``output``, or to scratch space by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from tenderhouse.quality import integrity, profiles
from tenderhouse.quality.rules import Rule, evaluate_rules, top_violations, verdict
from tenderhouse.quality.suites import (
    EXTENDED_RULES,
    RECENT_SUITE,
    TOLERANT_SUITE,
    ValidationSuite,
    validate,
    validate_pages,
    with_id,
)
from tenderhouse.sources.silver_files import open_silver
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import output_store
from tenderhouse.sources.tables import read_present_columns, read_table


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contratos_brutos")


def _run_page_suite(
    spark: SparkSession, data_dir: str, output: str | None, suite: ValidationSuite
) -> DataFrame:
    pages_df = read_table(spark, data_dir, "paginas_brutas")
    return validate_pages(output_store(spark, output), pages_df, suite).drop(
        "column_name"
    )


def suite_tolerant(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: int | None = TOLERANT_SUITE.months,
) -> DataFrame:
    """Run the five core rules on historical raw pages, allowing some invalid tax IDs and amounts."""
    return _run_page_suite(
        spark, data_dir, output, ValidationSuite(TOLERANT_SUITE.rules, months)
    )


def suite_recent(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: int | None = RECENT_SUITE.months,
) -> DataFrame:
    """Run the five core rules on the latest months only, with stricter pass-rate thresholds."""
    return _run_page_suite(
        spark, data_dir, output, ValidationSuite(RECENT_SUITE.rules, months)
    )


def suite_extended(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[Rule] = EXTENDED_RULES,
) -> DataFrame:
    """Validate the record feed against ``rules``. The 15 defaults include a uniqueness check."""
    feed_df = read_present_columns(spark, data_dir, "contratos_brutos")
    return validate(output_store(spark, output), feed_df, rules)


def suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tolerant suite per month of the feed to show when source quality degraded."""
    group_cols = ["ano_mes"]
    return verdict(
        evaluate_rules(
            with_id(_read_feed(spark, data_dir)), TOLERANT_SUITE.rules, group_cols
        ),
        group_cols,
    )


def violation_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return each tolerant rule's most frequent invalid values, each with a sample record key."""
    return top_violations(
        with_id(_read_feed(spark, data_dir)), TOLERANT_SUITE.rules, "ordem", n
    )


def raw_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly null rate of each mapped feed field before cleaning."""
    return profiles.raw_null_rates(_read_feed(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing-value rate of every silver column."""
    return profiles.column_profile(profiles.month_counts(open_silver(spark, data_dir)))


def sentinel_zero_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often silver uses zero as a sentinel for a missing number."""
    return profiles.zero_rates(profiles.month_counts(open_silver(spark, data_dir)))


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver's row count, signing date range, and amount and date outliers."""
    return profiles.overview(profiles.month_counts(open_silver(spark, data_dir)))


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and percentiles of plausible amounts in silver."""
    return profiles.describe_amount(open_silver(spark, data_dir))


def profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean and median of plausible silver amounts per signing year."""
    return profiles.amounts_by_year(open_silver(spark, data_dir))


def top_types(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent contract type names in silver."""
    return profiles.top_types(open_silver(spark, data_dir), n)


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all silver profiles as one report and return its issues with severity levels."""
    return profiles.write_report(
        output_store(spark, output), open_silver(spark, data_dir)
    )
