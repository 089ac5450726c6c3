"""Entry points for analytical queries on the star schema at ``data_dir``.

``data_dir`` is either a warehouse written by the gold jobs or a directory of Parquet tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tenderhouse.analytics import (
    approximate,
    commitments,
    concentration,
    oversight,
    search,
    spending,
)
from tenderhouse.settings import AS_OF, FIRST_YEAR, LAST_YEAR, SPLITTING_THRESHOLD
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import TableStore, output_store


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs: contract, supplier and agency counts, total and mean value, and date range."""
    return spending.kpi_summary(Star.open(spark, data_dir))


def yearly_by_type(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return contract count, total and mean value per signing year and type."""
    return spending.yearly_by_type(Star.open(spark, data_dir), first_year, last_year)


def monthly_seasonality(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = spending.LAST_FULL_YEAR,
) -> DataFrame:
    """Return contract count, total and mean value per signing month."""
    return spending.monthly_seasonality(
        Star.open(spark, data_dir), first_year, last_year
    )


def active_commitments(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the count and value of active contracts per signing year."""
    return spending.active_commitments(Star.open(spark, data_dir), today)


def ticket_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean contract value per category and signing year."""
    return spending.ticket_by_category(Star.open(spark, data_dir))


def median_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, mean, min, max and total value per contract type."""
    return spending.median_by_type(Star.open(spark, data_dir))


def commitment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active contract count, value and distinct supplier count at each month end."""
    return commitments.commitment_timeline(Star.open(spark, data_dir))


def top_agencies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` agencies by total contract value."""
    return concentration.top_agencies(Star.open(spark, data_dir), n)


def education_agencies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` universities and federal institutes by total contract value."""
    return concentration.education_agencies(Star.open(spark, data_dir), n)


def root_concentration(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return spending and supplier counts per agency CNPJ root."""
    return concentration.root_concentration(Star.open(spark, data_dir), n)


def supplier_pareto(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` suppliers with their cumulative share of the top-``n`` total."""
    return concentration.supplier_pareto(Star.open(spark, data_dir), n)


def supplier_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's rank and cumulative share of the whole market."""
    return concentration.supplier_market_curve(Star.open(spark, data_dir))


def supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that share a CNPJ root or a name."""
    return concentration.supplier_groups(Star.open(spark, data_dir))


def agency_top_contracts(
    spark: SparkSession,
    data_dir: str,
    n: int = 100,
    term: str = search.FEATURED_INSTITUTION,
) -> DataFrame:
    """Return an institution's top ``n`` contracts, ranked by value."""
    return search.agency_top_contracts(Star.open(spark, data_dir), n, term)


def search_agency(
    spark: SparkSession, data_dir: str, term: str = "sa_de", n: int = 50
) -> DataFrame:
    """Return the largest contracts of agencies matching ``term`` (default: health agencies)."""
    return search.search_agency(Star.open(spark, data_dir), term, n)


def search_supplier(
    spark: SparkSession, data_dir: str, term: str = "constru%ltda", n: int = 50
) -> DataFrame:
    """Return the largest contracts of companies matching ``term`` (default: construction firms)."""
    return search.search_supplier(Star.open(spark, data_dir), term, n)


def amendment_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts above their initial value and compute the mean change per year and type."""
    return oversight.amendment_variation(Star.open(spark, data_dir))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication delay in days and the late publication count per signing year."""
    return oversight.publication_delay(Star.open(spark, data_dir))


def contract_splitting(
    spark: SparkSession, data_dir: str, min_contracts: int = SPLITTING_THRESHOLD
) -> DataFrame:
    """Find company-agency pairs with at least ``min_contracts`` in a single collection month."""
    return oversight.contract_splitting(Star.open(spark, data_dir), min_contracts)


def splitting_rolling_window(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    min_contracts: int = SPLITTING_THRESHOLD,
) -> DataFrame:
    """Find the ``days``-day window with the most contracts signed per agency and company."""
    return oversight.splitting_rolling_window(
        Star.open(spark, data_dir), days, min_contracts
    )


def republished_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts loaded in multiple months and the amount by which they inflate totals."""
    return oversight.republished_contracts(Star.open(spark, data_dir))


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per agency with all risk indicators."""
    return oversight.agency_scorecard(Star.open(spark, data_dir))


def approx_named_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics by year and type, with subtotals and approximate distinct counts."""
    return approximate.approx_named_metrics(Star.open(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per contract type."""
    return approximate.approx_amount_quantiles(Star.open(spark, data_dir))


def approx_rolling_suppliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the summaries at ``output`` and estimate 12-month distinct suppliers per agency."""
    summaries = approximate.update_monthly_summaries(
        output_store(spark, output), Star.open(spark, data_dir)
    )
    return approximate.rolling_suppliers(summaries)
