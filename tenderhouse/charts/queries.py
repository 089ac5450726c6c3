"""Chart queries over the star schema or the silver table at ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderhouse.charts import gold, silver
from tenderhouse.settings import AS_OF
from tenderhouse.sources.silver_files import open_silver
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import output_store


def _base(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return silver.analysis_base(open_silver(spark, data_dir), today)


def type_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bar chart: value by signing year and contract type, gaps filled with zero."""
    star = Star.open(spark, data_dir)
    return gold.type_year_pivot(gold.fact_cells(star), star)


def top_agency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar chart: top 10 agency names by total value."""
    star = Star.open(spark, data_dir)
    return gold.top_agency_names(gold.fact_cells(star), star)


def supplier_name_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto chart: top 15 supplier names by total value, with their cumulative share."""
    star = Star.open(spark, data_dir)
    return gold.supplier_name_pareto(gold.fact_cells(star), star)


def seasonality_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line chart: net value per signing month."""
    return gold.seasonality_all(gold.fact_cells(Star.open(spark, data_dir)))


def box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot: contract values per type."""
    return gold.box_by_type(Star.open(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram: publication delays per signing year, with quartiles."""
    return gold.delay_distribution(gold.fact_cells(Star.open(spark, data_dir)))


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violin plot: kernel density estimate of publication delays per signing year."""
    return gold.delay_density(gold.fact_cells(Star.open(spark, data_dir)))


def agency_top_suppliers(
    spark: SparkSession, data_dir: str, term: str = gold.FEATURED_INSTITUTION
) -> DataFrame:
    """Bar chart: top 10 suppliers by total value for agencies matching ``term``."""
    star = Star.open(spark, data_dir)
    return gold.agency_top_suppliers(gold.fact_cells(star), star, term)


def category_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap: mean value in thousands by category and signing year."""
    return gold.category_year_pivot(gold.fact_cells(Star.open(spark, data_dir)))


def gold_chart_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the eight dashboard datasets and return each one's source row count and value."""
    return gold.refresh(output_store(spark, output), Star.open(spark, data_dir))


def log_box_by_year(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Box plot: log10 amounts from the silver table per signing year."""
    return silver.log_box_by_year(_base(spark, data_dir, today))


def log_histogram(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Histogram: log10 amounts from the silver table in 80 bins."""
    return silver.log_histogram(_base(spark, data_dir, today))


def top_suppliers_dual(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Two bar charts: top 20 supplier names by total value and by contract count."""
    return silver.top_suppliers_dual(_base(spark, data_dir, today))


def monthly_series(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Time series: total value and contract count from the silver table per signing month."""
    return silver.monthly_series(_base(spark, data_dir, today))


def correlation_matrix(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Heatmap: correlations among amount, log10 amount, and signing month, quarter and year."""
    return silver.correlation_matrix(_base(spark, data_dir, today))


def silver_chart_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = AS_OF
) -> DataFrame:
    """Write the five exploratory chart datasets and return their index."""
    silver_df = open_silver(spark, data_dir)
    return silver.refresh(output_store(spark, output), silver_df, today)
