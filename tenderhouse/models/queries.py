"""Queries that fit the models and apply them to the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.models import categories, forecast, identities, outliers, scoring
from tenderhouse.settings import AS_OF, FIRST_YEAR
from tenderhouse.sources.silver_files import open_silver
from tenderhouse.sources.star import Star
from tenderhouse.sources.tables import read_table

# Contracts collected before this month are used for training; later ones are scored.
CUT_OFF = "202507"


def amount_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible amount range per category by iterative outlier removal."""
    return outliers.amount_bounds(Star.open(spark, data_dir).facts)


def category_from_text(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Predict categories from descriptions for recent and unlabelled contracts."""
    return categories.predict_categories(open_silver(spark, data_dir), cut_off)


def late_publication_risk(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Predict each recent contract's probability of late publication, as of its signing."""
    return scoring.late_publication_risk(Star.open(spark, data_dir).facts, cut_off)


def expected_amount_model(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Compute each recent contract's deviation from the amount expected for similar contracts."""
    return scoring.expected_amount(Star.open(spark, data_dir).facts, cut_off)


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Forecast each agency's total contracted value for the next twelve months."""
    return forecast.forecast_spend(
        Star.open(spark, data_dir).facts, today, first_year=first_year
    )


def spend_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2024, 12, 31),
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Backtest a forecast made at ``origin`` against two naive baselines."""
    return forecast.backtest(Star.open(spark, data_dir).facts, origin, first_year)


def supplier_name_matching(
    spark: SparkSession,
    data_dir: str,
    min_fuzzy_length: int = identities.MIN_FUZZY_LENGTH,
) -> DataFrame:
    """Resolve each tax id and name pair in silver to a supplier entity."""
    return identities.match_suppliers(open_silver(spark, data_dir), min_fuzzy_length)


def typed_supplier_matching(
    spark: SparkSession,
    data_dir: str,
    min_fuzzy_length: int = identities.MIN_FUZZY_LENGTH,
) -> DataFrame:
    """Resolve each manually entered tax id and name pair to a supplier entity."""
    manual_entries = read_table(spark, data_dir, "fornecedores_digitados")
    without_amounts = manual_entries.withColumn(
        "valor_global", F.lit(None).cast("double")
    )
    return identities.match_suppliers(without_amounts, min_fuzzy_length).drop(
        "valor_total"
    )


def top_supplier_entities(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top suppliers by value after merging name variants, former names and branches."""
    matches = identities.match_suppliers(
        open_silver(spark, data_dir), merge_branches=True
    )
    return identities.top_entities(matches, n)
