"""Contract spending aggregated by period, type and category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    NOT_INFORMED,
    total_in_billions,
    distinct_party_aggs,
    mean_amount,
    total_in_millions,
    filter_positive_facts,
    rollup_total_aggs,
    is_signed_between,
    signing_month,
    signing_year,
    total_aggs,
    with_type_name,
)
from tenderhouse.functions.numbers import money_sum, null_to_zero
from tenderhouse.operators.quantiles import interpolate, summarize
from tenderhouse.settings import FIRST_YEAR, LAST_YEAR
from tenderhouse.sources.star import Star

# Seasonality excludes the current year, whose missing months would look like a drop in spending.
LAST_FULL_YEAR = LAST_YEAR - 1


def kpi_summary(star: Star) -> DataFrame:
    """Return one KPI row: contracts, total and mean value, suppliers, agencies and date range."""
    return (
        filter_positive_facts(star)
        .agg(
            *total_aggs(),
            *distinct_party_aggs(),
            F.min("data_assinatura").alias("data_inicio"),
            F.max("data_assinatura").alias("data_fim"),
        )
        .select(
            F.col("n").alias("total_contratos"),
            total_in_billions(2).alias("valor_total_bilhoes"),
            mean_amount().alias("ticket_medio"),
            "fornecedores_distintos",
            "orgaos_distintos",
            "data_inicio",
            "data_fim",
        )
    )


def yearly_headlines(star: Star) -> DataFrame:
    """Return KPIs per signing year. Undated contracts are grouped under a null year."""
    return (
        filter_positive_facts(star)
        .groupBy(signing_year())
        .agg(*total_aggs(), *distinct_party_aggs())
        .select(
            "ano",
            F.col("n").alias("total_contratos"),
            F.col("total").alias("valor_total"),
            mean_amount().alias("ticket_medio"),
            "fornecedores_distintos",
            "orgaos_distintos",
        )
    )


def totals_by_year_and_type(
    star: Star, first_year: int, last_year: int, default_name: str = NOT_INFORMED
) -> DataFrame:
    """Return ``n`` and ``total`` per signing year and type, merging types with the same name."""
    by_year_and_type = (
        filter_positive_facts(star)
        .filter(is_signed_between(first_year, last_year))
        .groupBy(signing_year(), "id_modalidade")
        .agg(*total_aggs())
    )
    return (
        with_type_name(by_year_and_type, star, default_name)
        .groupBy("ano", "modalidade")
        .agg(*rollup_total_aggs())
    )


def yearly_by_type(
    star: Star, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return contract count, total and mean value per signing year and type."""
    return (
        totals_by_year_and_type(star, first_year, last_year)
        .select(
            "ano",
            "modalidade",
            F.col("n").alias("qtd_contratos"),
            total_in_billions(4).alias("valor_bilhoes"),
            mean_amount().alias("valor_medio"),
        )
        .orderBy("ano", F.desc("valor_bilhoes"), "modalidade")
    )


def monthly_seasonality(
    star: Star, first_year: int = FIRST_YEAR, last_year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return contract count, total and mean value per signing month. Empty months are omitted."""
    return (
        filter_positive_facts(star)
        .filter(is_signed_between(first_year, last_year))
        .groupBy(signing_year(), signing_month())
        .agg(*total_aggs())
        .select(
            "ano",
            "mes",
            F.col("n").alias("qtd_contratos"),
            total_in_millions().alias("valor_milhoes"),
            mean_amount().alias("valor_medio"),
        )
        .orderBy("ano", "mes")
    )


def active_commitments(star: Star, today: date) -> DataFrame:
    """Return the count and value of contracts that expire after ``today``, per signing year."""
    is_active = F.col("data_vigencia_fim") > date(today.year, today.month, today.day)
    return (
        filter_positive_facts(star)
        .filter(F.col("data_assinatura").isNotNull())
        .groupBy(signing_year())
        .agg(
            *total_aggs(),
            F.count_if(is_active).alias("contratos_ativos"),
            null_to_zero(money_sum(F.when(is_active, F.col("valor_global")))).alias(
                "active_total"
            ),
        )
        .select(
            "ano",
            F.col("n").alias("qtd_total"),
            total_in_billions(4).alias("valor_bilhoes"),
            "contratos_ativos",
            total_in_billions(4, "active_total").alias("valor_ativo_bilhoes"),
        )
        .orderBy(F.desc("ano"))
    )


def ticket_by_category(
    star: Star, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the mean contract value per category and signing year."""
    return (
        filter_positive_facts(star)
        .filter(
            is_signed_between(first_year, last_year)
            & F.col("categoria_processo").isNotNull()
        )
        .groupBy(signing_year(), "categoria_processo")
        .agg(*total_aggs())
        .select(
            "ano",
            "categoria_processo",
            F.col("n").alias("qtd"),
            mean_amount().alias("ticket_medio"),
            total_in_billions(2).alias("total_bilhoes"),
        )
        .orderBy("categoria_processo", "ano")
    )


def median_by_type(star: Star) -> DataFrame:
    """Return the exact median per contract type alongside the mean, which outliers skew upward."""
    facts_with_type = with_type_name(filter_positive_facts(star), star)
    return (
        summarize(
            facts_with_type,
            "valor_global",
            {"mediana": 0.5},
            ["modalidade"],
            few_groups=True,
        )
        .select(
            "modalidade",
            F.col("n").alias("qtd_contratos"),
            mean_amount().alias("media"),
            interpolate("mediana"),
            F.col("minimum").alias("minimo"),
            F.col("maximum").alias("maximo"),
            total_in_billions(2).alias("total_bilhoes"),
        )
        .orderBy(F.desc("mediana"), "modalidade")
    )
