"""Shared filters, measures and dimension lookups for queries on the star schema.

Where possible, queries aggregate or rank facts by key before looking up names, so dimensions are
joined to a small result rather than the full fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.functions.dates import in_years
from tenderhouse.functions.numbers import BILLION, MILLION, money_sum, rounded_ratio
from tenderhouse.operators.joins import lookup_join, bounded_lookup_join
from tenderhouse.settings import FIRST_YEAR, LAST_YEAR, PUBLICATION_DEADLINE_DAYS
from tenderhouse.sources.star import Star

NOT_INFORMED = "Não informado"

# The type, status and agency dimensions do not grow with the number of contracts. They are
# broadcast up to this size even if the session's broadcast threshold is lower.
MAX_BROADCAST_DIMENSION_BYTES = 32 * 1024 * 1024


def require_between(name: str, value: int, low: int, high: int | None = None) -> None:
    if value < low or (high is not None and value > high):
        allowed = f"at least {low}" if high is None else f"from {low} to {high}"
        raise ValueError(f"{name} must be {allowed}, not {value}")


def is_positive() -> Column:
    return F.col("valor_global") > 0


def filter_positive_facts(star: Star) -> DataFrame:
    """Return facts with a positive amount. Only these count as spending."""
    return star.facts.filter(is_positive())


def is_signed_between(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    return in_years("data_assinatura", first_year, last_year)


def signing_year() -> Column:
    return F.year("data_assinatura").alias("ano")


def signing_month() -> Column:
    return F.month("data_assinatura").alias("mes")


def publication_delay_days() -> Column:
    return F.datediff("data_publicacao", "data_assinatura")


def is_published_late() -> Column:
    return publication_delay_days() > PUBLICATION_DEADLINE_DAYS


def is_amended() -> Column:
    return (F.col("valor_inicial") > 0) & (
        F.col("valor_global") > F.col("valor_inicial")
    )


def total_aggs() -> list[Column]:
    """Return aggregate expressions for the fact count ``n`` and the exact amount ``total``."""
    return [F.count("*").alias("n"), money_sum("valor_global").alias("total")]


def rollup_total_aggs() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated ``n`` and ``total`` columns."""
    return [F.sum("n").alias("n"), money_sum("total").alias("total")]


def distinct_party_aggs() -> list[Column]:
    """Return aggregate expressions for exact distinct counts of suppliers and agencies."""
    return [
        F.count_distinct("cnpj_contratada").alias("fornecedores_distintos"),
        F.count_distinct("orgao_entidade_id").alias("orgaos_distintos"),
    ]


def mean_amount() -> Column:
    return rounded_ratio(F.col("total"), F.col("n"), 2)


def total_in_billions(scale: int, total_col: str = "total") -> Column:
    return rounded_ratio(F.col(total_col), BILLION, scale, digits=16 + scale)


def total_in_millions() -> Column:
    return rounded_ratio(F.col("total"), MILLION, 2, digits=20)


def join_dimension(df: DataFrame, dimension: DataFrame, how: str = "left") -> DataFrame:
    """Join the type, status or agency dimension, or a subset of it, on its key (first column)."""
    row_key = "id_contrato" if "id_contrato" in df.columns else None
    return lookup_join(
        df,
        dimension,
        dimension.columns[:1],
        how,
        row_key,
        MAX_BROADCAST_DIMENSION_BYTES,
    )


def with_type_name(
    df: DataFrame, star: Star, default_name: str = NOT_INFORMED
) -> DataFrame:
    """Add ``modalidade``, the name of the row's contract type."""
    joined = join_dimension(df, star.types)
    return joined.withColumn(
        "modalidade", F.coalesce("nome_modalidade", F.lit(default_name))
    )


def with_agency(df: DataFrame, star: Star, how: str = "left") -> DataFrame:
    return join_dimension(df, star.agencies, how)


def _supplier_names(star: Star) -> DataFrame:
    return star.suppliers.select("cnpj_contratada", "nome_contratada")


def with_supplier_name(by_supplier: DataFrame, star: Star) -> DataFrame:
    """Add ``nome_contratada`` with a plain join, since one row per supplier means no key skew."""
    return by_supplier.join(_supplier_names(star), "cnpj_contratada", "left")


def top_with_supplier_name(top_rows: DataFrame, star: Star) -> DataFrame:
    """Add ``nome_contratada`` to a top-N result."""
    return bounded_lookup_join(top_rows, _supplier_names(star), ["cnpj_contratada"])


def filter_by_agencies(facts: DataFrame, star: Star, condition: Column) -> DataFrame:
    """Filter facts to the agencies that match ``condition`` and add the agency columns."""
    return join_dimension(facts, star.agencies.filter(condition), "inner")
