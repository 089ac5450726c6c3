"""Search for the largest contracts by agency or supplier name.

Terms match any substring of the name and are case-insensitive but accent-sensitive; ``_`` and
``%`` are wildcards. Only the searched dimension is joined to the full fact table. The others are
joined after the top-N limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    filter_by_agencies,
    filter_positive_facts,
    require_between,
    top_with_supplier_name,
    with_agency,
    with_type_name,
)
from tenderhouse.functions.text import contains_term
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import top_n
from tenderhouse.sources.star import Star

FEATURED_INSTITUTION = "universidade de são paulo"
MIN_TERM_LENGTH = 3
MAX_ROWS = 500


def _build_search_filter(col_name: str, term: str) -> Column:
    require_between("the length of the term", len(term), MIN_TERM_LENGTH)
    return contains_term(col_name, term)


def _get_top_contracts(facts: DataFrame, star: Star, n: int) -> DataFrame:
    require_between("n", n, 1, MAX_ROWS)
    return with_type_name(
        top_n(facts, n, [F.desc("valor_global"), "id_contrato"], "ranking"), star
    )


def _get_top_agency_contracts(star: Star, term: str, n: int) -> DataFrame:
    facts = filter_by_agencies(
        filter_positive_facts(star), star, _build_search_filter("nome_orgao", term)
    )
    top_contracts = top_with_supplier_name(_get_top_contracts(facts, star, n), star)
    return top_contracts.withColumnRenamed("nome_contratada", "fornecedor").orderBy(
        "ranking"
    )


def agency_top_contracts(
    star: Star, n: int = 100, term: str = FEATURED_INSTITUTION
) -> DataFrame:
    """Return an institution's top ``n`` contracts, ranked by value.

    ``nome_unidade`` comes from the agency dimension, because the fact table has no unit column.
    """
    return _get_top_agency_contracts(star, term, n).select(
        "ranking",
        "nome_unidade",
        "id_contrato_origem",
        "numero_contrato",
        "categoria_processo",
        "modalidade",
        "fornecedor",
        "data_assinatura",
        "data_vigencia_fim",
        "valor_global",
    )


def search_agency(star: Star, term: str, n: int = 50) -> DataFrame:
    """Return the largest contracts of agencies whose name matches ``term``."""
    return _get_top_agency_contracts(star, term, n).select(
        "id_contrato",
        "nome_orgao",
        "nome_unidade",
        "id_contrato_origem",
        "numero_contrato",
        "categoria_processo",
        "modalidade",
        "fornecedor",
        "data_assinatura",
        "valor_global",
    )


def search_supplier(star: Star, term: str, n: int = 50) -> DataFrame:
    """Return the largest contracts of companies matching ``term``. Individuals are excluded."""
    companies = star.suppliers.filter(
        _build_search_filter("nome_contratada", term)
    ).select("cnpj_contratada", F.col("nome_contratada").alias("fornecedor"))
    facts = lookup_join(
        filter_positive_facts(star),
        companies,
        ["cnpj_contratada"],
        "inner",
        "id_contrato",
    )
    return (
        with_agency(_get_top_contracts(facts, star, n), star)
        .orderBy("ranking")
        .select(
            "id_contrato",
            "fornecedor",
            "cnpj_contratada",
            "nome_orgao",
            "id_contrato_origem",
            "categoria_processo",
            "modalidade",
            "data_assinatura",
            "valor_global",
        )
    )
