"""Spending concentration by agency and supplier. Ties are broken by key for determinism."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    total_in_billions,
    mean_amount,
    total_in_millions,
    filter_by_agencies,
    filter_positive_facts,
    require_between,
    rollup_total_aggs,
    top_with_supplier_name,
    total_aggs,
    with_agency,
    with_supplier_name,
)
from tenderhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    null_to_zero,
    percent,
    rounded_ratio,
)
from tenderhouse.functions.text import contains_term, normalize_whitespace
from tenderhouse.operators.components import connected_components, build_edges_by_key
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import top_n, with_running_total
from tenderhouse.runtime.scratch import materialize
from tenderhouse.sources.star import Star

# Name keywords that identify an agency as a higher education institution.
EDUCATION_TERMS = ("universidade", "instituto federal", "cefet", "centro universitário")


def cnpj_root(cnpj: Column | str) -> Column:
    """Return the first eight CNPJ characters, shared by a head office and its branches."""
    return F.substring(cnpj, 1, 8)


def top_agencies(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` agencies by rounded total value. Null agency ids form one group."""
    require_between("n", n, 1, 100)
    by_agency = (
        filter_positive_facts(star).groupBy("orgao_entidade_id").agg(*total_aggs())
    )
    agencies = with_agency(by_agency, star).select(
        "orgao_entidade_id",
        F.coalesce("nome_orgao", "orgao_entidade_id").alias("orgao"),
        F.coalesce("nome_unidade", F.lit("")).alias("unidade"),
        F.col("n").alias("qtd_contratos"),
        total_in_billions(4).alias("valor_bilhoes"),
        mean_amount().alias("ticket_medio"),
    )
    return top_n(
        agencies, n, [F.desc("valor_bilhoes"), F.asc_nulls_last("orgao_entidade_id")]
    )


def education_agencies(
    star: Star, n: int = 20, terms: Sequence[str] = EDUCATION_TERMS
) -> DataFrame:
    """Group agencies matching any of ``terms`` by name and return the top ``n`` by total value."""
    require_between("n", n, 1, 200)
    matches_any_term = reduce(
        or_, [contains_term("nome_orgao", term) for term in terms]
    )
    by_name = (
        filter_by_agencies(filter_positive_facts(star), star, matches_any_term)
        .groupBy("nome_orgao")
        .agg(
            *total_aggs(),
            F.min("data_assinatura").alias("primeiro_contrato"),
            F.max("data_assinatura").alias("ultimo_contrato"),
        )
        .select(
            "nome_orgao",
            F.col("n").alias("qtd_contratos"),
            total_in_millions().alias("valor_milhoes"),
            mean_amount().alias("valor_medio"),
            "primeiro_contrato",
            "ultimo_contrato",
        )
    )
    return top_n(by_name, n, [F.desc("valor_milhoes"), "nome_orgao"])


def root_concentration(star: Star, n: int = 15) -> DataFrame:
    """Return spending and supplier counts for the top ``n`` (CNPJ root, agency name) groups."""
    require_between("n", n, 5, 50)
    by_root = (
        with_agency(filter_positive_facts(star), star, "inner")
        .groupBy(cnpj_root("orgao_entidade_id").alias("cnpj_raiz"), "nome_orgao")
        .agg(
            *total_aggs(),
            F.count_distinct("cnpj_contratada").alias("fornecedores_distintos"),
        )
        .select(
            "cnpj_raiz",
            "nome_orgao",
            F.col("n").alias("total_contratos"),
            total_in_billions(2).alias("total_bilhoes"),
            "fornecedores_distintos",
        )
    )
    return top_n(
        by_root,
        n,
        [F.desc("total_bilhoes"), "cnpj_raiz", F.asc_nulls_last("nome_orgao")],
    )


def supplier_totals(star: Star) -> DataFrame:
    """Return ``n`` and ``total`` per company. All individuals are grouped under a null CNPJ."""
    return filter_positive_facts(star).groupBy("cnpj_contratada").agg(*total_aggs())


def supplier_pareto(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` suppliers with their cumulative share of the top-``n`` total.

    The share is not relative to the whole market. Tied suppliers get the same cumulative value.
    """
    require_between("n", n, 5, 100)
    top_suppliers = top_n(
        supplier_totals(star),
        n,
        [F.desc("total"), F.asc_nulls_last("cnpj_contratada")],
        "rank",
    )
    running_total = F.sum("total").over(Window.orderBy(F.desc("total")))
    cumulative_pct = rounded_ratio(
        running_total.cast(MONEY_TOTAL_TYPE) * 100,
        F.sum("total").over(Window.partitionBy()),
        2,
        digits=5,
    )
    return (
        top_with_supplier_name(
            top_suppliers.withColumn("pct_acumulado", cumulative_pct), star
        )
        .select(
            "rank",
            F.coalesce("nome_contratada", "cnpj_contratada").alias("nome"),
            "cnpj_contratada",
            F.col("n").alias("qtd"),
            total_in_millions().alias("valor_milhoes"),
            "pct_acumulado",
        )
        .orderBy("rank")
    )


def supplier_market_curve(star: Star) -> DataFrame:
    """Return each company's rank and cumulative share of the whole market."""
    companies = supplier_totals(star).filter(F.col("cnpj_contratada").isNotNull())
    ranked = with_running_total(
        with_supplier_name(companies, star),
        "total",
        [F.desc("total"), "cnpj_contratada"],
    )
    return ranked.select(
        "cnpj_contratada",
        "nome_contratada",
        "rank",
        F.col("n").alias("qtd"),
        F.col("total").alias("valor_total"),
        percent(F.col("running_total"), F.col("grand_total")).alias("pct_acumulado"),
    )


def supplier_groups(star: Star) -> DataFrame:
    """Return each company with its group and the group's size and spending.

    Groups are the connected components of companies that share a CNPJ root or a name. The graph
    has one node per root, so branches are already merged before the components are computed.
    """
    normalized_name = F.nullif(
        normalize_whitespace(F.upper("nome_contratada")), F.lit("")
    )
    root = cnpj_root("cnpj_contratada")
    companies = materialize(
        star.suppliers.select(
            "cnpj_contratada", root.alias("node"), normalized_name.alias("key")
        )
    )
    components = connected_components(build_edges_by_key(companies))
    members = lookup_join(companies, components, ["node"]).select(
        "cnpj_contratada", F.coalesce("component", "node").alias("component")
    )
    groups = (
        members.join(supplier_totals(star), "cnpj_contratada", "left")
        .groupBy("component")
        .agg(
            F.min("cnpj_contratada").alias("grupo"),
            F.count("*").alias("n_membros"),
            *rollup_total_aggs(),
        )
    )
    return lookup_join(members, materialize(groups), ["component"], "inner").select(
        "cnpj_contratada",
        "grupo",
        "n_membros",
        null_to_zero("n").alias("qtd_grupo"),
        null_to_zero("total").alias("valor_grupo"),
    )
