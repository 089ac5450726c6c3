"""Audit risk indicators: amendments, late publication and contract splitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    is_amended,
    is_published_late,
    filter_positive_facts,
    publication_delay_days,
    require_between,
    rollup_total_aggs,
    is_signed_between,
    signing_year,
    top_with_supplier_name,
    total_aggs,
    with_agency,
    with_type_name,
)
from tenderhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    null_to_zero,
    percent,
    rounded_ratio,
)
from tenderhouse.operators.ranking import deduplicate_by_key, top_n
from tenderhouse.schemas import MONTH_COLUMN
from tenderhouse.settings import FIRST_YEAR, LAST_YEAR, SPLITTING_THRESHOLD
from tenderhouse.sources.star import Star

AGENCY_SUPPLIER_KEYS = ["orgao_entidade_id", "cnpj_contratada"]


def amendment_variation(star: Star) -> DataFrame:
    """Count contracts above their initial value and compute the mean change per year and type.

    The mean covers all contracts with an initial value, including unchanged and reduced ones.
    """
    initial = F.col("valor_inicial")
    current = F.col("valor_global")
    # Skip the expensive decimal division for unchanged contracts, which are the majority.
    change_pct = F.when(
        (initial > 0) & (current != initial), (current - initial) * 100 / initial
    )
    by_year_and_type = (
        filter_positive_facts(star)
        .filter(F.col("data_assinatura").isNotNull())
        .groupBy(signing_year(), "id_modalidade")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_amended()).alias("amended"),
            F.count_if(initial > 0).alias("comparable"),
            F.sum(change_pct).alias("change"),
        )
    )
    # Each change has scale 15. Round to 12 first so division error does not flip a rounding tie.
    mean_change_pct = F.round(
        F.try_divide(null_to_zero(F.sum("change")), F.sum("comparable")), 12
    )
    return (
        with_type_name(by_year_and_type, star)
        .groupBy("ano", "modalidade")
        .agg(
            F.sum("n").alias("total"),
            F.sum("amended").alias("com_aditivo"),
            mean_change_pct.cast("decimal(28,2)").alias("variacao_media_pct"),
        )
        .orderBy("ano", F.desc("com_aditivo"), "modalidade")
    )


def publication_delay(
    star: Star, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Summarize days from signing to publication per signing year, regardless of amount."""
    delay = publication_delay_days()
    return (
        star.facts.filter(is_signed_between(first_year, last_year) & (delay >= 0))
        .groupBy(signing_year())
        .agg(
            F.count("*").alias("total"),
            rounded_ratio(F.sum(delay), F.count("*"), 1, digits=10).alias(
                "delay_medio"
            ),
            F.max(delay).alias("delay_maximo"),
            F.count_if(is_published_late()).alias("publicacao_tardia"),
        )
        .orderBy("ano")
    )


def contract_splitting(
    star: Star, min_contracts: int = SPLITTING_THRESHOLD, n: int = 50
) -> DataFrame:
    """Return the top ``n`` (company, agency name, collection month) groups by contract count."""
    require_between("min_contracts", min_contracts, 2)
    company_facts = filter_positive_facts(star).filter(
        F.col("cnpj_contratada").isNotNull()
    )
    group_cols = ["cnpj_contratada", "nome_orgao", MONTH_COLUMN]
    groups = with_agency(company_facts, star).groupBy(*group_cols).agg(*total_aggs())
    order_by = [F.desc("n"), *map(F.asc_nulls_last, group_cols)]
    return (
        top_with_supplier_name(
            top_n(groups.filter(F.col("n") >= min_contracts), n, order_by), star
        )
        .orderBy(*order_by)
        .select(
            "cnpj_contratada",
            "nome_contratada",
            "nome_orgao",
            F.col(MONTH_COLUMN).alias("ano_mes"),
            F.col("n").alias("qtd_contratos_mes"),
            F.col("total").alias("valor_total_mes"),
        )
    )


def get_latest_versions(facts: DataFrame) -> DataFrame:
    """Return the latest loaded version of each contract. Facts with no source id are all kept."""
    fallback_key = F.when(F.col("id_contrato_origem").isNull(), F.col("id_contrato"))
    return deduplicate_by_key(
        facts, ["id_contrato_origem", fallback_key], [F.desc("id_contrato")]
    )


def splitting_rolling_window(
    star: Star, days: int = 30, min_contracts: int = SPLITTING_THRESHOLD
) -> DataFrame:
    """Find the ``days``-day window with the most contracts signed per agency and company.

    Windows can cross month boundaries. Contracts are pre-aggregated by day, so even the most
    skewed pair has at most one row per calendar day in its window partition.
    """
    require_between("days", days, 1)
    require_between("min_contracts", min_contracts, 2)
    contracts = get_latest_versions(
        filter_positive_facts(star).dropna(
            subset=[*AGENCY_SUPPLIER_KEYS, "data_assinatura"]
        )
    )
    daily_totals = contracts.groupBy(*AGENCY_SUPPLIER_KEYS, "data_assinatura").agg(
        *total_aggs()
    )
    forward_window = (
        Window.partitionBy(*AGENCY_SUPPLIER_KEYS)
        .orderBy(F.unix_date("data_assinatura"))
        .rangeBetween(0, days - 1)
    )
    rolling_totals = daily_totals.select(
        *AGENCY_SUPPLIER_KEYS,
        F.col("data_assinatura").alias("inicio"),
        F.max("data_assinatura").over(forward_window).alias("fim"),
        F.sum("n").over(forward_window).alias("qtd_contratos"),
        F.sum("total").over(forward_window).cast(MONEY_TOTAL_TYPE).alias("valor_total"),
    )
    flagged_windows = rolling_totals.filter(F.col("qtd_contratos") >= min_contracts)
    return deduplicate_by_key(
        flagged_windows, AGENCY_SUPPLIER_KEYS, [F.desc("qtd_contratos"), "inicio"]
    )


def republished_contracts(star: Star) -> DataFrame:
    """Return contracts loaded in multiple months. ``valor_repetido`` is the overcounted amount."""
    version = F.struct(MONTH_COLUMN, "id_contrato", "valor_global")
    # collect_set is bounded by the number of calendar months and avoids a second shuffle of all ids.
    n_months = F.size(F.collect_set(MONTH_COLUMN)).cast("bigint")
    overcounted_value = null_to_zero("total") - null_to_zero("last.valor_global")
    return (
        star.facts.dropna(subset=["id_contrato_origem", MONTH_COLUMN])
        .groupBy("id_contrato_origem")
        .agg(
            *total_aggs(),
            n_months.alias("n_meses"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter(F.col("n_meses") > 1)
        .select(
            "id_contrato_origem",
            F.col("n").alias("n_linhas"),
            "n_meses",
            F.col(f"first.{MONTH_COLUMN}").alias("primeiro_mes"),
            F.col(f"last.{MONTH_COLUMN}").alias("ultimo_mes"),
            F.col("first.valor_global").alias("primeiro_valor"),
            F.col("last.valor_global").alias("ultimo_valor"),
            F.col("last.id_contrato").alias("ultimo_id_contrato"),
            overcounted_value.cast(MONEY_TOTAL_TYPE).alias("valor_repetido"),
        )
    )


def agency_scorecard(star: Star) -> DataFrame:
    """Return one row per agency with all risk indicators and its top supplier's spending share.

    The fact table is scanned once and rolled up from month to supplier to agency.
    """
    is_company = F.col("cnpj_contratada").isNotNull()
    is_split = (
        is_company
        & F.col(MONTH_COLUMN).isNotNull()
        & (F.col("n") >= SPLITTING_THRESHOLD)
    )
    indicator_aggs = [
        F.sum(col_name).alias(col_name)
        for col_name in ("publicacao_tardia", "com_aditivo", "grupos_fracionados")
    ]
    supplier_sort_key = F.struct(
        (-F.col("total")).alias("negated_total"), "cnpj_contratada"
    )
    by_agency = (
        filter_positive_facts(star)
        .filter(F.col("orgao_entidade_id").isNotNull())
        .groupBy(*AGENCY_SUPPLIER_KEYS, MONTH_COLUMN)
        .agg(
            *total_aggs(),
            F.count_if(is_published_late()).alias("publicacao_tardia"),
            F.count_if(is_amended()).alias("com_aditivo"),
        )
        .withColumn("grupos_fracionados", is_split.cast("bigint"))
        .groupBy(*AGENCY_SUPPLIER_KEYS)
        .agg(*rollup_total_aggs(), *indicator_aggs)
        .groupBy("orgao_entidade_id")
        .agg(
            *rollup_total_aggs(),
            *indicator_aggs,
            F.count("cnpj_contratada").alias("fornecedores_distintos"),
            F.min(F.when(is_company, supplier_sort_key)).alias("largest"),
        )
    )
    return with_agency(by_agency, star).select(
        "orgao_entidade_id",
        "nome_orgao",
        F.col("n").alias("n_contratos"),
        F.col("total").alias("valor_total"),
        "publicacao_tardia",
        "com_aditivo",
        "grupos_fracionados",
        "fornecedores_distintos",
        F.col("largest.cnpj_contratada").alias("maior_fornecedor"),
        percent(-F.col("largest.negated_total"), F.col("total")).alias(
            "maior_fornecedor_pct"
        ),
    )
