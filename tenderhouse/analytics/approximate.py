"""Sketch-based approximate metrics for low-latency dashboards. Counts and sums stay exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    is_positive,
    filter_positive_facts,
    is_signed_between,
    signing_year,
    total_aggs,
    with_type_name,
)
from tenderhouse.functions.dates import month_number, month_start
from tenderhouse.functions.numbers import money_sum, null_to_zero
from tenderhouse.runtime.frames import union
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import TableStore

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Grouping columns for each dashboard subtotal level.
GROUPING_SETS = {
    "ano_modalidade": ["ano", "id_modalidade"],
    "ano": ["ano"],
    "modalidade": ["id_modalidade"],
    "total": [],
}

MONTHLY_SUMMARIES = "agency_month_summaries"
COVERED_FACTS = "covered_facts"


def _hll_sketch_agg(col_name: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def approx_named_metrics(star: Star) -> DataFrame:
    """Compute metrics by year and type, merging the finest-grain sketches for all subtotals."""
    by_year_and_type = star.facts.groupBy(signing_year(), "id_modalidade").agg(
        *total_aggs(),
        _hll_sketch_agg("cnpj_contratada").alias("suppliers"),
        _hll_sketch_agg("orgao_entidade_id").alias("agencies"),
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    metrics = union(
        by_year_and_type.groupBy(*group_cols).agg(
            F.lit(level).alias("level"),
            null_to_zero(F.sum("n")).alias("total_contratos"),
            money_sum("total").alias("valor_global_sum"),
            estimate_distinct("suppliers").alias("fornecedores_distintos"),
            estimate_distinct("agencies").alias("orgaos_distintos"),
        )
        for level, group_cols in GROUPING_SETS.items()
    )
    return metrics.select("level", *metrics.drop("level").columns)


def approx_amount_quantiles(star: Star) -> DataFrame:
    """Estimate amount percentiles per contract type in a single pass over the fact table."""
    estimates = F.percentile_approx(
        F.col("valor_global").cast("double"),
        [p / 100 for p in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        with_type_name(filter_positive_facts(star), star)
        .groupBy("modalidade")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "modalidade",
            "n",
            *[
                F.col("estimates")[i].alias(f"p{p:02d}")
                for i, p in enumerate(PERCENTILES)
            ],
        )
    )


def update_monthly_summaries(store: TableStore, star: Star) -> DataFrame:
    """Update and return the stored count and supplier sketch per agency and signing month.

    Fact keys increase monotonically, so each run merges in only the facts above the previous
    high-water mark. Sketches do not support deletes, so the summaries are fully rebuilt if the
    row count shows that a load has replaced facts.
    """
    facts = star.facts
    watermark = store.note(COVERED_FACTS)
    new_facts = (
        facts.filter(F.col("id_contrato") > watermark["last_id"])
        if watermark
        else facts
    )
    n_new, last_id = new_facts.agg(F.count("*"), F.max("id_contrato")).first()
    n_facts = facts.count() if watermark else n_new
    is_append_only = watermark and n_facts == watermark["n"] + n_new
    if is_append_only and not n_new:
        return store.read(MONTHLY_SUMMARIES)

    summaries = (
        (new_facts if is_append_only else facts)
        .filter(
            is_positive() & is_signed_between() & F.col("orgao_entidade_id").isNotNull()
        )
        .groupBy("orgao_entidade_id", month_start("data_assinatura").alias("mes_ano"))
        .agg(
            F.count("*").alias("n"),
            _hll_sketch_agg("cnpj_contratada").alias("suppliers"),
        )
    )
    if is_append_only:
        summaries = (
            summaries.unionByName(store.read(MONTHLY_SUMMARIES))
            .groupBy("orgao_entidade_id", "mes_ano")
            .agg(F.sum("n").alias("n"), F.hll_union_agg("suppliers").alias("suppliers"))
        )
    with store.update() as update:
        update.replace(MONTHLY_SUMMARIES, summaries)
        update.note(
            COVERED_FACTS, {"n": n_facts, "last_id": last_id} if n_new else None
        )
    return store.read(MONTHLY_SUMMARIES)


def rolling_suppliers(summaries: DataFrame) -> DataFrame:
    """Count contracts and estimate distinct suppliers per agency over the trailing 12 months."""
    trailing_window = (
        Window.partitionBy("orgao_entidade_id")
        .orderBy(month_number("mes_ano"))
        .rangeBetween(-11, 0)
    )
    return summaries.select(
        "orgao_entidade_id",
        "mes_ano",
        F.sum("n").over(trailing_window).alias("contratos_12m"),
        F.hll_sketch_estimate(F.hll_union_agg("suppliers").over(trailing_window)).alias(
            "fornecedores_12m"
        ),
    )
