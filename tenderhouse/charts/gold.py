"""Dashboard chart datasets built from the gold star schema.

Several resemble an analytics query but intentionally differ: charts group by display label, so
entities with the same name are merged, and some include zero and negative amounts.

All charts except the box plot aggregate *cells*: partial aggregates with a fact count ``n`` and a
summed amount ``total``. A standalone chart query uses one cell per fact row. The dashboard refresh
pre-aggregates the cells once and reuses them across charts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    total_in_billions,
    is_positive,
    filter_by_agencies,
    publication_delay_days,
    rollup_total_aggs,
    is_signed_between,
    signing_month,
    signing_year,
    with_agency,
    join_dimension,
    with_supplier_name,
    with_type_name,
)
from tenderhouse.functions.numbers import MILLION, money_sum, null_to_zero, percent
from tenderhouse.functions.text import contains_term
from tenderhouse.operators.quantiles import (
    QUARTILES,
    box_statistics,
    with_histogram_quantiles,
)
from tenderhouse.operators.ranking import top_n
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize_all, scratch_scope
from tenderhouse.settings import FIRST_YEAR, LAST_YEAR
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import TableStore

INDEX = "index"

# Fallback labels for missing dimension values.
UNKNOWN = "N/I"
UNKNOWN_AGENCY = "ÓRGÃO N/I"
UNKNOWN_SUPPLIER = "NÃO IDENTIFICADO"

# The wildcards match the name with or without its accent.
FEATURED_INSTITUTION = "universidade%s%o%paulo"

# Display ranges for the box plot and the delay charts.
BOXPLOT_AMOUNT_RANGE = (10, 10_000_000)
DELAY_RANGE_DAYS = (0, 180)

DENSITY_POINTS = 100
NEGLIGIBLE_DENSITY = 1e-12


def _in_millions() -> Column:
    return (F.col("total").cast("double") / MILLION).alias("valor_mi")


def _in_boxplot_range() -> Column:
    return F.col("valor_global").between(*BOXPLOT_AMOUNT_RANGE)


def fact_cells(star: Star) -> DataFrame:
    """Return one cell per fact row, with the charts' grouping keys and filter flags."""
    category = F.coalesce(F.substring("categoria_processo", 1, 20), F.lit(UNKNOWN))
    delay = publication_delay_days()
    return star.facts.select(
        "orgao_entidade_id",
        "cnpj_contratada",
        "id_modalidade",
        signing_year(),
        signing_month(),
        category.alias("categoria"),
        F.when(delay.between(*DELAY_RANGE_DAYS), delay).alias("delay"),
        is_signed_between().alias("in_period"),
        F.col("valor_global").isNotNull().alias("has_amount"),
        is_positive().alias("is_positive"),
        _in_boxplot_range().alias("in_box"),
        F.lit(1).alias("n"),
        F.col("valor_global").alias("total"),
    )


def _roll_up_cells(cells: DataFrame, *group_cols: Column | str) -> DataFrame:
    return cells.groupBy(*group_cols).agg(*rollup_total_aggs())


def _aggregate_by_supplier_label(
    cells: DataFrame, star: Star, fallback: str
) -> DataFrame:
    label = F.coalesce("nome_contratada", "cnpj_contratada", F.lit(fallback)).alias(
        "fornecedor"
    )
    return _roll_up_cells(
        with_supplier_name(_roll_up_cells(cells, "cnpj_contratada"), star), label
    )


def type_year_pivot(cells: DataFrame, star: Star) -> DataFrame:
    """Return total value per year and contract type in long format, filling gaps with zero."""
    by_type_id = _roll_up_cells(
        cells.filter("is_positive AND in_period"), "ano", "id_modalidade"
    )
    by_type = (
        _roll_up_cells(with_type_name(by_type_id, star, UNKNOWN), "ano", "modalidade")
        .groupBy("modalidade")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("ano", "total"))).alias(
                "by_year"
            )
        )
    )
    # The unpartitioned window is safe: one row per type, each with at most six years.
    years = F.flatten(F.collect_list(F.map_keys("by_year")).over(Window.partitionBy()))
    return (
        by_type.withColumn("years", F.array_distinct(years))
        .withColumn("ano", F.explode("years"))
        .withColumn("total", null_to_zero(F.try_element_at("by_year", F.col("ano"))))
        .select("ano", "modalidade", total_in_billions(4).alias("valor_bi"))
    )


def top_agency_names(cells: DataFrame, star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` agency names by value. Labels are truncated only after grouping."""
    by_agency = _roll_up_cells(cells.filter("is_positive"), "orgao_entidade_id")
    by_name = (
        with_agency(by_agency, star)
        .groupBy(
            F.coalesce("nome_orgao", "orgao_entidade_id", F.lit(UNKNOWN_AGENCY)).alias(
                "orgao"
            )
        )
        .agg(*rollup_total_aggs())
        .select(
            "orgao",
            F.substring("orgao", 1, 40).alias("label"),
            total_in_billions(2).alias("valor_bi"),
        )
    )
    return top_n(by_name, n, [F.desc("valor_bi"), "orgao"])


def supplier_name_pareto(cells: DataFrame, star: Star, n: int = 15) -> DataFrame:
    """Return the top ``n`` supplier names by value, with cumulative share of the top-n total."""
    by_name = _aggregate_by_supplier_label(
        cells.filter("is_positive"), star, UNKNOWN_SUPPLIER
    )
    running_total = F.sum("total").over(Window.orderBy("rank"))
    return top_n(by_name, n, [F.desc("total"), "fornecedor"], "rank").select(
        "rank",
        F.substring("fornecedor", 1, 30).alias("nome"),
        _in_millions(),
        percent(running_total, F.sum("total").over(Window.partitionBy())).alias(
            "pct_acum"
        ),
    )


def seasonality_all(cells: DataFrame) -> DataFrame:
    """Return net value per signing month, including negative amounts."""
    by_month = _roll_up_cells(cells.filter("in_period"), "ano", "mes")
    return by_month.select("ano", "mes", _in_millions()).orderBy("ano", "mes")


def box_by_type(star: Star) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per type for amounts in the display range."""
    facts_with_type = with_type_name(
        star.facts.filter(_in_boxplot_range()), star, UNKNOWN
    )
    return box_statistics(facts_with_type, "valor_global", ["modalidade"]).drop(
        "raw_median"
    )


def _delay_counts(cells: DataFrame) -> DataFrame:
    """Count contracts by year and delay, bounding downstream windows to 181 rows per year."""
    in_range = cells.filter("in_period AND delay IS NOT NULL")
    return in_range.groupBy("ano", "delay").agg(F.sum("n").alias("n_contratos"))


def delay_distribution(cells: DataFrame) -> DataFrame:
    """Count contracts by signing year and publication delay in days, with yearly quartiles."""
    counts = _delay_counts(cells)
    return with_histogram_quantiles(counts, "delay", "n_contratos", ["ano"], QUARTILES)


def delay_density(cells: DataFrame) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each year's delays for a violin plot.

    The bandwidth follows Scott's rule. The curve extends two bandwidths beyond the minimum and
    maximum delay.
    """
    year_window = Window.partitionBy("ano")
    delay, weight, n, bandwidth = map(F.col, ("delay", "n_contratos", "n", "bandwidth"))
    variance = F.sum(weight * (delay - F.col("mean")) ** 2).over(
        year_window
    ) / F.nullif(n - 1, F.lit(0))
    start = F.col("least") - 2 * bandwidth
    end = F.col("greatest") + 2 * bandwidth
    kernel = F.exp(-(((F.col("x") - delay) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(math.tau)
    )
    density = F.sum(weight * kernel / n)
    return (
        _delay_counts(cells)
        .withColumns(
            {
                "n": F.sum(weight).over(year_window),
                "mean": F.sum(weight * delay).over(year_window)
                / F.sum(weight).over(year_window),
                "least": F.min(delay).over(year_window),
                "greatest": F.max(delay).over(year_window),
            }
        )
        .filter(F.col("least") < F.col("greatest"))
        .withColumn("bandwidth", F.sqrt(variance) * n ** (-1 / 5))
        .withColumn("ponto", F.explode(F.sequence(F.lit(0), F.lit(DENSITY_POINTS - 1))))
        .withColumn("x", start + (end - start) * F.col("ponto") / (DENSITY_POINTS - 1))
        .groupBy("ano", "ponto")
        .agg(
            F.max("x").alias("delay"),
            F.when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("densidade"),
        )
    )


def agency_top_suppliers(
    cells: DataFrame, star: Star, term: str = FEATURED_INSTITUTION, n: int = 10
) -> DataFrame:
    """Return the top suppliers by value for agencies matching ``term``, with no amount filter."""
    agency_cells = filter_by_agencies(cells, star, contains_term("nome_orgao", term))
    by_name = _aggregate_by_supplier_label(agency_cells, star, UNKNOWN)
    return top_n(by_name, n, [F.desc_nulls_last("total"), "fornecedor"]).select(
        "fornecedor",
        F.substring("fornecedor", 1, 35).alias("label"),
        F.col("n").alias("qtd"),
        _in_millions(),
    )


def category_year_pivot(cells: DataFrame) -> DataFrame:
    """Pivot mean value in thousands, with truncated categories as rows and years as columns."""
    mean = F.col("total").cast("double") / F.col("n") / 1000
    return (
        _roll_up_cells(cells.filter("in_period AND has_amount"), "categoria", "ano")
        .groupBy("categoria")
        .agg(
            *[
                F.max(F.when(F.col("ano") == year, mean)).alias(f"ano_{year}")
                for year in range(FIRST_YEAR, LAST_YEAR + 1)
            ]
        )
    )


def _summarize_chart_inputs(cells: DataFrame, **predicates: str) -> DataFrame:
    """Return the count and total value of the fact rows matching each chart's predicate."""
    entries = [
        F.struct(
            F.lit(chart).alias("dataset"),
            null_to_zero(F.sum(F.when(F.expr(predicate), F.col("n")))).alias(
                "source_rows"
            ),
            null_to_zero(money_sum(F.when(F.expr(predicate), F.col("total")))).alias(
                "source_value"
            ),
        )
        for chart, predicate in predicates.items()
    ]
    return cells.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def refresh(store: TableStore, star: Star) -> DataFrame:
    """Replace all dashboard datasets together and return an index summarizing their inputs.

    The fact table is scanned three times for the box plot, and once each for the period, agency
    and supplier rollups.
    """
    cells = fact_cells(star)
    featured_agencies = star.agencies.filter(
        contains_term("nome_orgao", FEATURED_INSTITUTION)
    )
    # Null out non-featured agency IDs so each supplier has at most a few cells.
    featured_agency_id = F.when(
        F.col("nome_orgao").isNotNull(), F.col("orgao_entidade_id")
    )
    flag_cols = ("in_period", "has_amount", "is_positive", "in_box")
    with scratch_scope():
        box_stats, by_period, by_agency, by_supplier = materialize_all(
            box_by_type(star),
            _roll_up_cells(
                cells, "ano", "mes", "id_modalidade", "categoria", "delay", *flag_cols
            ),
            _roll_up_cells(cells, "orgao_entidade_id", "is_positive"),
            _roll_up_cells(
                join_dimension(cells, featured_agencies),
                "cnpj_contratada",
                "is_positive",
                featured_agency_id.alias("orgao_entidade_id"),
            ),
        )
        input_summaries = [
            _summarize_chart_inputs(
                by_period,
                type_year_pivot="is_positive AND in_period",
                top_agency_names="is_positive",
                supplier_name_pareto="is_positive",
                seasonality_all="in_period",
                box_by_type="in_box",
                delay_distribution="in_period AND delay IS NOT NULL",
                category_year_pivot="in_period",
            ),
            _summarize_chart_inputs(
                by_supplier, agency_top_suppliers="orgao_entidade_id IS NOT NULL"
            ),
        ]
        store.publish(
            {
                "type_year_pivot": type_year_pivot(by_period, star),
                "top_agency_names": top_agency_names(by_agency, star),
                "supplier_name_pareto": supplier_name_pareto(by_supplier, star),
                "seasonality_all": seasonality_all(by_period),
                "box_by_type": box_stats,
                "delay_distribution": delay_distribution(by_period),
                "agency_top_suppliers": agency_top_suppliers(by_supplier, star),
                "category_year_pivot": category_year_pivot(by_period),
                INDEX: union(input_summaries),
            }
        )
    return store.read(INDEX)
