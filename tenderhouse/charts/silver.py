"""Exploratory chart datasets, built from the silver rows selected by :func:`analysis_base`."""

from datetime import date
from functools import partial
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.functions.dates import in_years, month_label, month_start
from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.functions.text import abbreviate
from tenderhouse.operators.histogram import Bins, equal_width_histogram
from tenderhouse.operators.quantiles import box_statistics
from tenderhouse.operators.ranking import top_n
from tenderhouse.plans.cleaning import has_plausible_amount
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import (
    materialize,
    materialize_all,
    materialize_with_metrics,
    scratch_scope,
)
from tenderhouse.runtime.session import run_concurrently
from tenderhouse.settings import FIRST_YEAR
from tenderhouse.sources.store import TableStore

INDEX = "index"
HISTOGRAM_BINS = 80
HISTOGRAM_COLUMNS = ("bin", "log_from", "log_to", "n_contratos")
TOP_SUPPLIERS = 20


def is_analysable(today: date) -> Column:
    """Match rows with a plausible amount, signed from ``FIRST_YEAR`` through ``today.year``."""
    return has_plausible_amount() & in_years("data_assinatura", FIRST_YEAR, today.year)


def analysis_base(silver_df: DataFrame, today: date) -> DataFrame:
    return silver_df.filter(is_analysable(today))


def _total_aggs(amount: Column) -> list[Column]:
    return [
        F.sum(amount).cast("double").alias("valor_total"),
        F.count("*").alias("n_contratos"),
    ]


def _exact_total_aggs() -> list[Column]:
    """Return total and count aggregates, summing decimals so ties do not depend on partitioning."""
    return _total_aggs(F.col("valor_global").cast("decimal(21,10)"))


def log_box_by_year(base_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of log10 amounts per year, plus the untransformed median."""
    with_year = base_df.withColumn("ano", F.year("data_assinatura"))
    box_stats = box_statistics(with_year, "valor_global", ["ano"], scale=F.log10)
    return box_stats.withColumnRenamed("raw_median", "mediana_valor")


def log_histogram(base_df: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count contracts per amount bin, on a log10 scale because amounts are heavy-tailed."""
    return equal_width_histogram(base_df, F.log10("valor_global"), num_bins).toDF(
        *HISTOGRAM_COLUMNS
    )


def top_suppliers_dual(base_df: DataFrame, n: int = TOP_SUPPLIERS) -> DataFrame:
    """Return the top ``n`` supplier names by value and by contract count, including individuals."""
    return _rank_top_suppliers(
        base_df.groupBy("nome_contratada").agg(*_exact_total_aggs()), n
    )


def _rank_top_suppliers(by_name: DataFrame, n: int) -> DataFrame:
    named_suppliers = by_name.dropna(subset="nome_contratada")
    return union(
        top_n(named_suppliers, n, [F.desc(measure), "nome_contratada"], "rank").select(
            F.lit(criterion).alias("criterio"),
            "rank",
            "nome_contratada",
            abbreviate("nome_contratada", 35).alias("label"),
            "valor_total",
            "n_contratos",
        )
        for criterion, measure in {
            "valor": "valor_total",
            "quantidade": "n_contratos",
        }.items()
    )


def _monthly_moments(base_df: DataFrame) -> DataFrame:
    """Compute monthly totals and the min, max, mean and covariances of amount and log10 amount."""
    amount_cols = ("valor_global", "log_valor")
    pairs = combinations_with_replacement(amount_cols, 2)
    return (
        base_df.withColumn("log_valor", F.log10("valor_global"))
        .groupBy(month_start("data_assinatura").alias("mes_ano"))
        .agg(
            *_total_aggs(F.col("valor_global")),
            *[F.min(name).alias(f"min_{name}") for name in amount_cols],
            *[F.max(name).alias(f"max_{name}") for name in amount_cols],
            *[F.avg(name).alias(f"mean_{name}") for name in amount_cols],
            *[F.covar_pop(a, b).alias(f"within_{a}_{b}") for a, b in pairs],
        )
    )


def monthly_series(base_df: DataFrame) -> DataFrame:
    """Return total value and contract count per signing month, omitting empty months."""
    return _monthly_series(_monthly_moments(base_df)).orderBy("mes_ano")


def _monthly_series(moments: DataFrame) -> DataFrame:
    return moments.select("mes_ano", "valor_total", "n_contratos")


def correlation_matrix(base_df: DataFrame) -> DataFrame:
    """Return the lower triangle of the Pearson correlation matrix; null for constant variables."""
    return _correlations(_monthly_moments(base_df))


def _correlations(moments: DataFrame) -> DataFrame:
    """Compute Pearson correlations from monthly moments using the law of total covariance.

    Total covariance is the covariance of the monthly means plus the mean within-month covariance.
    """
    date_parts = {"mes": F.month, "trimestre": F.quarter, "ano": F.year}
    variables = ["valor_global", "log_valor", *date_parts]
    n = F.col("n_contratos")
    global_window = Window.partitionBy()

    def deviation(name: str) -> Column:
        mean = F.col(f"mean_{name}")
        return mean - F.sum(n * mean).over(global_window) / F.sum(n).over(global_window)

    def sum_cross_products(a: str, b: str) -> Column:
        within_cov = F.lit(0) if b in date_parts else F.col(f"within_{a}_{b}")
        return F.sum(n * (F.col(a) * F.col(b) + within_cov))

    def build_matrix_entry(a: str, b: str) -> Column:
        a_varies, b_varies = (F.min(f"min_{x}") < F.max(f"max_{x}") for x in (a, b))
        denominator = F.sqrt(sum_cross_products(a, a) * sum_cross_products(b, b))
        pearson = F.when(
            a_varies & b_varies, F.try_divide(sum_cross_products(a, b), denominator)
        )
        return F.struct(
            F.lit(b).alias("variable_a"),
            F.lit(a).alias("variable_b"),
            pearson.alias("correlation"),
        )

    date_part_stats = {
        f"{stat}_{name}": extract_part("mes_ano")
        for name, extract_part in date_parts.items()
        for stat in ("min", "max", "mean")
    }
    return (
        moments.withColumns(date_part_stats)
        .withColumns({name: deviation(name) for name in variables})
        .agg(
            F.array(
                *[build_matrix_entry(*pair) for pair in combinations(variables, 2)]
            ).alias("cells")
        )
        .select(F.inline("cells"))
    )


def datasets_with_index(silver_df: DataFrame, today: date) -> dict[str, DataFrame]:
    """Build all five chart datasets and their index in five scans of the silver table.

    The box plot needs three scans. A monthly aggregation provides the time series, correlations
    and histogram range, and a grouping-sets aggregation counts by bin and by supplier.
    """
    base_df = analysis_base(silver_df, today)

    def build_aggregate_datasets() -> tuple[DataFrame, ...]:
        moments, bounds = materialize_with_metrics(
            _monthly_moments(base_df),
            low=F.min("min_log_valor"),
            high=F.max("max_log_valor"),
        )
        bins = Bins.between(bounds["low"], bounds["high"], HISTOGRAM_BINS)
        totals = materialize(
            base_df.withColumn("bin", bins.index(F.log10("valor_global")))
            .groupingSets([["bin"], ["nome_contratada"]], "bin", "nome_contratada")
            .agg(*_exact_total_aggs())
        )
        histogram = bins.histogram(
            totals.dropna(subset="bin").select("bin", "n_contratos")
        )
        materialized = materialize_all(
            histogram.toDF(*HISTOGRAM_COLUMNS),
            _rank_top_suppliers(totals, TOP_SUPPLIERS),
            _correlations(moments),
        )
        return *materialized, _monthly_series(moments)

    box_stats, (histogram, top_suppliers, correlations, series) = run_concurrently(
        silver_df.sparkSession,
        [partial(materialize, log_box_by_year(base_df)), build_aggregate_datasets],
    )
    datasets = {
        "log_box_by_year": box_stats,
        "log_histogram": histogram,
        "top_suppliers_dual": top_suppliers,
        "monthly_series": series,
        "correlation_matrix": correlations,
    }
    coverage = series.agg(
        F.struct(
            null_to_zero(F.sum("n_contratos")).alias("n_contratos"),
            month_label(F.min("mes_ano")).alias("first_month"),
            month_label(F.max("mes_ano")).alias("last_month"),
        )
    )
    # coalesce(1) is safe: no dataset has more than a few dozen rows.
    row_counts = union(
        df.coalesce(1).agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
        for name, df in datasets.items()
    )
    index = row_counts.withColumn("coverage", coverage.scalar())
    return {**datasets, INDEX: index.select("dataset", "n_rows", "coverage.*")}


def refresh(store: TableStore, silver_df: DataFrame, today: date) -> DataFrame:
    """Replace all exploratory chart datasets and their index together, and return the index."""
    with scratch_scope():
        store.publish(datasets_with_index(silver_df, today))
    return store.read(INDEX)
