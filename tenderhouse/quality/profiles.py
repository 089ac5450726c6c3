"""Profile missing and implausible values in raw and silver data, and build the quality report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tenderhouse.functions.dates import month_label
from tenderhouse.functions.numbers import (
    BILLION,
    nan_to_null,
    null_to_zero,
    percent,
    rounded_ratio,
)
from tenderhouse.functions.text import is_blank
from tenderhouse.operators.quantiles import interpolate, summarize
from tenderhouse.operators.ranking import top_n
from tenderhouse.plans.cleaning import has_plausible_amount, raw_fields
from tenderhouse.runtime.scratch import materialize_all, scratch_scope
from tenderhouse.schemas import DOUBLE, MONTH_COLUMN, SILVER_SCHEMA, TEXT
from tenderhouse.settings import FIRST_YEAR, LAST_YEAR
from tenderhouse.sources.store import TableStore

# Numeric columns in which cleaning writes 0 for a missing value.
ZERO_FILLED_COLUMNS = (
    "valor_inicial",
    "valor_parcelas",
    "situacao_contrato_id",
    "modalidade_id",
)

PERCENTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "mediana": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
# Sentinel for the overall group in per-year amount summaries. It cannot collide with a real year.
ALL_YEARS = 10**9

# Thresholds, as percentages of all rows, above which an issue is flagged or its severity raised.
CRITICAL_MISSING_PCT = 30
HIGH_MISSING_PCT = 10
HIGH_ZERO_PCT = 50
HIGH_DATE_OUTLIER_PCT = 1


def _count_per_column(
    df: DataFrame,
    row_count: Column,
    count_exprs: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``count_exprs`` in one pass and unpivot to one row per group and ``column_name``.

    Each count is returned as ``hits``, and ``row_count`` as ``rows``.
    """
    count_structs = [
        F.struct(F.lit(name).alias("column_name"), count.alias("hits"))
        for name, count in count_exprs.items()
    ]
    aggregated = df.groupBy(*group_by).agg(
        row_count.alias("rows"), F.array(*count_structs).alias("counts")
    )
    return aggregated.select(*group_by, "rows", F.inline("counts"))


def raw_null_rates(records: DataFrame) -> DataFrame:
    """Return monthly null rates for each silver column's source field. Blank text is not null."""
    null_counts = {
        name: F.count_if(field.isNull()) for name, field in raw_fields().items()
    }
    return (
        _count_per_column(records, F.count("*"), null_counts, ["ano_mes"])
        .select(
            "ano_mes",
            "column_name",
            F.col("hits").alias("null_count"),
            rounded_ratio(F.col("hits") * 100, F.col("rows"), 2, digits=5).alias(
                "null_pct"
            ),
        )
        .filter(F.col("null_pct") > 0)
    )


def _is_missing(field: StructField) -> Column:
    if field.dataType == TEXT:
        return is_blank(field.name)
    return F.isnull(nan_to_null(field.name) if field.dataType == DOUBLE else field.name)


def missing_count_name(column: str) -> str:
    return f"missing_{column}"


def month_counts(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute monthly profile, zero-rate and overview metrics, plus ``extra_aggs``, in one scan."""
    signing_date = F.when(has_plausible_amount(), F.col("data_assinatura"))
    is_outlier = ~signing_date.between(f"{FIRST_YEAR}-01-01", f"{LAST_YEAR}-12-31")
    return silver.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("total_rows"),
        F.count_if(has_plausible_amount()).alias("valid_rows"),
        F.min(signing_date).alias("first_signed"),
        F.max(signing_date).alias("last_signed"),
        F.count_if(is_outlier).alias("date_outliers"),
        *[
            F.count_if(_is_missing(field)).alias(missing_count_name(field.name))
            for field in SILVER_SCHEMA
        ],
        *[
            F.count_if(null_to_zero(nan_to_null(c)) == 0).alias(f"zero_{c}")
            for c in ZERO_FILLED_COLUMNS
        ],
        *extra_aggs,
    )


def _sum_over_months(count: str) -> Column:
    return null_to_zero(F.sum(count))


def column_profile(counts: DataFrame) -> DataFrame:
    """Return each silver column's data type and missing-value rate (null, NaN or blank)."""
    data_types = F.map_from_arrays(
        F.lit(SILVER_SCHEMA.names),
        F.lit([f.dataType.simpleString() for f in SILVER_SCHEMA]),
    )
    missing_counts = {
        name: _sum_over_months(missing_count_name(name)) for name in SILVER_SCHEMA.names
    }
    return (
        _count_per_column(counts, _sum_over_months("total_rows"), missing_counts)
        .select(
            "column_name",
            data_types[F.col("column_name")].alias("data_type"),
            F.col("hits").alias("missing"),
            rounded_ratio(F.col("hits") * 100, F.col("rows"), 4, digits=7).alias(
                "missing_pct"
            ),
        )
        .withColumn("flagged", null_to_zero("missing_pct") > HIGH_MISSING_PCT)
        .orderBy(F.desc("missing_pct"), "column_name")
    )


def zero_rates(counts: DataFrame) -> DataFrame:
    """Return the zero rate of each zero-filled column, since null counts miss these values."""
    zero_counts = {
        name: _sum_over_months(f"zero_{name}") for name in ZERO_FILLED_COLUMNS
    }
    return (
        _count_per_column(counts, _sum_over_months("total_rows"), zero_counts)
        .select(
            "column_name",
            F.col("hits").alias("zeros"),
            percent(F.col("hits"), F.col("rows")).alias("zero_pct"),
        )
        .withColumn("flagged", null_to_zero("zero_pct") > HIGH_ZERO_PCT)
    )


def overview(counts: DataFrame) -> DataFrame:
    """Summarize row counts, months, the signing period and dates outside the reporting years."""
    n_rows, n_valid, n_outliers = map(
        _sum_over_months, ("total_rows", "valid_rows", "date_outliers")
    )
    return counts.agg(
        n_rows.alias("total_rows"),
        n_valid.alias("valid_rows"),
        (n_rows - n_valid).alias("discarded_rows"),
        percent(n_rows - n_valid, n_rows).alias("discarded_pct"),
        F.count(MONTH_COLUMN).alias("n_months"),
        month_label(F.min("first_signed")).alias("first_month"),
        month_label(F.max("last_signed")).alias("last_month"),
        n_outliers.alias("date_outliers"),
        percent(n_outliers, n_rows).alias("date_outlier_pct"),
    )


def _amount_summaries(silver: DataFrame, *years: Column) -> DataFrame:
    """Summarize plausible amounts by ``ano``, counting a row once per expression in ``years``."""
    exploded = silver.filter(has_plausible_amount()).withColumn(
        "ano", F.explode(F.array(*years))
    )
    return summarize(exploded, "valor_global", PERCENTILES, ["ano"], few_groups=True)


def describe_amount(silver: DataFrame) -> DataFrame:
    """Return exact summary statistics and percentiles for plausible amounts."""
    return _overall_amount_stats(_amount_summaries(silver, F.lit(ALL_YEARS)))


def _overall_amount_stats(summaries: DataFrame) -> DataFrame:
    # Use a global aggregate so that empty input still produces one row.
    overall = summaries.filter(F.col("ano") == ALL_YEARS).agg(
        F.first(F.struct("*")).alias("summary")
    )
    return overall.select("summary.*").select(
        null_to_zero("n").alias("n"),
        (F.col("total") / BILLION).alias("total_bilhoes"),
        F.try_divide("total", "n").alias("media"),
        F.col("stddev").alias("desvio_padrao"),
        F.col("minimum").alias("minimo"),
        F.col("maximum").alias("maximo"),
        *map(interpolate, PERCENTILES),
    )


def amounts_by_year(silver: DataFrame) -> DataFrame:
    """Summarize plausible amounts by signing year. Mistyped years are intentionally included."""
    return _yearly_amount_stats(
        _amount_summaries(silver, F.year("data_assinatura"))
    ).orderBy("ano")


def _yearly_amount_stats(summaries: DataFrame) -> DataFrame:
    return summaries.filter(F.col("ano") != ALL_YEARS).select(
        "ano",
        F.col("n").alias("n_contratos"),
        (F.col("total") / BILLION).alias("valor_bilhoes"),
        (F.col("total") / F.col("n")).alias("media"),
        interpolate("mediana"),
    )


def top_types(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent contract types among rows with plausible amounts.

    Null and empty type names are counted separately.
    """
    type_totals = (
        silver.filter(has_plausible_amount())
        .groupBy("modalidade_nome")
        .agg(
            F.count("*").alias("n_contratos"),
            (F.sum("valor_global") / BILLION).alias("valor_bilhoes"),
        )
    )
    return top_n(
        type_totals, n, [F.desc("n_contratos"), F.asc_nulls_last("modalidade_nome")]
    )


def issues_by_severity(profile: DataFrame, totals: DataFrame) -> DataFrame:
    """List the issues from :func:`column_profile` and :func:`overview`, highest rate first."""
    pct = F.col("missing_pct")
    severity = F.when(pct > CRITICAL_MISSING_PCT, "CRÍTICO").when(
        pct > HIGH_MISSING_PCT, "ALTO"
    )
    missing_issues = profile.filter(pct > 0).select(
        "column_name", "missing", pct, severity.otherwise("BAIXO")
    )

    n_outliers = F.col("date_outliers")
    is_high = n_outliers * 100 > F.col("total_rows") * HIGH_DATE_OUTLIER_PCT
    date_issues = totals.filter(n_outliers > 0).select(
        F.lit(f"data_assinatura (fora de {FIRST_YEAR}-{LAST_YEAR})"),
        n_outliers,
        rounded_ratio(n_outliers * 100, F.col("total_rows"), 4, digits=7),
        F.when(is_high, "ALTO").otherwise("BAIXO"),
    )
    issues = missing_issues.union(date_issues).toDF("issue", "affected", "pct", "level")
    return issues.orderBy(F.desc("pct"), "issue")


def build_report_sections(silver: DataFrame, counts: DataFrame) -> dict[str, DataFrame]:
    """Build all report sections in four scans: one for counts, one for types, two for quantiles."""
    summaries = _amount_summaries(silver, F.lit(ALL_YEARS), F.year("data_assinatura"))
    counts, summaries = materialize_all(counts, summaries)
    # Both fit in a single partition: counts has one row per month, summaries one per year.
    counts = counts.coalesce(1)
    summaries = summaries.coalesce(1)
    return {
        "profile_overview": overview(counts),
        "column_profile": column_profile(counts),
        "sentinel_zero_rates": zero_rates(counts),
        "describe_amount": _overall_amount_stats(summaries),
        "profile_by_year": _yearly_amount_stats(summaries),
        "top_types": top_types(silver),
        "issues": issues_by_severity(column_profile(counts), overview(counts)),
    }


def write_report(store: TableStore, silver: DataFrame) -> DataFrame:
    """Publish all sections of the quality report and return its issues."""
    with scratch_scope():
        store.publish(build_report_sections(silver, month_counts(silver)))
    return store.read("issues").orderBy(F.desc("pct"), "issue")
