"""Active contracts over time, computed without a range join between contracts and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    filter_positive_facts,
    require_between,
    total_aggs,
)
from tenderhouse.functions.dates import month_number, month_number_to_date
from tenderhouse.functions.numbers import money_sum, null_to_zero
from tenderhouse.runtime.frames import union
from tenderhouse.settings import FIRST_YEAR, LAST_CALENDAR_YEAR
from tenderhouse.sources.star import Star

MONTHS_PER_WORD = 60


def _months_before_mask(month: Column, word_index: int) -> Column:
    """Return the bitmask of all months before ``month`` within one word of a month bitset."""
    n_bits = F.least(
        F.greatest(month - word_index * MONTHS_PER_WORD, F.lit(0)),
        F.lit(MONTHS_PER_WORD),
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), n_bits) - 1


def _count_active_suppliers(intervals: DataFrame, n_months: int) -> DataFrame:
    """Emit a count of 1 per supplier and active month, merging intervals into a small bitset."""
    word_indices = range(-(-n_months // MONTHS_PER_WORD))
    bitset_words = [
        F.bit_or(
            _months_before_mask(F.col("end"), w)
            - _months_before_mask(F.col("start"), w)
        )
        for w in word_indices
    ]
    month = F.col("month")
    is_active = F.getbit(
        F.get("bits", F.floor(month / MONTHS_PER_WORD).cast("int")),
        month % MONTHS_PER_WORD,
    )
    return (
        intervals.filter(F.col("cnpj_contratada").isNotNull())
        .groupBy("cnpj_contratada")
        .agg(F.array(*bitset_words).alias("bits"))
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))))
        .select("month", is_active.alias("suppliers"))
        .filter(F.col("suppliers") == 1)
    )


def commitment_timeline(
    star: Star, first_year: int = FIRST_YEAR, last_year: int = LAST_CALENDAR_YEAR
) -> DataFrame:
    """Return the active contract count, value and distinct supplier count at each month end.

    A contract is active from its signing date until the day before its validity end date, so it
    counts from its signing month (inclusive) to its end month (exclusive).
    """
    require_between("last_year", last_year, first_year)
    base_month = first_year * 12
    n_months = (last_year - first_year + 1) * 12
    intervals = (
        filter_positive_facts(star)
        .dropna(subset=["data_assinatura", "data_vigencia_fim"])
        .withColumn(
            "start", F.greatest(month_number("data_assinatura") - base_month, F.lit(0))
        )
        .withColumn(
            "end",
            F.least(month_number("data_vigencia_fim") - base_month, F.lit(n_months)),
        )
        .filter(F.col("start") < F.col("end"))
    )
    # Aggregate before exploding: the number of distinct intervals is bounded by the date range.
    active_totals = (
        intervals.groupBy("start", "end")
        .agg(*total_aggs())
        .select(
            F.explode(F.sequence("start", F.col("end") - 1)).alias("month"),
            "n",
            "total",
        )
    )
    month_spine = intervals.sparkSession.range(0, n_months, 1, 1).select(
        F.col("id").cast("int").alias("month")
    )
    return (
        union(
            [month_spine, active_totals, _count_active_suppliers(intervals, n_months)]
        )
        .groupBy("month")
        .agg(
            null_to_zero(F.sum("n")).alias("contratos_ativos"),
            null_to_zero(money_sum("total")).alias("valor_ativo"),
            null_to_zero(F.sum("suppliers")).alias("fornecedores_ativos"),
        )
        .select(
            F.last_day(month_number_to_date(F.col("month") + base_month)).alias(
                "data_referencia"
            ),
            "contratos_ativos",
            "valor_ativo",
            "fornecedores_ativos",
        )
    )
