"""Forecast monthly contracted value per agency from trend and seasonality.

Most agencies sign only a few contracts a year, too few to fit individually. The forecast is
therefore the market's trend and seasonality multiplied by the agency's share of all contracts.
The agency's own contract size, trend and seasonality are credibility-weighted by contract count.

A few very large contracts account for most of the value and would dominate every trend, so each
amount is split at a high quantile. Trend and seasonality are fitted on the routine part. The
exceptional part above the quantile is too sparse to fit, and is forecast from its historical
market-wide ratio to the routine part. The two parts sum to the total value.

A signing month is incomplete if the collection months that follow it are not loaded; its value is
scaled up by the share of contracts that usually arrive in the missing ones.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import is_positive, require_between
from tenderhouse.functions.dates import (
    in_years,
    month_number,
    month_number_to_date,
    months_ago,
)
from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.models.effects import estimate_shrinkage
from tenderhouse.models.market import Market, damped_trend_factor
from tenderhouse.operators.quantiles import interpolate, summarize
from tenderhouse.runtime.frames import empty_df, union
from tenderhouse.runtime.scratch import materialize
from tenderhouse.schemas import DATE, DOUBLE, INT, MONTH_COLUMN, TEXT, columns
from tenderhouse.settings import FIRST_YEAR

ROUTINE_QUANTILE = 0.995

# Recent contract counts at which an agency's own trend and seasonality get 50% weight.
TREND_CREDIBILITY = 2_000
SEASON_CREDIBILITY = 20_000

FORECAST_SCHEMA = columns(
    orgao_entidade_id=TEXT,
    mes_ano=DATE,
    horizonte=INT,
    tendencia=DOUBLE,
    sazonalidade=DOUBLE,
    valor_rotina=DOUBLE,
    valor_excepcional=DOUBLE,
    valor_previsto=DOUBLE,
)


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return F.get(F.lit(values.tolist()), index)


def _number(day: date) -> int:
    return day.year * 12 + day.month - 1


def _filter_signed_until(facts: DataFrame, last_month: int) -> DataFrame:
    return (
        facts.filter(is_positive() & in_years("data_assinatura", 1, last_month // 12))
        .withColumn("month", month_number("data_assinatura"))
        .withColumn("amount", F.col("valor_global").cast("double"))
        .filter(F.col("month") <= last_month)
    )


def _is_collected_by(as_of: date) -> Column:
    return F.col(MONTH_COLUMN).isNull() | (F.col(MONTH_COLUMN) <= months_ago(as_of, 0))


def _compute_routine_cap(contracts: DataFrame, quantile: float) -> float | None:
    summary = summarize(contracts, "amount", {"ceiling": quantile})
    return summary.select(interpolate("ceiling")).first()[0]


def _aggregate_history(contracts: DataFrame, routine_cap: float) -> DataFrame:
    """Aggregate count, value and routine value by agency, signing month and collection month."""
    routine = F.least("amount", F.lit(routine_cap))
    collection_date = F.try_to_date(
        F.regexp_extract(MONTH_COLUMN, r"\A20[0-9]{4}\z", 0), "yyyyMM"
    )
    return (
        contracts.groupBy("orgao_entidade_id", "month", MONTH_COLUMN)
        .agg(
            F.count("*").alias("n"),
            F.sum("amount").alias("amount"),
            F.sum(routine).alias("routine"),
            F.sum(routine * routine).alias("squares"),
        )
        .withColumn("collected", month_number(collection_date))
    )


def _estimate_agency_shares(history: DataFrame, market: Market) -> DataFrame:
    """Estimate each agency's ``share`` as of ``age`` months ago, monthly ``drift`` and ``season``.

    Months without contracts need no rows: they only affect the denominators, which come from
    market totals.
    """
    weights = market.recency * market.routine
    mean_month = np.average(market.months, weights=weights)
    month_variance = np.average((market.months - mean_month) ** 2, weights=weights)
    market_profile = np.bincount(market.months % 12, weights, 12) / weights.sum()

    month = F.col("month")
    recency = null_to_zero(_array_lookup(market.recency, month - int(market.months[0])))
    weighted_value = recency * F.col("routine")
    total = F.sum(weighted_value)
    recent_count = F.sum(recency * F.col("n"))

    def seasonal_factor(calendar_month: int) -> Column:
        month_share = F.try_divide(
            null_to_zero(F.sum(F.when(month % 12 == calendar_month, weighted_value))),
            total,
        )
        deviation = null_to_zero(
            F.try_divide(month_share, F.lit(float(market_profile[calendar_month]))) - 1
        )
        return 1 + deviation * recent_count / (recent_count + SEASON_CREDIBILITY)

    mean_offset = null_to_zero(
        F.try_divide(F.sum(weighted_value * (month - float(mean_month))), total)
    )
    drift = mean_offset / max(float(month_variance), 1.0)
    mean_size = float(market.routine.sum() / market.contracts.sum())
    residual = F.sum("routine") - mean_size * F.sum("n")
    agencies, prior_weight = estimate_shrinkage(
        history.groupBy("orgao_entidade_id").agg(
            F.sum("n").alias("n"),
            residual.alias("residual"),
            (
                F.sum("squares") - 2 * mean_size * residual - mean_size**2 * F.sum("n")
            ).alias("squares"),
            (recent_count / float(market.recency @ market.contracts)).alias(
                "frequency"
            ),
            (drift * recent_count / (recent_count + TREND_CREDIBILITY)).alias("drift"),
            F.lit(float(market.months[-1] - mean_month)).alias("age"),
            F.array(*map(seasonal_factor, range(12))).alias("season"),
        )
    )
    relative_size = 1 + F.col("residual") / (F.col("n") + prior_weight) / mean_size
    return agencies.withColumn("share", F.col("frequency") * relative_size)


def forecast_spend(
    facts: DataFrame,
    today: date,
    months: int = 12,
    first_year: int = FIRST_YEAR,
    routine_quantile: float = ROUTINE_QUANTILE,
) -> DataFrame:
    """Forecast spend per agency and future month from facts collected up to ``today``'s month.

    ``valor_previsto`` is the total expected value of contracts with a positive amount. It is the
    sum of ``valor_rotina`` (``tendencia`` times ``sazonalidade``) and ``valor_excepcional``, the
    average excess over ``routine_quantile``; most agencies will sign no contract that large in a
    given month. With a quantile of 1, all value is routine.

    The market's trend starts in ``first_year``; an agency with only older contracts gets a zero
    forecast. Contracts without an agency are forecast under a null id.
    """
    require_between("months", months, 1)
    first_month = first_year * 12
    last_month = _number(today)
    in_trend_window = F.col("month") >= first_month
    observed = _filter_signed_until(facts, last_month).filter(_is_collected_by(today))
    routine_cap = _compute_routine_cap(
        observed.filter(in_trend_window), routine_quantile
    )
    if routine_cap is None:
        return empty_df(facts.sparkSession, FORECAST_SCHEMA)
    history = materialize(_aggregate_history(observed, routine_cap))

    market = Market.of(history.filter(in_trend_window), first_month, last_month)
    horizons = np.arange(1, months + 1)
    market_trend, market_seasonality = market.outlook(last_month + horizons)
    horizon = F.col("horizonte")
    growth = F.greatest(
        1
        + F.col("drift")
        * (F.col("age") + _array_lookup(damped_trend_factor(horizons), horizon - 1)),
        F.lit(0.0),
    )
    trend = _array_lookup(market_trend, horizon - 1) * F.col("share") * growth
    seasonality = _array_lookup(market_seasonality, horizon - 1) * F.get(
        "season", (horizon + last_month) % 12
    )
    routine = trend * seasonality
    exceptional = routine * float(market.amount.sum() / market.routine.sum() - 1)
    return (
        _estimate_agency_shares(history, market)
        .withColumn("horizonte", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .select(
            "orgao_entidade_id",
            month_number_to_date(horizon + last_month),
            horizon,
            trend,
            seasonality,
            routine,
            exceptional,
            routine + exceptional,
        )
        .toDF(*FORECAST_SCHEMA.names)
    )


def backtest(facts: DataFrame, origin: date, first_year: int = FIRST_YEAR) -> DataFrame:
    """Forecast the next twelve months as of ``origin`` and compare the result with actuals.

    Returns one row per month with ``valor_real`` (the unadjusted sum of positive amounts signed
    that month), the forecast, and the RMSE across agencies for the forecast and two naive
    baselines: the same month of the previous year, and that year's monthly mean.
    """
    origin_month = _number(origin)
    month = F.col("month")
    monthly = (
        _filter_signed_until(facts, origin_month + 12)
        .filter(
            (month > origin_month)
            | (_is_collected_by(origin) & (month > origin_month - 12))
        )
        .groupBy("orgao_entidade_id", "month")
        .agg(F.sum("amount").alias("value"))
    )
    previous_year = monthly.filter(month <= origin_month)
    forecast_month = F.explode(
        F.sequence(F.lit(origin_month + 1), F.lit(origin_month + 12))
    )
    estimates = {
        "actual": monthly.filter(month > origin_month),
        "forecast": forecast_spend(facts, origin, first_year=first_year).select(
            "orgao_entidade_id", month_number("mes_ano"), "valor_previsto"
        ),
        "same_month": previous_year.withColumn("month", month + 12),
        "mean": previous_year.select(
            "orgao_entidade_id", forecast_month, F.col("value") / 12
        ),
    }

    def rmse(estimate_col: str) -> Column:
        return F.sqrt(F.avg((F.col(estimate_col) - F.col("actual")) ** 2))

    return (
        union(
            df.toDF("orgao_entidade_id", "month", name)
            for name, df in estimates.items()
        )
        .groupBy("orgao_entidade_id", "month")
        .agg(*[null_to_zero(F.sum(name)).alias(name) for name in estimates])
        .groupBy(month_number_to_date(month).alias("mes_ano"))
        .agg(
            F.sum("actual").alias("valor_real"),
            F.sum("forecast").alias("valor_previsto"),
            rmse("forecast").alias("erro_previsao"),
            rmse("same_month").alias("erro_mesmo_mes"),
            rmse("mean").alias("erro_media_anual"),
        )
        .orderBy("mes_ano")
    )
