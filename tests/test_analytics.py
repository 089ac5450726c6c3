"""Tests for analytics business rules, query parameters and approximation error bounds."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderhouse.analytics import (
    approximate,
    concentration,
    oversight,
    queries,
    spending,
)
from tenderhouse.analytics.sql import SPENDING
from tenderhouse.charts import gold as charts
from tenderhouse.sources.star import Star
from tests.builders import make_star, collect_sorted_tuples
from tests.comparison import connect_duckdb

SIGNING_DATE = date(2024, 1, 15)


def test_tied_suppliers_share_cumulative_percentage_in_table_but_not_chart(spark):
    star = make_star(
        spark,
        [
            {"cnpj_contratada": c, "valor_global": v}
            for c, v in zip("abc", (40, 40, 20))
        ],
    )
    table_df = concentration.supplier_pareto(star)
    chart_df = charts.supplier_name_pareto(charts.fact_cells(star), star)
    assert [row.pct_acumulado for row in table_df.collect()] == [80, 80, 100]
    assert [row.pct_acum for row in chart_df.collect()] == [40, 80, 100]


def test_contract_ending_on_reference_date_is_inactive(spark):
    end_dates = [SIGNING_DATE, SIGNING_DATE + timedelta(1), None]
    facts = [
        {
            "valor_global": 1,
            "data_assinatura": SIGNING_DATE,
            "data_vigencia_fim": end_date,
        }
        for end_date in end_dates
    ]
    result_df = spending.active_commitments(make_star(spark, facts), SIGNING_DATE)
    assert collect_sorted_tuples(result_df, "qtd_total", "contratos_ativos") == [(3, 1)]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([(100, 150), (100, 80), (0, 50)], (3, 1, Decimal("15.00"))),
        (
            [(30000, 30001), (30000, 30001), (30000, "30002.50")],
            (3, 3, Decimal("0.01")),
        ),
    ],
)
def test_mean_amendment_variation(spark, amounts, expected):
    facts = [
        {"valor_inicial": a, "valor_global": b, "data_assinatura": SIGNING_DATE}
        for a, b in amounts
    ]
    result_df = oversight.amendment_variation(make_star(spark, facts))
    assert collect_sorted_tuples(
        result_df, "total", "com_aditivo", "variacao_media_pct"
    ) == [expected]


def test_detects_contract_splitting_across_month_boundary_ignoring_republications(
    spark,
):
    base_fact = {"orgao_entidade_id": "A", "cnpj_contratada": "S", "valor_global": 1}
    signings = [
        ("a", 0),
        ("b", 1),
        ("b", 1),
        (None, 20),
        (None, 20),
        ("c", 29),
        ("d", 30),
    ]
    facts = [
        {
            **base_fact,
            "id_contrato_origem": source_id,
            "data_assinatura": SIGNING_DATE + timedelta(days),
        }
        for source_id, days in signings
    ]
    result_df = oversight.splitting_rolling_window(make_star(spark, facts))
    assert collect_sorted_tuples(result_df) == [
        ("A", "S", SIGNING_DATE, SIGNING_DATE + timedelta(29), 5, 5)
    ]


@pytest.mark.parametrize(
    ("query", "name", "allowed", "refused"),
    [
        (queries.top_agencies, "n", (1, 100), (0, 101)),
        (queries.supplier_pareto, "n", (5, 100), (4, 101)),
        (queries.education_agencies, "n", (1, 200), (0, 201)),
        (queries.agency_top_contracts, "n", (1, 500), (0, 501)),
        (queries.root_concentration, "n", (5, 50), (4, 51)),
        (queries.contract_splitting, "min_contracts", (2,), (1,)),
        (queries.search_agency, "n", (1, 500), (0, 501)),
        (queries.search_supplier, "n", (1, 500), (0, 501)),
        (queries.search_agency, "term", ("abc",), ("ab",)),
        (queries.search_supplier, "term", ("abc",), ("",)),
    ],
)
def test_parameter_bounds(spark, small_dir, query, name, allowed, refused):
    for value in allowed:
        query(spark, small_dir, **{name: value})
    for value in refused:
        with pytest.raises(ValueError):
            query(spark, small_dir, **{name: value})


def test_year_parameters(spark, small_dir):
    for query in (queries.yearly_by_type, queries.monthly_seasonality):
        assert {row.ano for row in query(spark, small_dir, 2023, 2024).collect()} == {
            2023,
            2024,
        }


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual: list, expected: list, num_estimates: int) -> None:
    """Assert rows match, allowing an error of 5% or 2 in the last ``num_estimates`` columns."""
    exact_counts = {row[:-num_estimates]: row[-num_estimates:] for row in expected}
    assert len(actual) == len(expected)
    for row in actual:
        for estimate, exact in zip(
            row[-num_estimates:], exact_counts[row[:-num_estimates]]
        ):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_dashboard_metrics_are_within_tolerance(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""SELECT
               ['ano_modalidade', 'ano', 'modalidade', 'total'][grouping(ano, id_modalidade) + 1],
               ano, id_modalidade, count(*), sum(valor_global), count(DISTINCT cnpj_contratada),
               count(DISTINCT orgao_entidade_id)
        FROM (SELECT *, year(data_assinatura) AS ano FROM fato_contratos)
        GROUP BY CUBE (ano, id_modalidade)""")
    assert_estimates_close(
        queries.approx_named_metrics(spark, data_dir).collect(), expected.fetchall(), 2
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_sql = (
        f"SELECT modalidade, list(valor_global::DOUBLE) FROM {SPENDING} GROUP BY ALL"
    )
    groups = dict(connect_duckdb(data_dir).sql(amounts_sql).fetchall())
    actual = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.modalidade: row.n for row in actual} == {
        name: len(x) for name, x in groups.items()
    }
    for name, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(approximate.PERCENTILES, estimates):
            assert (
                np.less(groups[name], estimate).sum()
                <= (percentile / 100 + 0.001) * n + 1
            )
            assert (
                np.less_equal(groups[name], estimate).sum()
                >= (percentile / 100 - 0.001) * n - 1
            )


def test_rolling_suppliers_from_incremental_summaries(spark, data_dir, store):
    facts_df = Star.from_folder(spark, data_dir).facts
    cutoff_id = facts_df.agg(F.avg("id_contrato")).first()[0]
    initial_star = Star.from_frames(
        {"fato_contratos": facts_df.filter(F.col("id_contrato") <= cutoff_id)}
    )
    approximate.update_monthly_summaries(store, initial_star)
    queries.approx_rolling_suppliers(spark, data_dir, store.uri)
    result_df = queries.approx_rolling_suppliers(spark, data_dir, store.uri)
    expected = connect_duckdb(data_dir).sql("""WITH f AS (
            SELECT orgao_entidade_id, cnpj_contratada,
                   date_trunc('month', data_assinatura)::DATE AS m
            FROM fato_contratos WHERE valor_global > 0 AND year(m) BETWEEN 2021 AND 2026
        )
        SELECT orgao_entidade_id, last_month, count(*), count(DISTINCT cnpj_contratada)
        FROM (SELECT DISTINCT orgao_entidade_id, m AS last_month FROM f)
        JOIN f USING (orgao_entidade_id)
        WHERE date_diff('month', m, last_month) BETWEEN 0 AND 11 GROUP BY ALL""")
    assert_estimates_close(result_df.collect(), expected.fetchall(), 1)


def test_rebuilds_summaries_after_facts_are_replaced(spark, store):
    def update_and_collect_counts(suppliers: dict[int, str]) -> list[tuple]:
        base_fact = {
            "orgao_entidade_id": "A",
            "valor_global": 1,
            "data_assinatura": SIGNING_DATE,
        }
        facts = [
            {**base_fact, "id_contrato": contract_id, "cnpj_contratada": supplier_id}
            for contract_id, supplier_id in suppliers.items()
        ]
        summaries_df = approximate.update_monthly_summaries(
            store, make_star(spark, facts)
        )
        return collect_sorted_tuples(
            approximate.rolling_suppliers(summaries_df),
            "contratos_12m",
            "fornecedores_12m",
        )

    assert update_and_collect_counts({1: "x", 2: "y"}) == [(2, 2)]
    assert update_and_collect_counts({1: "x", 3: "x"}) == [(2, 1)]
