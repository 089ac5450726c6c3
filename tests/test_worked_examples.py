"""Test queries on small inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tenderhouse.catalog import QUERIES
from tenderhouse.schemas import TABLE_SCHEMAS
from tests.builders import collect_sorted_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, {**dict.fromkeys(TABLE_SCHEMAS, ()), **tables}
        )
        return collect_sorted_tuples(QUERIES[name](spark, data_dir))

    return run_query


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_contract_active_period_includes_signing_date_and_excludes_end_date(run):
    facts = make_rows(
        "data_assinatura data_vigencia_fim valor_global cnpj_contratada",
        (date(2020, 6, 1), date(2021, 2, 28), 1, "S"),
        (date(2021, 1, 31), date(2021, 3, 1), 10, "S"),
        (date(2021, 2, 1), date(2021, 4, 1), 100, None),
        (date(2021, 3, 1), date(2021, 1, 1), 1000, "T"),
        (date(2021, 1, 1), None, 1000, "T"),
        (date(2021, 1, 1), date(2022, 1, 1), 0, "T"),
    )
    actual = run("commitment_timeline", fato_contratos=facts)
    assert len(actual) == 120 and actual[:4] == [
        (date(2021, 1, 31), 2, 11, 1),
        (date(2021, 2, 28), 2, 110, 1),
        (date(2021, 3, 31), 1, 100, 0),
        (date(2021, 4, 30), 0, 0, 0),
    ]


def test_agency_scorecard_counts_each_risk_indicator(run):
    facts = make_rows(
        "cnpj_contratada ano_mes_coleta valor_global valor_inicial data_publicacao",
        *[("T", "202401", 10, 10, date(2024, 1, 21))] * 5,
        ("S", "202401", 50, 49, date(2024, 1, 22)),
        *[(None, "202401", 20, 0, None)] * 5,
        ("U", "202401", -5, 1, date(2024, 3, 1)),
    )
    common_fields = {"orgao_entidade_id": "A", "data_assinatura": date(2024, 1, 1)}
    actual = run(
        "agency_scorecard", fato_contratos=[{**fact, **common_fields} for fact in facts]
    )
    assert actual == [("A", None, 11, 200, 1, 1, 1, 2, "S", 25.0)]


def test_republished_contracts_must_appear_in_multiple_months(run):
    facts = make_rows(
        "id_contrato_origem ano_mes_coleta valor_global",
        ("a", "202402", 20),
        ("a", "202401", None),
        ("a", "202402", 30),
        ("a", None, 999),
        *[("b", "202401", 1)] * 2,
    )
    actual = run("republished_contracts", fato_contratos=facts)
    assert actual == [("a", 3, 2, "202401", "202402", None, 30, 3, 20)]


def test_late_arrivals_are_missed_before_lookback_or_when_page_count_is_unchanged(run):
    body = '{"totalPaginas": 2, "totalRegistros": 600}'
    months = ("202508", "202509", "202510", "202511", "202512")
    api_responses = make_rows(
        "fonte ano_mes pagina tentativa http_status corpo",
        *[(1, month, 1, 1, 200, body) for month in months],
    )
    manifests = make_rows(
        "fonte ano_mes status total_paginas total_registros",
        (1, "202508", "ok", 1, 500),
        (1, "202509", "ok", None, None),
        (1, "202510", "ok", 2, 599),
        (1, "202511", "ok", 2, 600),
        (1, "202512", "OK", 2, 600),
    )
    actual = run(
        "late_arrival_check", api_respostas=api_responses, manifestos=manifests
    )
    assert [row[4:] for row in actual] == [
        (1, 500, False, True),
        (0, 0, True, False),
        (2, 599, False, True),
        (2, 600, False, False),
        (None, None, True, False),
    ]


def test_density_of_two_delays_is_mean_of_two_gaussian_kernels(run):
    facts = make_rows(
        "data_assinatura data_publicacao",
        (date(2024, 1, 1), date(2024, 1, 1)),
        (date(2024, 1, 1), date(2024, 1, 3)),
        (date(2024, 1, 1), date(2025, 1, 1)),
        *[(date(2023, 1, 1), date(2023, 1, 5))] * 2,
    )
    actual = run("delay_density", fato_contratos=facts)
    bandwidth = math.sqrt(2) * 2**-0.2
    endpoint_density = (math.exp(-2) + math.exp(-((2 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(math.tau)
    )
    assert len(actual) == 100
    assert actual[0] == pytest.approx((2024, 0, -2 * bandwidth, endpoint_density))
    assert actual[99] == pytest.approx((2024, 99, 2 + 2 * bandwidth, endpoint_density))


def test_correlations_within_and_between_months(run):
    contracts = [(1, 1.0), (1, 100.0), (3, 100.0), (3, 10_000.0), (2, 0.5)]
    silver_rows = [
        {"data_assinatura": datetime(2024, m, 9), "valor_global": v}
        for m, v in contracts
    ]
    correlations = {
        (a, b): r for a, b, r in run("correlation_matrix", contratos_silver=silver_rows)
    }
    # After mean-centering, the months are [-1, -1, 1, 1] and the log amounts are [-2, 0, 0, 2].
    centered_amount_norm = math.sqrt(1 + 2 * 100**2 + 10_000**2 - 10_201**2 / 4)
    assert len(correlations) == 10
    assert {
        pair: r for pair, r in correlations.items() if r is not None
    } == pytest.approx(
        {
            ("mes", "log_valor"): 4 / (2 * math.sqrt(8)),
            ("mes", "valor_global"): 9_999 / (2 * centered_amount_norm),
            ("log_valor", "valor_global"): 19_998
            / (math.sqrt(8) * centered_amount_norm),
        }
    )
