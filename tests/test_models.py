"""Test models against brute force, held-out rows and known patterns. All suppliers are fictional."""

from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderhouse.models import (
    categories,
    forecast,
    identities,
    outliers,
    queries,
    scoring,
)
from tenderhouse.sources.tables import read_table
from tests.builders import make_table_df, collect_sorted_tuples, write_tables
from tests.comparison import assert_same_rows, connect_duckdb

CUT_OFF = queries.CUT_OFF


def compute_reference_clipping(amounts: list[float]) -> tuple:
    x, iterations = np.log10(amounts), 0
    while (inliers := x[np.abs(x - x.mean()) <= 3 * x.std() + 1e-12]).size < x.size:
        x, iterations = inliers, iterations + 1
    bounds = [float(10 ** (x.mean() + sign * 3 * x.std())) for sign in (-1, 1)]
    return len(amounts), len(amounts) - x.size, iterations, *bounds


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_amount_bounds_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = connect_duckdb(data_dir).sql(
        """SELECT categoria_processo, list(valor_global::DOUBLE) FROM fato_contratos
        WHERE valor_global BETWEEN 1 AND 1e10 GROUP BY ALL"""
    )
    expected = [
        (category, *compute_reference_clipping(amounts))
        for category, amounts in groups.fetchall()
    ]
    assert_same_rows(queries.amount_outlier_bounds(spark, data_dir).collect(), expected)


def test_amount_bounds_handle_constant_borderline_and_multi_iteration_groups(spark):
    groups = {
        "constant": [0.1 + 7] * 7,
        "exactly three deviations": [10] * 9 + [70],
        None: [100] * 40 + [101, 110, 300, 1e4, 1e10],
    }
    facts = [
        {"categoria_processo": g, "valor_global": v}
        for g, values in groups.items()
        for v in values
    ]
    actual = outliers.amount_bounds(
        make_table_df(spark, "fato_contratos", facts)
    ).collect()
    assert_same_rows(
        actual,
        [
            (group, *compute_reference_clipping(values))
            for group, values in groups.items()
        ],
    )
    assert sorted(row.n_outliers for row in actual) == [0, 0, 5]


def test_category_model_beats_majority_class_baseline_on_held_out_rows(
    spark, sample_dir
):
    test_rows = (
        queries.category_from_text(spark, sample_dir).filter("role = 'test'").collect()
    )
    accuracy = np.mean([row.predicted_id == row.actual_id for row in test_rows])
    baseline_accuracy = Counter(row.actual_id for row in test_rows).most_common(1)[0][
        1
    ] / len(test_rows)
    assert accuracy >= baseline_accuracy + 0.25


def test_category_model_ignores_case_and_handles_missing_text(spark):
    examples = [("Merenda escolar", -7)] * 3 + [("Pavimentação de ruas", 2**40)] * 2
    rows = [
        {"objeto_contrato": text, "categoria_processo_id": label}
        for text, label in examples
    ]
    rows += [
        {"objeto_contrato": text}
        for text in ("PAVIMENTAÇÃO", "pavimentação", None, " ", "zzz")
    ]
    silver_df = make_table_df(spark, "contratos_silver", rows)
    predictions = (
        categories.predict_categories(silver_df, CUT_OFF).orderBy("ordem").collect()
    )
    assert [row.predicted_id for row in predictions] == [2**40, 2**40, -7, -7, -7]
    assert all(row.role == "fill" and 0 <= row.confidence <= 1 for row in predictions)
    untrained_df = categories.predict_categories(silver_df, "202001")
    assert set(collect_sorted_tuples(untrained_df, "predicted_id", "confidence")) == {
        (None, None)
    }


def test_category_model_uses_rarest_token_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(300_000))
    examples = [
        (common_text, 1),
        (common_text, 1),
        (f"{common_text} rare", 2),
        ("w0", 2),
        ("rare", None),
    ]
    rows = [
        {"objeto_contrato": text, "categoria_processo_id": label}
        for text, label in examples
    ]
    silver_df = make_table_df(spark, "contratos_silver", rows)
    [prediction] = categories.predict_categories(silver_df, CUT_OFF).collect()
    likelihood_1 = 1 / (600_000 + 300_001)
    likelihood_2 = 2 / (300_002 + 300_001)
    assert (prediction.predicted_id, prediction.confidence) == (
        2,
        pytest.approx(likelihood_2 / (likelihood_1 + likelihood_2)),
    )


def test_late_risk_beats_constant_baseline_on_held_out_rows(spark, sample_dir):
    is_late, risk = np.array(
        collect_sorted_tuples(
            queries.late_publication_risk(spark, sample_dir), "tardia", "risco"
        )
    ).T
    assert np.mean((risk - is_late) ** 2) <= 0.96 * is_late.var()


def test_expected_amount_beats_constant_baseline_on_held_out_rows(spark, sample_dir):
    actual, residuals = np.array(
        collect_sorted_tuples(
            queries.expected_amount_model(spark, sample_dir), "log_valor", "desvio"
        )
    ).T
    assert np.sqrt(np.mean(residuals**2)) <= 0.9 * actual.std()


@pytest.mark.parametrize(
    ("model", "score", "outcome", "changed"),
    [
        (
            scoring.late_publication_risk,
            "risco",
            "data_publicacao",
            "data_assinatura + 99",
        ),
        (scoring.expected_amount, "log_previsto", "valor_global", "77.00"),
    ],
)
def test_scoring_handles_edge_cases_without_target_leakage(
    spark, awkward_dir, model, score, outcome, changed
):
    facts_df = read_table(spark, awkward_dir, "fato_contratos")
    scores = dict(collect_sorted_tuples(model(facts_df, CUT_OFF), "id_contrato", score))
    assert scores and np.isfinite(list(scores.values())).all()
    modified_df = facts_df.withColumn(
        outcome, F.expr(f"if(ano_mes_coleta >= '{CUT_OFF}', {changed}, {outcome})")
    )
    rescored = dict(
        collect_sorted_tuples(model(modified_df, CUT_OFF), "id_contrato", score)
    )
    assert {key: rescored[key] for key in scores} == pytest.approx(scores)
    assert set(collect_sorted_tuples(model(facts_df, "200001"), score)) == {(None,)}


def make_seasonal_contracts(missing_month: str | None = None) -> list[dict]:
    """Build contracts for two agencies at a 3:1 ratio, with volume doubling every December."""
    return [
        {
            "orgao_entidade_id": agency,
            "valor_global": 1000,
            "data_assinatura": date(year, month, 10),
            "ano_mes_coleta": collection_month,
        }
        for year in range(2021, 2026)
        for month in range(1, 13)
        for collection_month in (
            f"{year}{month:02d}",
            f"{year + month // 12}{month % 12 + 1:02d}",
        )
        for agency in "AAAB" * (2 if month == 12 else 1)
        if collection_month != missing_month
    ]


@pytest.mark.parametrize("missing_month", [None, "202510"])
def test_forecast_recovers_level_and_seasonality_despite_missing_month(
    spark, missing_month
):
    invalid_rows = [
        {},
        {
            "orgao_entidade_id": "C",
            "valor_global": 5,
            "data_assinatura": date(2052, 1, 1),
        },
    ]
    facts_df = make_table_df(
        spark, "fato_contratos", make_seasonal_contracts(missing_month) + invalid_rows
    )
    actual = collect_sorted_tuples(
        forecast.forecast_spend(facts_df, date(2025, 12, 31)),
        "orgao_entidade_id",
        "mes_ano",
        "valor_previsto",
    )
    assert actual == [
        (
            agency,
            date(2026, month, 1),
            pytest.approx(base_spend * (2 if month == 12 else 1), rel=0.2),
        )
        for agency, base_spend in (("A", 6000), ("B", 2000))
        for month in range(1, 13)
    ]


def test_forecast_follows_trend_and_separates_outlier_contract(spark):
    facts = [
        {
            **fact,
            "valor_global": round(
                1000 * 1.3 ** ((fact["data_assinatura"] - date(2021, 1, 1)).days / 365)
            ),
        }
        for fact in make_seasonal_contracts()
    ]
    facts[-30]["valor_global"] = 9e9
    forecast_df = forecast.forecast_spend(
        make_table_df(spark, "fato_contratos", facts), date(2025, 12, 31)
    )
    last_year_spend = (
        sum(f["valor_global"] for f in facts if f["data_assinatura"].year == 2025) - 9e9
    )
    totals_df = forecast_df.groupBy().sum(
        "valor_rotina", "valor_excepcional", "valor_previsto"
    )
    routine, exceptional, total = totals_df.first()
    assert 1.1 < routine / last_year_spend < 1.4
    assert 9e9 / 5 < exceptional < 9e9 and total == pytest.approx(routine + exceptional)


def test_forecast_for_agency_with_only_old_contracts_depends_on_first_year(spark):
    old_contract = {
        "orgao_entidade_id": "old",
        "valor_global": 1000,
        "data_assinatura": date(2020, 5, 1),
    }
    facts_df = make_table_df(
        spark, "fato_contratos", [*make_seasonal_contracts(), old_contract]
    )
    for first_year, is_active in ((2021, False), (2020, True)):
        forecast_df = forecast.forecast_spend(
            facts_df, date(2025, 12, 31), first_year=first_year
        )
        values = collect_sorted_tuples(
            forecast_df.filter("orgao_entidade_id = 'old'"), "valor_previsto"
        )
        assert [value > 0 for (value,) in values] == [is_active] * 12


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_forecast_is_finite_on_edge_case_tables(spark, request, tables):
    predictions = queries.spend_forecast(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert set(Counter(row.orgao_entidade_id for row in predictions).values()) <= {12}
    assert all(0 <= row.valor_previsto < 1e15 for row in predictions)


def test_forecast_beats_both_baselines_on_total_spend_of_held_out_months(
    spark, sample_dir
):
    backtest_rows = queries.spend_forecast_backtest(spark, sample_dir).collect()
    expected_totals = connect_duckdb(sample_dir).sql(
        """SELECT date_trunc('month', data_assinatura)::DATE, sum(valor_global)::DOUBLE
        FROM fato_contratos WHERE year(data_assinatura) = 2025 AND valor_global > 0 GROUP BY ALL"""
    )
    assert len(backtest_rows) == 12
    assert_same_rows(
        [(row.mes_ano, row.valor_real) for row in backtest_rows],
        expected_totals.fetchall(),
    )
    forecast_error = sum(row.erro_previsao for row in backtest_rows)
    assert forecast_error < sum(row.erro_mesmo_mes for row in backtest_rows)
    assert forecast_error < sum(row.erro_media_anual for row in backtest_rows)


def test_backtest_computes_errors_on_synthetic_data(spark):
    facts_df = make_table_df(spark, "fato_contratos", make_seasonal_contracts())
    june = forecast.backtest(facts_df, date(2024, 12, 31)).collect()[5]
    assert (june.mes_ano, june.valor_real) == (date(2025, 6, 1), 8000)
    assert [june.erro_mesmo_mes, june.erro_media_anual] == pytest.approx([0, 0])
    relative_error = june.valor_previsto / 8000 - 1
    assert june.erro_previsao == pytest.approx(
        abs(relative_error) * np.sqrt((6000**2 + 2000**2) / 2)
    )


def collect_entity_groups(spark, suppliers: list[tuple]) -> set[frozenset]:
    rows = [
        {"ni_fornecedor": tax_id, "nome_contratada": name} for tax_id, name in suppliers
    ]
    matches = identities.match_suppliers(
        make_table_df(spark, "contratos_silver", rows)
    ).collect()
    assert sum(row.n_contratos for row in matches) == len(rows)
    return {
        frozenset(row[:2] for row in matches if row.entidade == entity)
        for entity in {row.entidade for row in matches}
    }


def test_entity_resolution_merges_variants_but_not_distinct_suppliers_with_same_name(
    spark,
):
    expected = [
        [
            ("11222333000181", "Aurora Soluções Ltda"),
            ("11.222.333/0001-81", "AURORA PARTICIPAÇÕES S/A"),
            ("11222333000262", "AURORA  SOLUCOES LTDA."),
            ("12122333000181", "AURORA SOLUÇÕES"),
            ("11222333000181", "nan"),
            ("", "aurora soluções eireli"),
            (None, "AURORA PARTICIPACOS SA"),
        ],
        [("99888777000100", "Aurora Soluções Ltda")],
        [("12345678901", "MARIA DA SILVA"), ("123.456.789-01", "Maria Silva")],
        [("98765432100", "MARIA DA SILVA")],
        [("EX00000001", "北斗 商事"), ("00000000000", "北斗 商事")],
        [("00000000000", "Padaria Horizonte"), (None, "PADARIA HORISONTE ME")],
        [(None, "ANA")],
        [(None, "ADA")],
        [(None, None), ("", "")],
    ]
    assert collect_entity_groups(spark, sum(expected, [])) == set(
        map(frozenset, expected)
    )


def test_names_with_random_typos_match_correct_supplier(spark):
    rng = Random(5)
    expected = []
    for _ in range(150):
        name = "".join(rng.choices("ABCDEFGHIJ", k=8)) + " COMERCIO"
        index = rng.randrange(7)
        typo = rng.choice(["", "X", name[index] * 2])
        tax_id = str(rng.randrange(10**13, 10**14))
        expected.append(
            [(tax_id, f"{name} LTDA"), ("", name[:index] + typo + name[index + 1 :])]
        )
    assert collect_entity_groups(spark, sum(expected, [])) == set(
        map(frozenset, expected)
    )


def test_short_names_are_fuzzy_matched_with_lower_min_fuzzy_length(spark):
    silver_df = make_table_df(
        spark, "contratos_silver", [{"nome_contratada": n} for n in ("ALFA", "ALVA")]
    )
    matches_df = identities.match_suppliers(silver_df, min_fuzzy_length=4)
    assert collect_sorted_tuples(matches_df, "entidade") == [("nome:ALFA",)] * 2


def test_top_entities_merge_variants_and_branches_regardless_of_name(spark, tmp_path):
    contracts = [
        ("11222333000181", "Aurora Ltda", 30.0),
        ("11.222.333/0001-81", "Aurora Ltda", 30.0),
        ("11222333000262", "Filial Norte", 30.0),
        ("99888777000100", "Aurora Ltda", 80.0),
        ("99888777000100", "Aurora Ltda", 2e10),
        ("11222333001", "Maria", 1.0),
        (None, None, 500.0),
    ]
    rows = [
        dict(zip(("ni_fornecedor", "nome_contratada", "valor_global"), c))
        for c in contracts
    ]
    data_dir = write_tables(tmp_path, {"contratos_silver": rows})
    assert collect_sorted_tuples(
        queries.top_supplier_entities(spark, data_dir, n=2)
    ) == [
        (1, "11222333000181", "Aurora Ltda", 3, 3, 90),
        (2, "99888777000100", "Aurora Ltda", 1, 2, 80),
    ]


def test_manually_entered_suppliers_are_all_counted_and_variants_merged(
    spark, sample_dir
):
    matches = queries.typed_supplier_matching(spark, sample_dir).collect()
    manual_entries_df = read_table(spark, sample_dir, "fornecedores_digitados")
    assert sum(row.n_contratos for row in matches) == manual_entries_df.count()
    assert len({row.entidade for row in matches}) < len(
        {row.ni_fornecedor for row in matches}
    )
