"""Tests for data quality rules, validation suites and reports."""

import pytest

from tenderhouse.catalog import QUERIES
from tenderhouse.charts import sql as chart_sql
from tenderhouse.quality import profiles, rules, suites
from tenderhouse.quality import sql as quality_sql
from tenderhouse.quality.integrity import check_primary_key
from tenderhouse.sources.store import TableStore
from tenderhouse.sources.tables import read_table
from tests.builders import (
    make_table_df,
    make_df_from_columns,
    page,
    record,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql


def test_mostly_threshold_is_inclusive_and_ignores_nulls(spark):
    df = make_df_from_columns(spark, x=["good"] * 19 + ["bad"] + [None] * 5)
    checks = [
        rules.matches_regex("x", "good", mostly, name=str(mostly))
        for mostly in (0.95, 0.98)
    ]
    assert collect_sorted_tuples(rules.evaluate_rules(df, checks)) == [
        ("0.95", "x", 25, 5, 1, 5.0, True),
        ("0.98", "x", 25, 5, 1, 5.0, False),
    ]


def test_unique_rule_counts_every_occurrence_of_a_duplicate(spark):
    df = make_df_from_columns(spark, g="AAAAAB", x=["a", "a", "b", None, None, "a"])
    result_df = rules.evaluate_rules(df, [rules.unique("x")], by=["g"])
    assert collect_sorted_tuples(result_df, "g", "null_count", "violations") == [
        ("A", 2, 2),
        ("B", 0, 0),
    ]


def test_missing_column_fails_only_its_own_rules(spark):
    checks = [rules.exists("gone"), rules.unique("x.gone"), rules.not_null("x")]
    result_df = rules.evaluate_rules(make_df_from_columns(spark, x=[1]), checks)
    assert collect_sorted_tuples(result_df, "column_name", "success") == [
        ("gone", False),
        ("x", True),
        ("x.gone", False),
    ]


def test_extended_suite_fails_on_missing_source_column(spark, small_dir, tmp_path):
    raw_df = read_table(spark, small_dir, "contratos_brutos").drop(
        "ni_fornecedor", "numero_controle"
    )
    raw_df.write.parquet(str(tmp_path / "contratos_brutos.parquet"))
    result_df = QUERIES["suite_extended"](spark, str(tmp_path))
    assert result_df.count() == 15
    exists_df = result_df.filter("rule = 'exists'")
    assert collect_sorted_tuples(exists_df, "violations", "success") == [
        (raw_df.count(), False)
    ]


def test_empty_suite_succeeds(spark):
    result_df = rules.verdict(
        rules.evaluate_rules(make_df_from_columns(spark, x=[1]), [])
    )
    assert collect_sorted_tuples(
        result_df, "rules_evaluated", "success_pct", "success"
    ) == [(0, None, True)]


def test_validate_pages_stores_verdict_and_raises_without_records(spark, store):
    pages_df = make_table_df(
        spark, "paginas_brutas", [page(1, record("a", -1)), page(2, month="202402")]
    )
    suites.validate_pages(store, pages_df, suites.TOLERANT_SUITE)
    assert collect_sorted_tuples(store.read(suites.VERDICT_TABLE)) == [
        (1, 5, 4, 1, 80.0, False)
    ]
    with pytest.raises(suites.NoRecordsError):
        suites.validate_pages(
            store, pages_df, suites.ValidationSuite(suites.RECENT_SUITE.rules, months=1)
        )


def test_issue_severity_thresholds_are_exclusive(spark):
    missing_counts = {
        "id": 0,
        "processo": 100,
        "numero_contrato": 300,
        "objeto_contrato": 301,
    }
    rows = [
        {name: "" if i < n else "x" for name, n in missing_counts.items()}
        for i in range(1000)
    ]
    silver_df = make_table_df(spark, "contratos_silver", rows)
    counts_df = profiles.month_counts(silver_df)
    issues_df = profiles.issues_by_severity(
        profiles.column_profile(counts_df), profiles.overview(counts_df)
    )
    severity_by_issue = dict(collect_sorted_tuples(issues_df, "issue", "level"))
    assert [severity_by_issue.get(name) for name in missing_counts] == [
        None,
        "BAIXO",
        "ALTO",
        "CRÍTICO",
    ]


def test_null_and_duplicate_keys_violate_primary_key(spark):
    result_df = check_primary_key(make_df_from_columns(spark, key=[1, 1, 2, None]), "t")
    assert collect_sorted_tuples(
        result_df, "checked", "violations", "distinct_values"
    ) == [(4, 3, 1)]


@pytest.mark.parametrize(
    ("report", "statements", "parts"),
    [
        ("quality_report", quality_sql, 6),
        ("gold_chart_datasets", chart_sql, 8),
        ("silver_chart_datasets", chart_sql, 5),
    ],
)
def test_rerun_overwrites_all_report_tables(
    spark, awkward_dir, small_dir, tmp_path, report, statements, parts
):
    for data_dir in (awkward_dir, small_dir):
        QUERIES[report](spark, data_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    table_names = [name for name in store.tables if name not in ("index", "issues")]
    assert len(table_names) == parts
    for name in table_names:
        unordered_sql = f"SELECT * FROM ({getattr(statements, name.upper())})"
        assert_matches_sql(store.read(name), unordered_sql, small_dir)
