"""Tests for cleaning, resuming and refreshing the silver layer. The truncated page is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenderhouse.plans import reconciliation, silver
from tenderhouse.runtime.filesystem import Folder
from tenderhouse.sources.tables import read_table
from tests.builders import NOW, make_table_df, page, record, collect_sorted_tuples


def make_pages_df(spark, *pages):
    return make_table_df(spark, "paginas_brutas", pages)


def test_build_deduplicates_by_first_occurrence_and_reports_dropped_data(spark, store):
    pages_df = make_pages_df(
        spark,
        page(2, record("A", 2), record("huge", 5), record(None, 6)),
        page(1, record("A", 1), record(" A", 3), record("huge", 2e10), record(None, 4)),
        page(
            3,
            record("", 7, numeroControleCompra="A"),
            record("cap", 1e10),
            month="202402",
        ),
        {"pagina": 4, "conteudo": '[{"numeroControle": "cut off"}'},
    )
    silver.build(store, pages_df, NOW)
    assert collect_sorted_tuples(
        silver.read_stored_silver(store), "ano_mes_coleta", "id", "valor_global"
    ) == [
        ("202401", "", 4),
        ("202401", "A", 1),
        ("202401", "A", 3),
        ("202402", "A", 7),
        ("202402", "cap", 1e10),
    ]
    assert collect_sorted_tuples(store.read(silver.CLEANING_REPORT_TABLE)) == [
        ("202401", 7, 3, 1, 3),
        ("202402", 2, 0, 0, 2),
    ]
    assert collect_sorted_tuples(store.read(silver.SKIPPED_PAGES_TABLE)) == [
        ("202401", 4, "unreadable")
    ]
    for path in silver.read_stored_silver(store).inputFiles():
        assert Path(path).parent.name in (
            "ano_mes_coleta=202401",
            "ano_mes_coleta=202402",
        )
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_resume_reprocesses_uncommitted_month_and_keeps_committed_months(
    spark, store, monkeypatch
):
    silver.build(store, make_pages_df(spark, page(1, record("old"))), NOW)
    files_before = set(silver.read_stored_silver(store).inputFiles())
    pages_df = make_pages_df(
        spark,
        page(1, record("new")),
        page(2, record("b"), month="202402"),
        page(3, month="202403"),
    )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", raise_interrupt)
        silver.resume(store, pages_df, NOW)

    assert collect_sorted_tuples(
        silver.with_totals(silver.resume(store, pages_df, NOW), store)
    ) == [
        ("202401", "kept", 1, 100),
        ("202402", "cleaned", 1, 100),
        ("202403", "empty", 0, 0),
    ]
    assert collect_sorted_tuples(silver.read_stored_silver(store), "id") == [
        ("b",),
        ("old",),
    ]
    assert files_before < set(silver.read_stored_silver(store).inputFiles())


def test_late_records_rebuild_only_months_in_lookback_window(spark, store):
    def make_raw_contracts_df(*months):
        return make_table_df(
            spark,
            "contratos_brutos",
            [{"ano_mes": m, "numero_controle": str(i)} for i, m in enumerate(months)],
        )

    initial_months = ["202508", "202509", "202510"]
    silver.refresh(store, make_raw_contracts_df(*initial_months), datetime(2026, 2, 1))
    actions_df = silver.refresh(
        store, make_raw_contracts_df(*initial_months, "202508", "202509", "202101"), NOW
    )
    report_df = silver.with_totals(actions_df, store)
    assert collect_sorted_tuples(
        report_df, "ano_mes", "action", "late_records", "n_contratos"
    ) == [
        ("202101", "new", 1, 1),
        ("202508", "frozen", 1, 1),
        ("202509", "rebuilt", 1, 2),
        ("202510", "unchanged", 0, 1),
    ]
    rewritten_df = silver.read_stored_silver(store).filter(f"data_coleta = '{NOW}'")
    assert set(collect_sorted_tuples(rewritten_df, "ano_mes_coleta")) == {
        ("202101",),
        ("202509",),
    }


def test_quarantine_counts_match_reconciliation_totals(spark, store, awkward_dir):
    reconciliation_df = reconciliation.reconcile(
        store, read_table(spark, awkward_dir, "contratos_brutos")
    )
    totals = (
        reconciliation_df.groupBy().sum("duplicates", "over_cap", "redelivered").first()
    )
    quarantine_counts_df = (
        store.read(reconciliation.QUARANTINE_TABLE).groupBy("reason").sum("copies")
    )
    assert collect_sorted_tuples(quarantine_counts_df) == list(
        zip(["duplicate", "over_cap", "redelivered"], totals)
    )


def test_build_warns_when_month_has_no_ids(spark, store, caplog):
    without_ids = [record(None, id="a"), record(None, id="b")]
    with_ids = [record("a"), record("b")]
    silver.build(
        store,
        make_pages_df(spark, page(1, *without_ids), page(2, *with_ids, month="202402")),
        NOW,
    )
    assert "month 202401" in caplog.text and "202402" not in caplog.text
