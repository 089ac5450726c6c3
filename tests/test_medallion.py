"""End-to-end tests for the medallion pipeline, from raw pages to the star schema."""

from datetime import datetime

import pytest

from tenderhouse.analytics.spending import yearly_headlines
from tenderhouse.plans.medallion import MedallionPipeline
from tests.builders import NOW, make_table_df, page, record, collect_sorted_tuples


def make_medallion(spark, output_dir, *pages, **options) -> MedallionPipeline:
    return MedallionPipeline(
        make_table_df(spark, "paginas_brutas", pages),
        str(output_dir),
        **{"now": NOW, **options}
    )


def collect_yearly_totals(pipeline: MedallionPipeline) -> list[tuple]:
    return collect_sorted_tuples(
        yearly_headlines(pipeline.star()), "total_contratos", "valor_total"
    )


def test_restart_does_not_load_rejected_month(spark, tmp_path):
    unnamed_type_page = page(1, record("a", 1, tipoContrato={"id": 7}), month="202401")
    named_type_page = page(
        2, record("b", 10, tipoContrato={"id": 7, "nome": "Seven"}), month="202402"
    )
    pipeline = make_medallion(spark, tmp_path, unnamed_type_page, named_type_page)
    for _ in range(2):
        pipeline.run(["silver", "gold"])
        assert collect_yearly_totals(pipeline) == [(1, 10)]


def test_refresh_loads_late_arriving_pages_into_gold_within_lookback_window(
    spark, tmp_path
):
    initial_pages = [
        page(1, record("a", 1), month="202401"),
        page(2, record("b", 10), month="202601"),
    ]
    late_pages = [
        page(3, record("c", 100), month="202401"),
        page(4, record("d", 1000), month="202601"),
    ]
    make_medallion(spark, tmp_path, *initial_pages).run(["silver", "gold"])
    pipeline = make_medallion(
        spark,
        tmp_path,
        *initial_pages,
        *late_pages,
        now=datetime(2026, 3, 22),
        refresh=True
    )
    pipeline.run(["silver", "gold"])
    assert collect_yearly_totals(pipeline) == [(3, 1011)]


def test_validation_is_skipped_for_unchanged_pages(spark, tmp_path):
    def run_validation(*pages) -> list[str]:
        pipeline = make_medallion(spark, tmp_path, *pages)
        pipeline.run(["validation"])
        return pipeline.store("validation").read("rule_results").inputFiles()

    initial_files = run_validation(page(1, record("a")))
    assert (
        run_validation(page(1, record("a")))
        == initial_files
        != run_validation(page(1, record("a")), page(2))
    )
