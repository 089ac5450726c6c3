"""Tests for page files, silver files and the database export. All corrupt content is synthetic."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenderhouse.catalog import QUERIES
from tenderhouse.quality.folder_reports import write_folder_reports
from tenderhouse.schemas import SILVER_SCHEMA
from tenderhouse.sources.page_files import read_page_files, write_page_files
from tenderhouse.sources.pages import filter_latest_months, page_inventory, page_records
from tenderhouse.sources.silver_files import (
    UNREADABLE_FILES_TABLE,
    audit_silver_files,
    open_silver,
)
from tenderhouse.sources.tables import read_table
from tests.builders import (
    NOW,
    make_arrow_table,
    make_table_df,
    page,
    record,
    collect_sorted_tuples,
)


def test_page_files_round_trip(spark, awkward_dir, tmp_path):
    pages_df = read_table(spark, awkward_dir, "paginas_brutas")
    folder = str(tmp_path / "landing zone")
    assert write_page_files(pages_df, folder) == pages_df.count()
    columns = ["pagina", "ano_mes", "conteudo"]
    assert collect_sorted_tuples(
        read_page_files(spark, folder), *columns
    ) == collect_sorted_tuples(pages_df.fillna(""), *columns)


def test_page_inventory_classifies_every_file_in_legacy_landing_zone(spark, tmp_path):
    month_dir = tmp_path / "2024_01"
    month_dir.mkdir()
    contents = [
        b'[{"numeroControle": " a\\n"}, {}]',
        b"",
        b"[]",
        b'{"data": []}',
        b"[{}, 1]",
        b'[{"',
        b'["\xff"]',
    ]
    for page_number, content in enumerate(contents, 1):
        (month_dir / f"pagina_{page_number:04d}.json").write_bytes(content)
    (month_dir / "_manifesto.json").write_text("{}")
    assert collect_sorted_tuples(
        page_inventory(read_page_files(spark, str(tmp_path)))
    ) == [
        (1, "202401", "ok", 2, " a\n"),
        (2, "202401", "unreadable", 0, None),
        (3, "202401", "empty", 0, None),
        (4, "202401", "not_records", 0, None),
        (5, "202401", "not_records", 0, None),
        (6, "202401", "unreadable", 0, None),
        (7, "202401", "unreadable", 0, None),
    ]


def test_month_filter_prunes_files_before_reading(spark, tmp_path):
    rows = [
        page(page_number, record("a"), month="202402") for page_number in range(1000)
    ] + [page(1000)]
    write_page_files(make_table_df(spark, "paginas_brutas", rows), str(tmp_path))
    pages_df = read_page_files(spark, str(tmp_path))
    (tmp_path / "ano_mes=202401" / "pagina_1000.json").unlink()
    assert pages_df.count() == 1001
    assert page_records(filter_latest_months(pages_df, 1)).count() == 1000


def test_page_records_supports_json_key_overrides(spark):
    pages_df = make_table_df(
        spark, "paginas_brutas", [page(1, record("ignored", controle="A"))]
    )
    records_df = page_records(pages_df, json_keys={"numero_controle": "controle"})
    assert collect_sorted_tuples(records_df, "numero_controle", "valor_global") == [
        ("A", "100")
    ]


def test_filter_latest_months_counts_only_months_with_data(spark):
    pages_df = make_table_df(
        spark,
        "paginas_brutas",
        [{"ano_mes": m} for m in ("202101", "202303", "202512")],
    )
    assert collect_sorted_tuples(filter_latest_months(pages_df, 2), "ano_mes") == [
        ("202303",),
        ("202512",),
    ]
    assert (
        filter_latest_months(pages_df, 9).count()
        == filter_latest_months(pages_df, None).count()
        == 3
    )
    with pytest.raises(ValueError):
        filter_latest_months(pages_df, 0)


def write_silver_file(
    path: Path, rows: list[dict], drop_columns: tuple[str, ...] = ()
) -> None:
    columns = [name for name in SILVER_SCHEMA.names if name not in drop_columns]
    pq.write_table(make_arrow_table("contratos_silver", rows).select(columns), path)


def test_silver_audit_handles_missing_columns_and_corrupt_files(store, tmp_path):
    folder = tmp_path / "silver"
    folder.mkdir()
    row = {"valor_parcelas": 0.0, "nome_unidade": ""}
    write_silver_file(
        folder / "old.parquet", [{**row, "ano_mes_coleta": "202101"}], ("nome_unidade",)
    )
    write_silver_file(folder / "new.parquet", [row, {}])
    (folder / "broken.parquet").write_text("not Parquet")
    coverage_df = audit_silver_files(store, str(folder))
    assert collect_sorted_tuples(coverage_df) == [
        ("202101", 1, 1, 0, None),
        ("202401", 2, 1, 1, None),
    ]
    unreadable_files = [
        Path(row.path).name for row in store.read(UNREADABLE_FILES_TABLE).collect()
    ]
    assert unreadable_files == ["broken.parquet"]


def test_open_silver_uses_file_order_when_order_column_is_missing(spark, tmp_path):
    write_silver_file(tmp_path / "month.parquet", [{"id": "z"}, {"id": "a"}])
    single_file_df = open_silver(spark, str(tmp_path / "month.parquet"))
    assert collect_sorted_tuples(single_file_df, "ordem", "id") == [(0, "z"), (1, "a")]
    write_silver_file(tmp_path / "more + ação 100%.parquet", [{"id": "y"}, {"id": "b"}])
    assert collect_sorted_tuples(
        open_silver(spark, str(tmp_path)), "ordem", "id"
    ) == list(enumerate("zayb"))


@pytest.fixture
def damaged_folder(tmp_path) -> Path:
    """Write four Parquet files: valid, valid but empty, zero-byte, and partially corrupt."""
    folder = tmp_path / "data" / "contratos_silver.parquet"
    folder.mkdir(parents=True)
    valid_rows = [{"valor_global": 5.0, "data_assinatura": NOW}, {"valor_global": 7.0}]
    write_silver_file(folder / "contratos_2024_01.parquet", valid_rows)
    write_silver_file(folder / "contratos_2024_02.parquet", [])
    (folder / "contratos_2024_03.parquet").touch()

    corrupt_path = folder / "contratos_2024_04.parquet"
    rows = [{"ano_mes_coleta": "202404", "processo": str(n)} for n in range(2000)]
    pq.write_table(
        make_arrow_table("contratos_silver", rows), corrupt_path, row_group_size=1000
    )
    column_index = pq.read_schema(corrupt_path).get_field_index("processo")
    with corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path)
            .row_group(1)
            .column(column_index)
            .data_page_offset
        )
        file.write(b"\xff" * 40)
    return folder


def test_reports_skip_and_list_corrupt_files_but_accept_empty_files(
    store, damaged_folder
):
    months_df = write_folder_reports(store, str(damaged_folder), NOW)
    assert collect_sorted_tuples(months_df) == [
        ("202401", "ok", 2, 2, 1, 5, 2 * (27 - 3) - 1),
        ("202402", "empty", 0, 0, 0, 0, 0),
        ("202403", "unreadable", 0, 0, 0, 0, 0),
        ("202404", "unreadable", 0, 0, 0, 0, 0),
    ]
    reasons = dict(
        collect_sorted_tuples(store.read(UNREADABLE_FILES_TABLE), "path", "reason")
    )
    assert list(reasons) == ["contratos_2024_03.parquet", "contratos_2024_04.parquet"]
    assert "of its 2000 rows" in reasons["contratos_2024_04.parquet"]
    assert collect_sorted_tuples(store.read("profile_overview"), "total_rows") == [(2,)]
    assert collect_sorted_tuples(store.read("monthly_series"), "valor_total") == [(5,)]


def test_query_skips_corrupt_files_and_strict_load_raises(
    spark, damaged_folder, caplog
):
    overview_df = QUERIES["profile_overview"](spark, str(damaged_folder.parent))
    assert collect_sorted_tuples(overview_df, "total_rows") == [(2,)]
    assert "2024_04" in caplog.text and "2024_02" not in caplog.text
    with pytest.raises(ValueError, match="2024_03"):
        open_silver(spark, str(damaged_folder), skip_unreadable=False)


def test_all_silver_profiles_charts_and_models_run_on_silver_store(
    spark, small_dir, store
):
    QUERIES["silver_build"](spark, small_dir, store.uri)
    queries = [
        query
        for query in QUERIES.values()
        if "open_silver(" in inspect.getsource(query)
    ]
    queries += [
        query for query in QUERIES.values() if "_base(" in inspect.getsource(query)
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), store.uri).collect(), queries
        )
    assert len(queries) == 16 and all(results)


def test_large_month_is_split_across_folders(spark, tmp_path):
    page_numbers = [1, 9_999, 10_000, 25_000]
    write_page_files(
        make_table_df(spark, "paginas_brutas", map(page, page_numbers)), str(tmp_path)
    )
    actual = collect_sorted_tuples(
        read_page_files(spark, str(tmp_path)), "pagina", "path"
    )
    assert [page_number for page_number, _ in actual] == page_numbers
    assert len({Path(path).parent for _, path in actual}) == 3
