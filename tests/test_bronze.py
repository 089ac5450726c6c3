"""Tests for API ingestion into the bronze layer. The API, URL and responses are synthetic."""

import json
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from tenderhouse.operators.months import count_rows_by_month
from tenderhouse.plans import bronze
from tenderhouse.plans.queries import api_to_warehouse, bronze_ingest
from tenderhouse.plans.takeover import take_over
from tenderhouse.sources import http_api
from tenderhouse.sources.http_api import HttpApi
from tenderhouse.sources.page_files import write_page_files
from tenderhouse.sources.paged_api import RecordedApi
from tenderhouse.sources.queries import source_paged_api
from tenderhouse.sources.store import TableStore
from tests.builders import (
    NOW,
    make_table_df,
    make_df_from_columns,
    page,
    record,
    collect_sorted_tuples,
    write_tables,
)


def answers(month: str, *pages: list | None) -> list[dict]:
    """Build the API response log for one month. A ``None`` page produces an HTTP 503."""
    totals = {
        "totalPaginas": len(pages),
        "totalRegistros": sum(map(len, filter(None, pages))),
    }
    return [
        {
            "fonte": 1,
            "ano_mes": month,
            "pagina": page_number,
            "tentativa": 1,
            "http_status": 503 if records is None else 200,
            "corpo": json.dumps({"data": records, **totals}),
        }
        for page_number, records in enumerate(pages, 1)
    ]


@dataclass
class SpyApi:
    """API spy that records requested months and raises ``KeyboardInterrupt`` at ``breaks_at``."""

    api: RecordedApi
    breaks_at: str | None = None
    asked: set[str] = field(default_factory=set)

    def fetch(self, ranges, within):
        self.asked.update(count_rows_by_month(ranges, "ano_mes"))
        if self.breaks_at in self.asked:
            raise KeyboardInterrupt
        return self.api.fetch(ranges, within)


def ingest(store: TableStore, responses: list[dict], **options) -> dict[str, str]:
    api = RecordedApi(make_table_df(store.spark, "api_respostas", responses))
    outcomes_df = bronze.ingest(store, api, api.months(), NOW, **options)
    return dict(collect_sorted_tuples(outcomes_df, "ano_mes", "outcome"))


def landed(store: TableStore) -> dict:
    rows = bronze.read_landed_pages(store).collect()
    return {
        (row.ano_mes, Path(row.path).name): json.loads(row.conteudo) for row in rows
    }


def test_complete_months_land_unchanged_and_are_overwritten_on_refetch(store):
    a = record("ação", 1.5, unknown={"nested": [None]})
    b = record("b")
    responses = (
        answers("202601", [], [], [a])
        + answers("202602", [b], None)
        + answers("202603", [a])
    )
    assert ingest(store, responses) == {
        "202601": "fetched",
        "202602": "failed",
        "202603": "fetched",
    }
    assert landed(store) == {
        ("202601", "pagina_0001.json"): [],
        ("202601", "pagina_0003.json"): [a],
        ("202603", "pagina_0001.json"): [a],
    }

    responses = (
        answers("202601", [b], [], [], [])
        + answers("202602", [b], [])
        + answers("202603", [b], None)
    )
    assert ingest(store, responses) == {
        "202601": "fetched",
        "202602": "fetched",
        "202603": "failed",
    }
    assert landed(store) == {
        ("202601", "pagina_0001.json"): [b],
        ("202602", "pagina_0001.json"): [b],
        ("202603", "pagina_0001.json"): [a],
    }
    manifests_df = store.read(bronze.MANIFEST_TABLE)
    assert collect_sorted_tuples(
        manifests_df, "ano_mes", "status", "total_paginas", "paginas_vazias"
    ) == [
        ("202601", "ok", 4, 3),
        ("202602", "ok", 2, 1),
        ("202603", "ok", 1, 0),
    ]


@pytest.mark.parametrize(
    "sources",
    [
        [-9_223_372_035, 3, 20, 9_223_372_035],
        [-(2**63), 3, 20, 9_223_372_037, 2**63 - 1],
    ],
)
def test_landed_pages_are_numbered_by_source_and_page_for_any_source_id(store, sources):
    responses = answers("202601", [record("a")], [record("b")])
    ingest(
        store,
        [{**response, "fonte": source} for source in sources for response in responses],
    )
    paths = dict(
        collect_sorted_tuples(bronze.read_landed_pages(store), "pagina", "path")
    ).values()
    assert [(Path(path).parts[0], Path(path).name) for path in paths] == [
        (f"fonte={source}", f"pagina_000{page_number}.json")
        for source in sources
        for page_number in (1, 2)
    ]


def test_warehouse_loads_large_source_ids_and_deduplicates_by_lowest_id(
    spark, tmp_path
):
    records_by_source = {
        10**13: [record("a", 1), record("b", 10)],
        2 * 10**10: [record("a", 100)],
    }
    responses = [
        {**answers("202601", records)[0], "fonte": source}
        for source, records in records_by_source.items()
    ]
    totals_df = api_to_warehouse(
        spark, write_tables(tmp_path, {"api_respostas": responses})
    )
    assert collect_sorted_tuples(totals_df, "total_contratos", "valor_total") == [
        (2, 110)
    ]


def test_new_records_on_last_page_are_detected_only_with_compare_records(store):
    ingest(store, answers("202601", [record("a")]))
    updated_responses = answers("202601", [record("a"), record("b")])
    assert ingest(store, updated_responses) == {"202601": "skipped"}
    assert ingest(store, updated_responses, compare_records=True) == {
        "202601": "fetched"
    }


def test_restart_requests_only_incomplete_months(spark, store):
    responses = answers("202101", [record("a")]) + answers("202102", [record("b")])
    recorded_api = RecordedApi(make_table_df(spark, "api_respostas", responses))
    with pytest.raises(KeyboardInterrupt):
        bronze.ingest(
            store, SpyApi(recorded_api, "202102"), recorded_api.months(), NOW, 1
        )

    api = SpyApi(recorded_api)
    outcomes_df = bronze.ingest(
        TableStore(spark, store.uri), api, recorded_api.months(), NOW
    )
    assert api.asked == {"202102"}
    assert collect_sorted_tuples(outcomes_df, "ano_mes", "outcome") == [
        ("202101", "skipped"),
        ("202102", "fetched"),
    ]


def test_concurrent_batches_commit_each_month_once(store):
    months = [f"2021{month:02d}" for month in range(1, 6)]
    responses = [
        response
        for month in months
        for response in answers(month, [record("a")], [record("b")])
    ]
    outcomes = ingest(store, responses, months_per_commit=1, waves_at_once=4)
    assert outcomes == dict.fromkeys(months, "fetched")
    manifests_df = TableStore(store.spark, store.uri).read(bronze.MANIFEST_TABLE)
    assert collect_sorted_tuples(manifests_df, "ano_mes", "total_registros") == [
        (month, 2) for month in months
    ]


def test_interrupted_ingest_keeps_committed_months_by_default(spark, tmp_path):
    months = [f"{year}{month:02d}" for year in (2021, 2022) for month in range(1, 8)]
    responses = [
        response for month in months for response in answers(month, [record("a")])
    ]
    data_dir = write_tables(
        tmp_path / "data", {"api_respostas": responses, "manifestos": []}
    )
    recorded_api = RecordedApi(make_table_df(spark, "api_respostas", responses))
    output_dir = str(tmp_path / "bronze")
    with pytest.raises(KeyboardInterrupt):
        bronze_ingest(spark, data_dir, output_dir, api=SpyApi(recorded_api, months[-1]))

    api = SpyApi(recorded_api)
    bronze_ingest(spark, data_dir, output_dir, api=api)
    assert api.asked == set(months[bronze.MONTHS_PER_COMMIT :])


def test_raw_json_is_preserved_verbatim(spark, store, tmp_path):
    raw_records = [
        '{"valorGlobal": 12345678901234567.89, "b":12345678.90,"c":1e400}',
        '{ "numeroControle" : "\\u00e7]", "x": -0.1234567890123456789012345 }',
        '"text"',
    ]
    data = "[ " + " ,\n".join(raw_records) + "]"
    responses = [
        {**answers("202601", [])[0], "corpo": f'{{"totalPaginas": 1, "data": {data}}} '}
    ]
    ingest(store, responses)
    assert collect_sorted_tuples(bronze.read_landed_pages(store), "conteudo") == [
        (data,)
    ]
    records_df = source_paged_api(
        spark, write_tables(tmp_path / "data", {"api_respostas": responses})
    )
    assert collect_sorted_tuples(records_df, "posicao", "registro") == list(
        enumerate(raw_records)
    )


def test_imported_manifests_skip_downloads_and_never_overwrite_existing_manifests(
    store, tmp_path
):
    legacy_manifests = {
        "2021_01": '{"status": "ok", "total_paginas": 1, "data_coleta": " then "}',
        "1/2021_02": '{"status": "ok", "total_pag',
        "1/2021_03": '{"status": "OK", "total_paginas": 1}',
        "1/2026_01": '{"status": "ok", "total_paginas": 1}',
    }
    for subdir, text in legacy_manifests.items():
        (tmp_path / "old" / subdir).mkdir(parents=True)
        (tmp_path / "old" / subdir / "_manifesto.json").write_text(text)
    assert collect_sorted_tuples(
        take_over(store, str(tmp_path / "old"), NOW).drop("path")
    ) == [
        (1, "202101", "adopted", 1, 0, 0, " then ", "skip"),
        (1, "202102", "unreadable", None, None, None, None, "download"),
        (1, "202103", "incomplete", None, None, None, None, "download"),
        (1, "202601", "adopted", 1, 0, 0, None, "recheck"),
    ]
    responses = (
        answers("202101", [], []) + answers("202102", []) + answers("202601", [], [])
    )
    assert ingest(store, responses) == {
        "202101": "skipped",
        "202102": "fetched",
        "202601": "fetched",
    }

    manifests = collect_sorted_tuples(store.read(bronze.MANIFEST_TABLE))
    take_over(store, str(tmp_path / "old"), NOW)
    assert collect_sorted_tuples(store.read(bronze.MANIFEST_TABLE)) == manifests


def test_no_manifest_is_written_if_landing_fails(store):
    Path(store.uri.removeprefix("file:")).mkdir()
    Path(store.uri.removeprefix("file:"), "pages").write_text(
        "a file where a folder belongs"
    )
    with pytest.raises(Exception, match="directory"):
        ingest(store, answers("202101", [record("a")]))
    assert TableStore(store.spark, store.uri).tables == []


def test_open_pages_supports_all_storage_layouts(spark, tmp_path):
    rows = [page(1, record("a")), page(2, record("b"), month="202402")]
    pages_df = make_table_df(spark, "paginas_brutas", rows)
    columns = ["pagina", "ano_mes", "conteudo"]
    write_tables(tmp_path / "data", {"paginas_brutas": rows})
    pages_df.write.partitionBy("ano_mes").parquet(str(tmp_path / "by_month"))
    # Write twice to simulate a task retry.
    for _ in range(2):
        write_page_files(pages_df, str(tmp_path / "files"))
    for layout in ("data", "data/paginas_brutas.parquet", "by_month", "files"):
        actual_df = bronze.open_pages(spark, str(tmp_path / layout))
        assert collect_sorted_tuples(actual_df, *columns) == collect_sorted_tuples(
            pages_df, *columns
        )


def test_failed_months_are_reported_and_return_no_records(spark, tmp_path):
    responses = answers("202101", [record("a")], None) + answers(
        "202102", [record("b")]
    )
    data_dir = write_tables(tmp_path / "data", {"api_respostas": responses})
    records_df = source_paged_api(spark, data_dir, str(tmp_path / "report"))
    assert collect_sorted_tuples(records_df, "numero_controle") == [("b",)]
    report_store = TableStore(spark, str(tmp_path / "report"))
    assert collect_sorted_tuples(report_store.read("failed_months")) == [(1, "202101")]


@pytest.mark.parametrize(
    ("statuses", "body", "waits"),
    [([429, None, 200], "third", [2, 4]), ([500] * 5 + [200], None, [2, 4, 8, 16])],
)
def test_requests_are_retried_with_exponential_backoff(
    monkeypatch, statuses, body, waits
):
    sleep_calls, status_iter = [], iter(statuses)
    monkeypatch.setattr(http_api, "sleep", sleep_calls.append)
    api = HttpApi(
        {1: "https://api.example/contracts"},
        get=lambda url, timeout: (next(status_iter), "third"),
    )
    request = {
        "fonte": 1,
        "pagina": 1,
        "dataInicial": "20240201",
        "dataFinal": "20240229",
    }
    assert (api.request_page(request), sleep_calls) == (body, waits)


def test_http_api_requests_each_page_once(spark, store, tmp_path):
    request_log = tmp_path / "requests.txt"

    def fake_get(url, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        return 200, json.dumps({"data": [query], "totalPaginas": 3})

    api = HttpApi(
        {1: "https://api.example/contracts?v=2"}, pause_seconds=0, get=fake_get
    )
    outcomes_df = bronze.ingest(
        store, api, make_df_from_columns(spark, fonte=[1], ano_mes=["202402"]), NOW
    )
    assert collect_sorted_tuples(outcomes_df) == [(1, "202402", "fetched", 3, 3, 0)]
    assert len(request_log.read_text().splitlines()) == 3
    assert landed(store)["202402", "pagina_0002.json"] == [
        {
            "v": "2",
            "dataInicial": "20240201",
            "dataFinal": "20240229",
            "pagina": "2",
            "tamanhoPagina": "500",
        }
    ]
