"""Test that streaming matches batch regardless of arrival order, batch boundaries and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tenderhouse.plans.silver import read_stored_silver
from tenderhouse.sources.store import TableStore
from tenderhouse.streaming import queries, splitting, sql, validation
from tests.awkward import generate_edge_case_tables
from tests.builders import page, record, collect_sorted_tuples, write_tables
from tests.comparison import assert_matches_sql

SOURCE_TABLE_BY_QUERY = {
    "stream_refresh": "paginas_brutas",
    "stream_validation": "contratos_brutos",
    "stream_splitting_alerts": "contratos_brutos",
    "stream_agency_upsert": "contratos_silver",
}


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""
    for commit_file in (output_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_stream_matches_batch_with_out_of_order_input_and_replay(spark, tmp_path, name):
    rows = generate_edge_case_tables(seed=2)[SOURCE_TABLE_BY_QUERY[name]]
    Random(0).shuffle(rows)
    output_dir = tmp_path / "output"
    for batch_id in range(3):
        data_dir = write_tables(
            tmp_path / "data", {SOURCE_TABLE_BY_QUERY[name]: rows[batch_id::3]}
        )
        result_df = getattr(queries, name)(spark, data_dir, str(output_dir))
        if batch_id == 1:
            delete_checkpoint_commit(output_dir, 1)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, getattr(sql, name.upper()), data_dir)

    if name == "stream_validation":
        quarantine_df = TableStore(spark, str(output_dir)).read(
            validation.QUARANTINE_TABLE
        )
        bad_record_count = result_df.agg(F.sum("bad_records")).first()[0]
        assert (
            quarantine_df.count()
            == quarantine_df.select("ordem").distinct().count()
            == bad_record_count
        )


def test_late_page_with_lower_number_takes_precedence_in_deduplication(spark, tmp_path):
    output_dir = str(tmp_path / "output")

    def run_batch(*pages) -> list[tuple]:
        data_dir = write_tables(tmp_path / "data", {"paginas_brutas": pages})
        return collect_sorted_tuples(
            queries.stream_refresh(spark, data_dir, output_dir), "id", "valor_global"
        )

    def list_silver_files() -> set[str]:
        return set(read_stored_silver(TableStore(spark, output_dir)).inputFiles())

    initial_pages = [
        page(5, record("a", 5), record("b", 5), record("c", 2e10)),
        page(6, record("z"), month="202402"),
    ]
    assert run_batch(*initial_pages) == [("a", 5), ("b", 5), ("z", 100)]
    files_before = list_silver_files()
    late_pages = [page(1, record("a", 1), record("b", 2e10)), page(9, record("c", 9))]
    assert run_batch(*late_pages) == [("a", 1), ("z", 100)]
    assert ["202402" in path for path in files_before & list_silver_files()] == [True]


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_validation", [validation.SEEN_RECORDS_TABLE]),
        (
            "stream_splitting_alerts",
            [splitting.CONTRACT_ARRIVALS_TABLE, splitting.ALERTS_TABLE],
        ),
    ],
)
def test_batch_skips_unaffected_partitions_and_cleans_up_scratch(
    spark, tmp_path, name, tables
):
    def make_contracts(month: int, count: int) -> list[dict]:
        party_fields = {
            "orgao_entidade": {"cnpj": "A"},
            "tipo_pessoa": "PJ",
            "ni_fornecedor": "S",
        }
        date_fields = {
            "ano_mes": f"20240{month}",
            "recebido_em": datetime(2024, month, 1),
        }
        sequence_numbers = range(100 * month, 100 * month + count)
        return [
            {
                **party_fields,
                **date_fields,
                "ordem": n,
                "numero_controle": str(n),
                "valor_global": "1",
            }
            for n in sequence_numbers
        ]

    def run_batch(rows: list[dict]):
        data_dir = write_tables(tmp_path / "data", {"contratos_brutos": rows})
        return getattr(queries, name)(spark, data_dir, str(tmp_path / "output"))

    def read_february_files() -> dict[Path, bytes]:
        folders = [tmp_path / "output" / table for table in tables]
        paths = [
            path for folder in folders for path in folder.glob("*/*=2024*02/*.parquet")
        ]
        return {path: path.read_bytes() for path in paths}

    run_batch(make_contracts(1, 5) + make_contracts(2, 5) + make_contracts(3, 4))
    february_files = read_february_files()
    assert len(february_files) == len(tables)
    # Deliberately corrupt the February files so that any batch that reads them fails.
    for path, content in february_files.items():
        path.write_bytes(bytes(len(content)))

    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(scratch_dir.iterdir())
    result_df = run_batch(make_contracts(1, 1) + make_contracts(3, 5))
    assert (
        read_february_files().keys() == february_files.keys()
        and set(scratch_dir.iterdir()) == scratch_before
    )

    for path, content in february_files.items():
        path.write_bytes(content)
    assert_matches_sql(result_df, getattr(sql, name.upper()), str(tmp_path / "data"))
