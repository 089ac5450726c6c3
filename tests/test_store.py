"""Tests for the table store and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.scratch import (
    materialize,
    materialize_all,
    scratch_folder,
    scratch_scope,
    staged,
)
from tenderhouse.runtime.session import write_defaults
from tenderhouse.sources.store import TableStore
from tests.builders import make_df_from_columns, collect_sorted_tuples


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.uri)


def test_publish_is_atomic_when_a_write_fails(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.publish({"a": spark.range(5), "b": failing_df})
    for reader in (store, reopen_store(store)):
        assert (reader.read("a").count(), reader.read("b").count()) == (1, 1)


def test_month_partition_values_round_trip_as_strings(spark, store):
    months = ["202401", "007", "", " 202401", "2024/01", "a%20b", "x*[1]", None]
    with store.update() as update:
        update.append(
            "t", make_df_from_columns(spark, month=months, n=range(8)), "month"
        )
    assert collect_sorted_tuples(reopen_store(store).read("t"), "n", "month") == list(
        enumerate(months)
    )
    assert store.months("t") == set(months)


def test_replace_months_overwrites_or_clears_only_target_partitions(spark, store):
    with store.update() as update:
        update.append(
            "t", make_df_from_columns(spark, month="ABC", n=[1, 2, 3]), "month"
        )
    files_before = set(store.read("t").inputFiles())
    with store.update() as update:
        update.replace_months(
            "t", make_df_from_columns(spark, month="B", n=[20]), "month", {"B", "C"}
        )
    assert collect_sorted_tuples(store.read("t")) == [("A", 1), ("B", 20)]
    assert len(files_before & set(store.read("t").inputFiles())) == 1
    assert [folder[-7:] for folder in store.unused_folders()] == ["month=B", "month=C"]


def test_adding_and_replacing_months_does_not_modify_attached_files(
    spark, store, tmp_path
):
    existing_df = make_df_from_columns(spark, month=["A", "B", None], n=[1, 2, 3])
    existing_df.write.parquet(str(tmp_path / "existing"))
    with store.update() as update:
        update.create("t", existing_df.schema, "month")
        update.attach("t", str(tmp_path / "existing"))
        update.replace_months(
            "t", make_df_from_columns(spark, month="BC", n=[20, 30]), "month", {"B"}
        )
    assert collect_sorted_tuples(store.read("t")) == [
        (None, 3),
        ("A", 1),
        ("B", 20),
        ("C", 30),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "existing"))
    ) == collect_sorted_tuples(existing_df)


def test_reader_keeps_its_snapshot_when_table_is_overwritten(spark, store):
    store.publish({"t": spark.range(3)})
    old_df = store.read("t")
    store.publish({"t": old_df.select((F.col("id") * 2).alias("id"))})
    assert (collect_sorted_tuples(old_df), collect_sorted_tuples(store.read("t"))) == (
        [(0,), (1,), (2,)],
        [(0,), (2,), (4,)],
    )
    assert len(store.unused_folders()) == 1


def test_store_opens_latest_snapshot(store):
    for number in range(25):
        with store.update() as update:
            update.note("number", number)
        assert reopen_store(store).note("number") == number


def test_second_concurrent_writer_fails_with_commit_conflict(spark, store):
    second_writer = reopen_store(store)
    store.publish({"t": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.publish({"t": spark.range(2)})
    assert reopen_store(store).read("t").count() == 1


def test_append_rejects_schema_mismatch(spark, store):
    store.publish({"t": spark.range(1)})
    with pytest.raises(ValueError, match="holds"), store.update() as update:
        update.append("t", make_df_from_columns(spark, id=["text"]))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        files = [Path(path.removeprefix("file:")) for path in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_write_defaults_respect_session_config_and_reset_on_exit(spark):
    session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"
    with write_defaults(session):
        assert session.conf.get(key) == "8000"
    assert session.conf.get(key, None) is None
    session.conf.set(key, "7000")
    with write_defaults(session):
        assert session.conf.get(key) == "7000"


@pytest.mark.parametrize("month_column", ["month", None])
def test_compaction_preserves_rows_and_reduces_file_count(spark, store, month_column):
    for n in range(3):
        with store.update() as update:
            update.append(
                "t", make_df_from_columns(spark, month="A", n=[n]), month_column
            )
    store.compact("t")
    assert collect_sorted_tuples(store.read("t")) == [("A", 0), ("A", 1), ("A", 2)]
    assert len(store.read("t").inputFiles()) == 1


def test_scratch_scope_deletes_scratch_tables_but_not_retained_results(spark):
    with scratch_scope() as retain:
        scratch_dfs = materialize_all(spark.range(3), spark.range(2))
        files = [path for df in scratch_dfs for path in df.inputFiles()]
        retained_df = retain(scratch_dfs[0].union(scratch_dfs[1]))
    assert files and not any(Folder(spark, path).exists() for path in files)
    assert retained_df.count() == 5
