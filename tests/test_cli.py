"""Tests for the command-line interface."""

import pytest

from tenderhouse.catalog import QUERIES
from tenderhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main(["--now", "2026-03-21", *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_stream_processes_backlog_and_output_can_be_compacted(run, small_dir, tmp_path):
    run("stream", small_dir, tmp_path, "validation")
    run("compact", tmp_path, "quarantine")
    assert "/quarantine/version=" in run("show", tmp_path, "--unused")


def test_list_prints_every_query_with_description(run):
    assert len(run("list").splitlines()) == 2 * len(QUERIES)
