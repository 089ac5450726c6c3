"""Tests for the corpus pipeline stages. Low-quality texts and credentials are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tenderhouse.llm.queries import default_piece_model
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents


def write_labels(data_dir, labels: dict[int, int]) -> str:
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    table = pa.table([list(labels), list(labels.values())], schema=schema)
    pq.write_table(table, data_dir / "labels.parquet")
    return str(data_dir)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, write_labels(tmp_path, {})).isEmpty()
