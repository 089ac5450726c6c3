"""Tests for temperature sampling: exponent selection and per-source token quotas."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderhouse.llm import queries
from tenderhouse.llm.corpus import read_documents
from tenderhouse.llm.mixing import MixtureConfig, sample_mixture, mix_documents
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns, words_of

SIZES = np.array([100.0, 1000.0, 50_000.0])
SOURCES = np.array([3.0, 1.0, 1.0])


def weights(exponent: float) -> np.ndarray:
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def test_exponent_meets_entropy_target():
    source_weights = weights(
        MixtureConfig(entropy=0.7, max_epochs=1000).exponent(SIZES, SOURCES)
    )
    assert -(source_weights @ np.log(source_weights)) == pytest.approx(
        0.7 * math.log(5)
    )
    assert MixtureConfig(entropy=0).exponent(SIZES, SOURCES) == 1
    assert MixtureConfig(entropy=1, max_epochs=1000).exponent(SIZES, SOURCES) < 1e-6


def test_max_epochs_takes_precedence_over_entropy_target():
    config = MixtureConfig(budget_tokens=20_000, entropy=1, max_epochs=3)
    assert weights(config.exponent(SIZES, SOURCES))[0] * 20_000 / 100 == pytest.approx(
        3
    )
    with pytest.raises(ValueError):
        MixtureConfig(budget_share=2, max_epochs=1).exponent(SIZES, SOURCES)


def test_sampling_fills_quotas_evenly_regardless_of_partitioning(spark, many_tasks):
    sources = ["hot"] * 900 + ["middle"] * 150 + [None] * 40
    rows = [
        {"source": source, "n_chars": 10 + n % 11} for n, source in enumerate(sources)
    ]
    config = MixtureConfig(
        budget_tokens=12_000, entropy=0.9, max_epochs=3.5, block_tokens=200
    )
    samples_df = sample_mixture(documents(spark, rows), config, F.col("n_chars"))
    samples = samples_df.collect()

    source_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["n_chars"]
    raw_weights = {
        source: size ** samples[0].exponent for source, size in source_sizes.items()
    }
    for source, size in source_sizes.items():
        source_samples = [sample for sample in samples if sample.source == source]
        quota = 12_000 * raw_weights[source] / sum(raw_weights.values())
        assert source_samples[0].weight == pytest.approx(quota / 12_000)
        assert sum(sample.n_tokens for sample in source_samples) == pytest.approx(
            quota, abs=10
        )
        first_half_tokens = sum(
            sample.n_tokens for sample in source_samples if sample.position < 0.5
        )
        assert first_half_tokens == pytest.approx(quota / 2, abs=10)
        sample_counts = Counter(sample.doc_id for sample in source_samples)
        distinct_counts = {
            sample_counts[n]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        }
        assert distinct_counts == {math.floor(quota / size), math.ceil(quota / size)}

    repartitioned_samples_df = sample_mixture(
        documents(many_tasks, rows).repartition(5), config, F.col("n_chars")
    )
    assert collect_sorted_tuples(repartitioned_samples_df) == collect_sorted_tuples(
        samples_df
    )
    mixed_df = mix_documents(documents(spark, rows), config, F.col("n_chars"))
    assert collect_sorted_tuples(mixed_df, "doc_id") == collect_sorted_tuples(
        samples_df, "doc_id"
    )


def test_samples_edge_case_rows_except_null_ids(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    valid_df = docs_df.filter("doc_id IS NOT NULL")
    mixed_df = mix_documents(docs_df, MixtureConfig(budget_share=2, entropy=0))
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(
        valid_df.union(valid_df)
    )


def test_empty_input_returns_no_samples(spark):
    assert mix_documents(documents(spark, [])).isEmpty()


def test_query_meets_token_budget(spark, sample_dir):
    texts = dict(
        collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text")
    )
    token_counts = {doc_id: len(words_of(text)) + 1 for doc_id, text in texts.items()}
    samples = collect_sorted_tuples(
        queries.source_mixture(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert set(samples) <= set(token_counts.items())
    assert sum(n for _, n in samples) == pytest.approx(
        0.8 * sum(token_counts.values()), rel=0.01
    )
