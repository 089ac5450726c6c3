"""Tests for the quality classifier on held-out rows. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tenderhouse.llm import queries
from tenderhouse.llm.additive import AdditiveModel, BoostingConfig
from tenderhouse.llm.corpus import read_labels
from tenderhouse.llm.quality import QualityClassifier
from tenderhouse.llm.text_features import FEATURES, extract_text_features
from tests.builders import make_df_from_columns, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def text_of_kind(seed: int) -> str:
    """Return clean text for odd seeds, otherwise all-caps, repetitive or symbol-heavy text."""
    text = generate_text(seed, 40 + seed % 200)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 90,
        text.replace(" ", "#$ "),
    ]
    return text if seed % 2 else low_quality_texts[seed % 3]


def test_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array([None, "Go go go 1!\nabcd#\nabcd#"]))[1],
        )
    )
    expected = {
        "bytes": 23,
        "upper_case": 1 / 23,
        "symbols": 2 / 23,
        "word_length": 18 / 6,
        "distinct_words": 4 / 6,
        "commonest_word": 2 / 6,
        "doubled_words": 2 / 6,
        "finished_lines": 1 / 3,
        "distinct_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not extract_text_features(pa.array([None, ""], pa.string())).any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(pairs: int) -> tuple[AdditiveModel, float]:
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingConfig(pairs=pairs)
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]
    assert accuracy > 0.95 and fit_and_evaluate(pairs=0)[1] < 0.6


def test_drops_low_quality_texts_and_scores_edge_case_rows(spark):
    train_df = with_clashing_columns(
        documents(spark, [*map(text_of_kind, range(300)), *EDGE_CASE_ROWS])
    )
    label_rows = [(i, i % 2) for i in range(300)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (-1, None),
        (999, 1),
    ]
    labels_df = make_df_from_columns(
        spark,
        doc_id=[i for i, _ in label_rows],
        quality=[label for _, label in label_rows],
    )
    classifier = QualityClassifier.fit(train_df, labels_df, max_training_rows=200)

    test_df = with_clashing_columns(
        documents(spark, map(text_of_kind, range(1000, 1100)))
    )
    assert collect_sorted_tuples(classifier.filter(test_df)) == collect_sorted_tuples(
        test_df.filter("doc_id % 2 = 1")
    )
    scores = collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", classifier.score())
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2]
    assert ("symbols",) in classifier.tables()


def test_score_defaults_to_one_half_without_training_data(spark):
    labels_df = make_df_from_columns(spark, doc_id=[1], quality=[1])
    classifier = QualityClassifier.fit(documents(spark, []), labels_df)
    assert collect_sorted_tuples(
        documents(spark, ["a", None]).select(classifier.score())
    ) == [(0.5,), (0.5,)]
    assert classifier.filter(documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    labels_df = read_labels(spark, sample_dir)
    label_pairs = collect_sorted_tuples(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "predicted", "quality"
    )
    assert np.mean([predicted == quality for predicted, quality in label_pairs]) >= 0.95

    flip_label_expr = "if(held_out, 1 - quality, quality) AS quality"
    flipped_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", flip_label_expr
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(scores_df)
