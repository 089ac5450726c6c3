"""Tests for language model token counts, probability normalization and held-out scores."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderhouse.llm import maxent, queries, sql
from tenderhouse.llm.language_model import LanguageModel
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)


def test_slot_probabilities_sum_to_one_given_context():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(maxent.FEATURES * 100, maxent.FAN_OUT)).astype(
        np.float32
    )
    softmax = maxent.HierarchicalSoftmax(
        weights, rng.integers(1, 999, maxent.SLOTS).astype(float)
    )
    tokens = maxent.Tokens.of(pa.array(["a b c"] * maxent.SLOTS))
    slots = np.array(
        [[5, 6, 7, last_slot] for last_slot in range(maxent.SLOTS)]
    ).ravel()
    assert np.exp(
        softmax.log_probabilities(tokens, slots)[3::4]
    ).sum() == pytest.approx(1, 1e-5)


def test_edge_case_counts_are_exact_regardless_of_head_size(spark):
    train_data = [
        *EDGE_CASE_ROWS,
        *[{"text": generate_text(seed, 300, "bb")} for seed in range(20)],
    ]
    test_data = [
        *EDGE_CASE_ROWS,
        {"doc_id": 1, "text": f"unseen {generate_text(50, 200, 'bb')}"},
    ]
    counts = Counter(
        token for row in train_data for token in [*words_of(row["text"]), None]
    )
    expected, total = [], counts.total()
    for row in test_data:
        token_counts = [counts[token] for token in [*words_of(row["text"]), None]]
        base_score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        expected.append(
            (
                row["doc_id"],
                len(token_counts),
                sum(n > 0 for n in token_counts),
                total,
                base_score,
            )
        )

    train_data, test_data = (
        with_clashing_columns(documents(spark, rows))
        for rows in (train_data, test_data)
    )
    small_head_scores, large_head_scores = (
        collect_sorted_tuples(
            LanguageModel.fit(train_data, head_size=size).score(test_data)
        )
        for size in (256, 10**6)
    )
    assert_same_rows([row[:-1] for row in small_head_scores], expected)
    assert_same_rows(small_head_scores, large_head_scores)
    assert all(-math.inf < row[-1] < 0 for row in small_head_scores)


def test_learns_word_order_and_skip_grams(spark):
    rng = Random(0)

    def generate_phrases(word_pairs: dict[str, str], count: int) -> str:
        first_words = rng.choices(list(word_pairs), k=count)
        return " ".join(
            f"{word} w{rng.randrange(5000)} {word_pairs[word]}" for word in first_words
        )

    correct_pairs = {"either": "or", "neither": "nor"}
    swapped_pairs = {"either": "nor", "neither": "or"}
    train_df = documents(
        spark, [generate_phrases(correct_pairs, 200) for _ in range(300)]
    ).coalesce(2)
    test_df = documents(
        spark,
        [generate_phrases(correct_pairs, 100), generate_phrases(swapped_pairs, 100)],
    )
    scores_df = LanguageModel.fit(train_df, epochs=2).score(test_df)
    (_, base_score, correct_score), (_, _, swapped_score) = collect_sorted_tuples(
        scores_df, "doc_id", "base_score", "score"
    )
    assert correct_score > base_score + 50 and correct_score > swapped_score + 20


def test_fit_and_score_handle_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    [row] = model.score(documents(spark, ["two words"])).collect()
    assert row[1:5] == (3, 0, 0, 0.0) and math.isfinite(row.score)


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_matches_sql(scores_df.drop("score"), sql.UNIGRAM_SCORES, sample_dir)
    base_scores, scores = np.array(
        collect_sorted_tuples(scores_df.filter("held_out"), "base_score", "score")
    ).T
    assert (scores > base_scores).mean() > 0.95
