"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderhouse.llm import queries, sql
from tenderhouse.llm.chosen_paths import Forest, compute_minhash_sketches
from tenderhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
    words_of,
)


def cluster_by_brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            labels[a] != labels[b]
            and overlap
            and 5 * overlap >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def make_word_sequence(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"change{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_chains_threshold_cases_and_large_clusters(spark):
    cluster_text = generate_text(1, 200)
    hub_text = generate_text(2, 200)
    shared_prefix = generate_text(3, 60)
    texts = [
        # Transitive chain: adjacent texts exceed the threshold, but the first and last are disjoint.
        *[make_word_sequence(start, start + 60) for start in range(0, 70, 5)],
        # One pair exactly at the Jaccard threshold and one just below it.
        *(
            make_word_sequence(1000, 1091),
            make_word_sequence(1010, 1101),
            make_word_sequence(2000, 2090),
            make_word_sequence(2010, 2100),
        ),
        # Large clusters spanning many leaves and blocks, with members above and below the threshold.
        *[
            replace_random_words(cluster_text, 1 + seed % 16, seed)
            for seed in range(120)
        ],
        *[replace_random_words(hub_text, 9, seed) for seed in range(60)],
        hub_text,
        *[
            f"{shared_prefix} {generate_text(seed, 10 + seed % 40)}"
            for seed in range(100, 160)
        ],
        *["one", "ONE", "One two", "one\ttwo", "É", "é", *[generate_text(4, 30)] * 50],
    ]
    Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), shingle_words=2, leaf_size=8, block_size=16
    )
    assert collect_sorted_tuples(result_df) == cluster_by_brute_force(texts, 2)


def test_meets_recall_target_for_pairs_at_threshold(spark):
    starts = range(0, 400_000, 1000)
    texts = [
        make_word_sequence(start + shift, start + shift + 94)
        for start in starts
        for shift in (0, 10)
    ]
    duplicates_df = find_near_duplicates(documents(spark, texts)).filter("not kept")
    assert duplicates_df.filter("component_id = doc_id - 1").count() >= 0.99 * len(
        starts
    )


def test_higher_recall_requires_more_trees():
    tree_counts = [
        Forest.for_recall(0.8, recall, 64).trees for recall in (0.9, 0.99, 0.999)
    ]
    assert tree_counts == sorted(set(tree_counts))
    assert Forest.for_recall(1, 0.99, 64).trees == 1
    with pytest.raises(ValueError):
        Forest.for_recall(0.8, 1, 64)


def test_minhash_sketches_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(
        2**54, size=(200, 100), dtype=np.uint64
    )
    pairs = np.concatenate([elements[:, :80], elements[:, 20:]], axis=1).ravel()
    sketches = compute_minhash_sketches(pairs, np.arange(0, len(pairs), 80))
    assert (sketches[0::2] == sketches[1::2]).mean() == pytest.approx(0.6, abs=0.015)


def test_handles_edge_case_rows(spark):
    extra_rows = [
        {"doc_id": 1, "text": f"{LONG_TEXT} more"},
        {"doc_id": 2, "text": generate_text(2, 40)},
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *extra_rows, {"doc_id": 3, "text": ""}])
    )
    result_df = find_near_duplicates(docs_df)
    assert collect_sorted_tuples(
        result_df.filter("not kept"), "doc_id", "component_id"
    ) == [(1, -4)]
    assert collect_sorted_tuples(result_df, "doc_id") == collect_sorted_tuples(
        docs_df, "doc_id"
    )
    assert collect_sorted_tuples(result_df.filter("n_shingles = 0"), "doc_id") == [
        (-3,),
        (-2,),
        (-1,),
        (3,),
    ]
    expected_df = docs_df.filter(~F.col("doc_id").eqNullSafe(1)).distinct()
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.text_near_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sql.TEXT_NEAR_DUPLICATES, sample_dir)
