"""Tests for embedding clustering against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tenderhouse.llm import queries, sql
from tenderhouse.llm.similar_vectors import (
    find_candidate_block_pairs,
    iter_candidate_interval_pairs,
    find_similar_vectors,
)
from tests.builders import make_df_from_columns, collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpora import with_clashing_columns


def embeddings(vectors: list, ids: list | None = None) -> pa.Table:
    return pa.table(
        {
            "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


def generate_clustered_vectors(dimensions: int, loose: int) -> np.ndarray:
    """Generate random vectors, a cluster spanning the threshold, and duplicates of one vector."""
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(loose, dimensions))
    cluster = random_vectors[0] + 0.22 * rng.normal(size=(loose // 2, dimensions))
    duplicates = np.tile(cluster[0], (loose // 4, 1))
    return rng.permutation(
        np.vstack([random_vectors, cluster, duplicates, 3 * random_vectors[:9]])
    ).astype(np.float32)


def cluster_by_brute_force(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency, labels = unit_vectors @ unit_vectors.T >= min_cosine, np.arange(
        len(vectors)
    )
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in enumerate(labels)
    ]


def test_neighbor_counts_and_clusters_match_brute_force_with_two_block_levels(spark):
    vectors = generate_clustered_vectors(dimensions=6, loose=700)
    embeddings_df = spark.createDataFrame(embeddings(vectors.tolist()))
    assert collect_sorted_tuples(
        find_similar_vectors(embeddings_df, 0.97, block_size=50)
    ) == cluster_by_brute_force(vectors, 0.97)


def test_collinear_blocks_pair_only_with_self_and_neighbors(spark):
    points_df = make_df_from_columns(
        spark, block=range(300), point=[[float(i), 0.0] for i in range(300)]
    )
    expected = [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert (
        collect_sorted_tuples(
            find_candidate_block_pairs(points_df, 2, 300, epsilon=1.5)
        )
        == expected
    )


def test_intervals_cover_each_close_pair_once_and_prune_most_others():
    points = np.arange(4000.0)[:, None]
    pair_counts = np.zeros((4000, 4000), np.int8)
    for left, right in iter_candidate_interval_pairs(
        points, range(4000), range(4000), epsilon=10
    ):
        pair_counts[left, right] += 1
        pair_counts[right, left] += left != right
    assert (pair_counts[np.abs(points - points.T) <= 10] == 1).all()
    assert pair_counts.mean() < 0.2


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [math.inf, 1],
    ]
    valid_vectors = [
        [1, 0],
        [1e-30, 0],
        [3e38, 1e30],
        [1, 0, 0],
        [1],
        [0, 1],
        [0, 1],
        [1, 0],
    ]
    ids = [*range(8), 10, 11, 12, 13, 14, 15, 15, None]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(embeddings(invalid_vectors + valid_vectors, ids))
    )
    assert collect_sorted_tuples(find_similar_vectors(embeddings_df)) == [
        (None, 0, None, True),
        *[(i, 0, i, True) for i in range(8)],
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 0, 13, True),
        (14, 0, 14, True),
        (15, 1, 15, True),
        (15, 1, 15, True),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_similar_vectors(spark.createDataFrame(embeddings([]))).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    vectors = [
        *generate_clustered_vectors(dimensions=64, loose=600).tolist(),
        None,
        [0.0] * 64,
    ]
    pq.write_table(embeddings(vectors), tmp_path / "embeddings.parquet")
    result_df = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, sql.EMBEDDING_NEAR_DUPLICATES, str(tmp_path))
