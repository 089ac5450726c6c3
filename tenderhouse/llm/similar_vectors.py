"""Cluster embeddings by cosine similarity using an exact epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order" (2001). Unit vectors with cosine similarity >= c lie
within epsilon = sqrt(2 - 2c) of each other, and projection never increases that distance. Vectors
are sorted by grid cell on the leading principal axes, and intervals of that sequence are joined
recursively; a pair is pruned if its bounding boxes are more than epsilon apart. The upper levels
of the recursion are Spark joins, and the lower levels run within a task for each pair of blocks.

Pruning effectiveness depends on the data. If no axis spreads the vectors over several cells, most
block pairs must be compared, and the cost approaches that of a blocked matrix product.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import to_list_array, sizes_to_offsets, pack_rows
from tenderhouse.llm.tasks import Batches, map_groups, sum_partition_arrays
from tenderhouse.operators.components import connected_components, merge_roots
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import with_sequential_id
from tenderhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Each interval of blocks is split into this many subintervals at each Spark join level.
FAN_OUT = 16
# Intervals of up to this many vectors are compared by a matrix product.
LEAF_VECTORS = 256
# Added to epsilon so that rounding errors in bounding box distances never prune a true match.
ROUNDING_TOLERANCE = 1e-6


def find_similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    num_axes: int = 16,
    block_size: int = 8_192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if and only if their ``embedding`` cosine similarity, in double precision, is
    at least ``cosine``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the row with that id. Identical
    vectors are deduplicated before comparison, and links are counted in each task without being
    materialized. A task holds two blocks of ``block_size`` vectors.

    Null, empty and zero vectors, vectors with null or non-finite values, and rows with a null id
    have no links. Vectors of different lengths are never linked. Duplicate rows are treated like
    any other identical vectors, and each produces an output row. Other columns are ignored.
    """
    if not -1 < cosine <= 1:
        raise ValueError("cosine must be above -1 and at most 1")
    epsilon = math.sqrt(2 - 2 * cosine) + ROUNDING_TOLERANCE
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("embedding"),
    ).withColumn("digest", F.unhex(F.sha2(F.to_json("embedding"), 256)))

    with scratch_scope() as retain:
        vectors = materialize(vectors)
        unique_vectors, metrics = materialize_with_metrics(
            vectors.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            ),
            vectors=F.count("*"),
        )
        basis = _compute_principal_axes(unique_vectors, num_axes)
        ranked_vectors = _with_grid_order(
            unique_vectors.drop("digest"), basis, epsilon, block_size
        )
        num_blocks = math.ceil(metrics["vectors"] / block_size)
        pairs = find_candidate_block_pairs(
            ranked_vectors, basis.shape[1], num_blocks, epsilon
        )
        matches = materialize(
            _join_blocks(ranked_vectors, pairs, basis, cosine, epsilon)
        )

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = (
            unique_vectors.drop("embedding")
            .join(link_counts, "node", "left")
            .join(connected_components(matches.select("node", "other")), "node", "left")
            .select(
                "digest",
                "copies",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"),
            )
            .filter(F.col("n_links") > 0)
        )
        component_id = F.coalesce("component", "vec_id")
        return retain(
            lookup_join(vectors.drop("embedding"), components, ["digest"]).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _normalize_vectors(column: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize, then truncate or zero-pad to ``dim``. Resizing never increases distances."""
    lengths = column.value_lengths().to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    values = column.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    indices = np.arange(dim)
    return values.take(starts[:, None] + indices, mode="clip") * (
        indices < lengths[:, None]
    )


def _compute_principal_axes(vectors: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading eigenvectors of the unit vectors' covariance matrix, as columns."""
    dim = vectors.agg(F.mode(F.size("embedding"), True)).first()[0] or 1

    def compute_moments(batches: Batches) -> Iterator[np.ndarray]:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["embedding"], dim)
            augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
            total += augmented.T @ augmented
        yield total

    total = sum_partition_arrays(
        vectors.select("embedding"), compute_moments, (dim + 1, dim + 1)
    )
    means = total.astype(np.float64) / max(total[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return np.ascontiguousarray(np.linalg.eigh(covariance)[1][:, ::-1][:, :num_axes])


def _with_grid_order(
    vectors: DataFrame, basis: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Add each vector's projected ``point``, its ``rank`` in the grid order and its ``block``."""

    @F.arrow_udf("point array<float>, cell binary")
    def project_to_grid(column: pa.Array) -> pa.Array:
        points = _normalize_vectors(column, len(basis)) @ basis
        # Use non-negative big-endian integers so that binary sort order matches cell order.
        cells = (np.floor(points / epsilon) + math.ceil(2 / epsilon)).astype(">u4")
        point_lists = to_list_array(
            points.astype(np.float32).ravel(), np.full(len(points), basis.shape[1])
        )
        return pa.StructArray.from_arrays(
            [point_lists, pack_rows(cells)], ["point", "cell"]
        )

    projected = vectors.withColumn("place", project_to_grid("embedding")).select(
        *vectors.columns, "place.*"
    )
    ranked = with_sequential_id(projected, "rank", ["cell", F.col("point")[0], "node"])
    block = F.expr(f"(rank - 1) div {int(block_size)}")
    return ranked.select(*vectors.columns, "point", "rank", block.alias("block"))


def find_candidate_block_pairs(
    points: DataFrame, num_axes: int, num_blocks: int, epsilon: float
) -> DataFrame:
    """Return ``left <= right`` block pairs whose ``point`` bounding boxes are within ``epsilon``.

    Starts with the full sequence paired with itself and subdivides only nearby interval pairs.
    """
    lower_bounds = F.array(
        *[F.min(F.col("low")[axis]) for axis in range(num_axes)]
    ).alias("low")
    upper_bounds = F.array(
        *[F.max(F.col("high")[axis]) for axis in range(num_axes)]
    ).alias("high")
    point_bounds = points.selectExpr("block", "point AS low", "point AS high")
    block_bounds = materialize(
        point_bounds.groupBy("block").agg(lower_bounds, upper_bounds)
    )
    gaps = F.zip_with(
        F.zip_with("left_low", "right_high", lambda low, high: low - high),
        F.zip_with("right_low", "left_high", lambda low, high: low - high),
        lambda gap_above, gap_below: F.greatest(gap_above, gap_below, F.lit(0.0)),
    )
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap))

    span = 1
    while span < num_blocks:
        span *= FAN_OUT
    pairs = points.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS left", "id AS right"
    )
    while span > 1:
        span //= FAN_OUT
        intervals = block_bounds.groupBy(F.expr(f"block div {span}")).agg(
            lower_bounds, upper_bounds
        )
        for side in ("left", "right"):
            start = F.col(side) * FAN_OUT
            expanded = pairs.withColumn(
                side, F.explode(F.sequence(start, start + FAN_OUT - 1))
            )
            pairs = expanded.join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        is_candidate = (F.col("left") <= F.col("right")) & (distance <= epsilon)
        pairs = materialize(pairs.filter(is_candidate).select("left", "right"))
    return pairs


def _join_blocks(
    ranked_vectors: DataFrame,
    pairs: DataFrame,
    basis: np.ndarray,
    cosine: float,
    epsilon: float,
) -> DataFrame:
    """Return each matched vector's ``links`` count and local root (``other``) per block pair."""
    pair_blocks = pairs.select(
        (F.shiftleft("left", 32) + F.col("right")).alias("pair"),
        F.explode(F.array_distinct(F.array("left", "right"))).alias("block"),
    )
    pair_vectors = ranked_vectors.drop("point").join(pair_blocks, "block")
    compare = partial(_compare_blocks, basis, cosine, epsilon)
    return map_groups(
        pair_vectors, "pair", compare, "node long, links long, other long"
    )


def iter_candidate_interval_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two equal or disjoint ``points`` intervals, yielding leaf pairs within ``epsilon``."""
    bounds = {}
    stack = [(left, right)] if left and right else []
    while stack:
        left, right = stack.pop()
        for interval in {left, right} - bounds.keys():
            interval_points = points[interval.start : interval.stop]
            bounds[interval] = interval_points.min(axis=0), interval_points.max(axis=0)
        gaps = np.maximum(
            bounds[left][0] - bounds[right][1], bounds[right][0] - bounds[left][1]
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
            continue
        shorter, longer = sorted((left, right), key=len)
        first_half = longer[: len(longer) // 2]
        second_half = longer[len(longer) // 2 :]
        if len(longer) <= LEAF_VECTORS:
            yield slice(left.start, left.stop), slice(right.start, right.stop)
        elif left == right:
            stack += [
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ]
        else:
            stack += [(shorter, first_half), (shorter, second_half)]


def _compare_blocks(
    basis: np.ndarray,
    cosine: float,
    epsilon: float,
    batch: pa.RecordBatch,
    offsets: np.ndarray,
) -> Batches:
    for start, end in pairwise(offsets.tolist()):
        pair_rows = batch[start:end].sort_by("rank")
        left_block, right_block = divmod(pair_rows["pair"][0].as_py(), 1 << 32)
        lengths = pair_rows["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = pair_rows.filter(lengths == length)
            unit_vectors = _normalize_vectors(rows["embedding"], length)
            points = _normalize_vectors(rows["embedding"], len(basis)) @ basis
            block_ids, copies, nodes = (
                rows[name].to_numpy() for name in ("block", "copies", "node")
            )
            left_range = range(np.searchsorted(block_ids, left_block, "right"))
            right_range = range(np.searchsorted(block_ids, right_block), len(rows))

            link_counts = np.zeros(len(rows), np.int64)
            roots = np.arange(len(rows))
            for left, right in iter_candidate_interval_pairs(
                points, left_range, right_range, epsilon
            ):
                is_match = unit_vectors[left] @ unit_vectors[right].T >= cosine
                if left == right:
                    is_match = np.triu(is_match, 1)
                if is_match.any():
                    src, dst = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
                    src, dst = src + left.start, dst + right.start
                    np.add.at(link_counts, src, copies[dst])
                    np.add.at(link_counts, dst, copies[src])
                    roots = merge_roots(roots, src, dst)
            result = pa.record_batch(
                {"node": nodes, "links": link_counts, "other": nodes[roots]}
            )
            yield result.filter(link_counts > 0)
