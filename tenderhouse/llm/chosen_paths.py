"""Generate candidate groups for a set similarity join using Chosen Path trees over MinHash sketches.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node samples 1 / similarity sketch positions on average and routes each member to one child per
position, keyed by its MinHash value at that position. Two sets at the threshold therefore share one
child on average, while less similar sets diverge quickly. Recursion stops for a member when:

- Its node is small. The node's sketches are compared pairwise, and similar ones form a group.
- Its mean similarity to a large node is so high that splitting would never separate it. It is
  grouped with every member of the node that the triangle inequality cannot rule out as a match.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import GOLDEN_GAMMA, mix64, unpack_rows
from tenderhouse.llm.tasks import Batches, map_batches, map_groups
from tenderhouse.operators.components import merge_roots
from tenderhouse.operators.joins import bloom_prefilter, lookup_join
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize, materialize_with_metrics

POSITIONS = 128
# Number of tree levels each task expands locally before a shuffle computes the node sizes.
LEVELS_PER_SHUFFLE = 4
# Depth at which the trees must still meet the target recall. Most pairs stop at half this depth.
PLANNED_DEPTH = 8
# A member is dense if its mean similarity within its node reaches this fraction of the threshold.
SKETCH_SIMILARITY_THRESHOLD = 0.9

_MULTIPLIERS = (
    mix64(np.arange(1, POSITIONS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)
    | 1
)


def compute_minhash_sketches(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one 16-bit MinHash value per permutation for each non-empty set of hashes."""
    hashes32 = elements.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    minima = np.empty((POSITIONS, len(starts)), np.uint32)
    for position, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(hashes32, multiplier, out=permuted)
        minima[position] = np.minimum.reduceat(permuted, starts)
    return (minima ^ minima >> np.uint32(16)).astype(np.uint16).T


@dataclass(frozen=True)
class Forest:
    """A Chosen Path forest sized to reach a target recall for pairs at the similarity threshold."""

    similarity: float
    leaf_size: int
    trees: int
    least_agreement: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, leaf_size: int) -> "Forest":
        """Size the forest by solving the branching process for each count of matching positions."""
        if not (0 < similarity <= 1 and 0 < recall < 1 and leaf_size > 1):
            raise ValueError(
                "need 0 < similarity <= 1, 0 < recall < 1 and leaf_size > 1"
            )
        matches = np.arange(POSITIONS + 1)
        binomial_coeffs = np.array(
            [math.comb(POSITIONS, n) for n in range(POSITIONS + 1)], float
        )
        pmf = (
            binomial_coeffs
            * similarity**matches
            * (1 - similarity) ** (POSITIONS - matches)
        )
        # Allow sketch comparison to use 1% of the false-negative budget.
        min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))
        pmf[:min_matches] = 0

        min_children, extra_child_prob = divmod(1 / similarity, 1)
        collision_prob = np.ones(POSITIONS + 1)
        for _ in range(PLANNED_DEPTH):
            child_prob = collision_prob * matches / POSITIONS
            collision_prob = 1 - (1 - child_prob) ** min_children * (
                1 - extra_child_prob * child_prob
            )
        num_trees = next(
            n for n in count(1) if pmf @ (1 - (1 - collision_prob) ** n) >= recall
        )
        return cls(similarity, leaf_size, num_trees, min_matches)

    def candidate_groups(self, sketches: DataFrame) -> DataFrame:
        """Return distinct ``(anchor, member)`` rows, given ``member`` (long) and ``sketch`` columns.

        The anchor is the group's minimum member, so most duplicates across trees are removed.
        """
        sketches = sketches.select("member", "sketch")
        is_dense = F.col("likeness") >= SKETCH_SIMILARITY_THRESHOLD * self.similarity
        frontier = sketches.withColumn(
            "nodes", F.sequence(F.lit(1).cast("long"), F.lit(self.trees))
        )
        groups = []
        while True:
            members = materialize(
                map_batches(frontier, self._branch, "node long, member long")
            )
            compared, metrics = materialize_with_metrics(
                self._compare_in_nodes(members, sketches),
                dense=F.count_if(is_dense),
                descending=F.count_if(~is_dense),
            )
            groups.append(
                compared.filter(F.col("anchor").isNotNull()).select("anchor", "member")
            )
            if metrics["dense"]:
                anchors = (
                    compared.filter(is_dense)
                    .groupBy("node")
                    .agg(F.min("member").alias("anchor"))
                )
                min_similarity = SKETCH_SIMILARITY_THRESHOLD * self.similarity - (
                    1 - self.similarity
                )
                candidates = compared.filter(
                    F.col("likeness") >= min_similarity
                ).select("node", "member")
                groups.append(
                    lookup_join(candidates, anchors, ["node"], "inner").drop("node")
                )
            if not metrics["descending"]:
                return union(groups).distinct()
            nodes = F.collect_set("node").alias("nodes")
            active_members = compared.filter(~is_dense).groupBy("member").agg(nodes)
            sketches = bloom_prefilter(sketches, compared.filter(~is_dense), "member")
            frontier = materialize(active_members.join(sketches, "member"))
            sketches = frontier.drop("nodes")

    def _branch(self, batches: Batches) -> Batches:
        """Expand each member's ``nodes`` by ``LEVELS_PER_SHUFFLE`` tree levels."""
        branching_factor = 1 / self.similarity
        for batch in batches:
            sketches = unpack_rows(batch["sketch"], np.uint16)
            row_indices = batch["nodes"].value_parent_indices().to_numpy()
            node_ids = batch["nodes"].flatten().to_numpy().view(np.uint64)
            for _ in range(LEVELS_PER_SHUFFLE):
                child_rows, child_nodes, hashes = [], [], node_ids
                for child in range(math.ceil(branching_factor)):
                    hashes = mix64(hashes + GOLDEN_GAMMA)
                    sampled = hashes / 2.0**64 < branching_factor - child
                    positions = (hashes[sampled] % np.uint64(POSITIONS)).view(np.int64)
                    child_rows.append(row_indices[sampled])
                    child_nodes.append(
                        mix64(hashes[sampled] ^ sketches[child_rows[-1], positions])
                    )
                row_indices = np.concatenate(child_rows)
                node_ids = np.concatenate(child_nodes)
            members = batch["member"].take(row_indices)
            yield pa.record_batch({"node": node_ids.view(np.int64), "member": members})

    def _compare_in_nodes(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Compute ``anchor`` for members of small nodes and ``likeness`` for members of large nodes.

        Large nodes are hash-partitioned into blocks of about ``leaf_size`` members. Each block is a
        random sample used to estimate its members' mean similarity to the whole node.
        """
        node_sizes = materialize(
            members.groupBy("node").count().filter(F.col("count") > 1)
        )
        members = bloom_prefilter(members, node_sizes, "node")
        joined = lookup_join(members, node_sizes, ["node"], "inner", size="count").join(
            sketches, "member"
        )
        salt = F.pmod(
            F.xxhash64("member", "node"), F.ceil(F.col("count") / self.leaf_size)
        )
        blocks = joined.select(
            F.xxhash64("node", salt).alias("block"),
            (F.col("count") > self.leaf_size).alias("large"),
            "node",
            "member",
            "sketch",
        )
        schema = "node long, member long, anchor long, likeness double"
        return map_groups(blocks, "block", self._compare_sketches, schema)

    def _compare_sketches(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        batch = batch.sort_by([("block", "ascending"), ("member", "ascending")])
        sketches = unpack_rows(batch["sketch"], np.uint16)
        is_large = batch["large"].to_numpy(zero_copy_only=False)
        block_sizes = np.diff(offsets)
        left = roots = np.arange(len(batch))
        remaining_in_block = np.repeat(offsets[1:], block_sizes) - left - 1
        total_matches = np.zeros(len(batch))
        for distance in range(1, block_sizes.max()):
            left = left[remaining_in_block[left] >= distance]
            matches = (sketches[left] == sketches[left + distance]).sum(
                axis=1, dtype=np.uint8
            )
            total_matches[left] += matches
            total_matches[left + distance] += matches
            similar_rows = left[(matches >= self.least_agreement) & ~is_large[left]]
            roots = merge_roots(roots, similar_rows, similar_rows + distance)

        mean_similarity = (
            total_matches
            / POSITIONS
            / np.repeat(np.maximum(block_sizes - 1, 1), block_sizes)
        )
        is_grouped = np.bincount(roots)[roots] > 1
        columns = {
            "node": batch["node"],
            "member": batch["member"],
            "anchor": pa.array(batch["member"].to_numpy()[roots], mask=is_large),
            "likeness": pa.array(mean_similarity, mask=~is_large),
        }
        yield pa.record_batch(columns).filter(is_grouped | is_large)
