"""Train a maximum-entropy language model on a corpus, and score documents with it.

Exact token counts are kept in a DataFrame of any size. Only a bounded set of the most frequent
tokens (the head) is broadcast; the remaining counts are looked up with a join. Context weights are
trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): each task takes gradient steps
on its own partition, and the updates are averaged, weighted by how often each task used each row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import to_list_array
from tenderhouse.llm.maxent import (
    FAN_OUT,
    FEATURES,
    SHARED_SLOTS,
    SLOTS,
    HierarchicalSoftmax,
    Tokens,
)
from tenderhouse.llm.tasks import (
    Batches,
    map_batches,
    sum_partition_arrays,
    chunk_text_batches,
)
from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.scratch import materialize, scratch_scope

# Each task pre-aggregates its token counts and flushes them at this many distinct tokens.
MAX_PENDING_COUNTS = 1_000_000


@dataclass
class Vocabulary:
    """Head tokens by descending frequency, and per-slot add-one smoothed counts over all tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    mass: np.ndarray
    total: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank in the head (-1 if absent) and its slot."""
        rank = self._index.get_indexer(tokens.hashes.view(np.int64))
        has_dedicated_slot = (rank >= 0) & (rank < SLOTS - SHARED_SLOTS)
        return rank, np.where(has_dedicated_slot, SHARED_SLOTS + rank, tokens.endings)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the broadcast head vocabulary and weights, plus the rare token counts."""

    vocabulary: Broadcast
    weights: Broadcast
    rare_counts: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        epochs: int = 1,
        rows_per_feature: int = 32_768,
        head_size: int = 500_000,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row, including duplicates. Null is treated as empty.

        Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token.
        Tokens are identified by 64-bit hashes. ``head_size`` limits the broadcast size and does not
        affect scores. With empty input, all tokens are unknown and equally likely.
        """
        if head_size < SLOTS:
            raise ValueError(f"head_size must be at least {SLOTS}")
        texts = documents.select("text")
        sc = documents.sparkSession.sparkContext
        counts = materialize(
            map_batches(texts, _count_tokens, "token long, ending short, count long")
            .groupBy("token")
            .agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))
        )
        head, rare_counts = _split_head(counts, head_size)
        vocabulary = sc.broadcast(head)
        weights = np.zeros((FEATURES * rows_per_feature, FAN_OUT), np.float32)
        for _ in range(epochs):
            weights += _compute_epoch_update(texts, vocabulary, weights)
        return cls(vocabulary, sc.broadcast(weights), rare_counts)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the log10 probability of its full ``text``.

        ``score`` comes from this model and ``base_score`` from an add-one smoothed unigram baseline.
        ``n_tokens`` counts the text's tokens, ``n_known`` those seen in training, and
        ``train_tokens`` all training tokens. A null or empty text has only an end token. Duplicate
        rows and null ids are scored normally, and other columns are ignored.
        """
        vocabulary = self.vocabulary
        weights = self.weights

        def score_head(batches: Batches) -> Batches:
            softmax = HierarchicalSoftmax(weights.value, vocabulary.value.mass)
            for batch in chunk_text_batches(batches):
                scores = _score_texts(
                    Tokens.of(batch["text"]), vocabulary.value, softmax
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double,"
            " rare array<long>"
        )
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        with scratch_scope() as keep:
            partial_scores = materialize(
                map_batches(texts, score_head, schema).withColumn(
                    "row", F.monotonically_increasing_id()
                )
            )
            # Tokens outside the head were scored as unseen, so correct for their actual counts.
            rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
            corrections = (
                lookup_join(rare_tokens, self.rare_counts, ["token"], "inner", "row")
                .groupBy("row")
                .agg(
                    F.count("*").alias("known"),
                    F.sum(F.log10(F.col("count") + 1)).alias("gain"),
                )
            )
            joined = partial_scores.join(corrections, "row", "left").fillna(
                0, ["known", "gain"]
            )
            return keep(
                joined.select(
                    "doc_id",
                    "n_tokens",
                    (F.col("n_known") + F.col("known")).alias("n_known"),
                    F.lit(vocabulary.value.total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.col("gain")).alias("base_score"),
                    (F.col("score") + F.col("gain")).alias("score"),
                )
            )


def _count_tokens(batches: Batches) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("token", use_threads=False)
        totals = groups.aggregate([("ending", "min"), ("count", "sum")])
        return totals.rename_columns({"ending_min": "ending", "count_sum": "count"})

    pending = []
    for batch in chunk_text_batches(batches):
        tokens = Tokens.of(batch["text"])
        codes, unique_hashes = pd.factorize(tokens.hashes.view(np.int64))
        endings = np.empty(len(unique_hashes), np.int16)
        endings[codes] = tokens.endings
        counts = np.bincount(codes)
        pending.append(
            pa.table({"token": unique_hashes, "ending": endings, "count": counts})
        )
        if sum(map(len, pending[1:])) >= MAX_PENDING_COUNTS:
            pending = [merge_counts(pending)]
            if len(pending[0]) >= MAX_PENDING_COUNTS:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _split_head(counts: DataFrame, head_size: int) -> tuple[Vocabulary, DataFrame]:
    """Collect up to ``head_size`` of the most frequent tokens and return the rest as a DataFrame."""
    # A histogram with a few hundred log-scale buckets gives the cutoff without a global sort.
    bucket = F.floor(F.log2("count") * 8)
    histogram = (
        counts.groupBy(bucket.alias("band"), "ending")
        .agg(F.count("*").alias("tokens"), F.sum("count").alias("total"))
        .toArrow()
    )
    buckets, endings, distinct_counts, totals = (
        column.to_numpy() for column in histogram.columns
    )
    tokens_at_or_above = np.cumsum(np.bincount(buckets, distinct_counts, 1)[::-1])[::-1]
    in_head = bucket >= int((tokens_at_or_above > head_size).sum())
    # Tokens with dedicated slots are always in the head, regardless of the bucket cutoff.
    top_tokens = (
        counts.orderBy(F.desc("count"), "token").limit(SLOTS - SHARED_SLOTS).collect()
    )
    in_head |= F.col("token").isin([row["token"] for row in top_tokens])

    mass = np.bincount(endings, totals + distinct_counts, SLOTS).astype(np.float64)
    for slot, row in enumerate(top_tokens, SHARED_SLOTS):
        mass[row["ending"]] -= row["count"] + 1
        mass[slot] = row["count"] + 1
    head = counts.where(in_head).select("token", "count").toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    hashes, frequencies = (column.to_numpy() for column in head.columns)
    vocabulary = Vocabulary(hashes, frequencies, mass, int(totals.sum()))
    return vocabulary, counts.where(~in_head).select("token", "count")


def _compute_epoch_update(
    texts: DataFrame, vocabulary: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Run one epoch and average the tasks' updates, weighted by their usage of each weight row."""
    initial_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Batches) -> Iterator[np.ndarray]:
        softmax = HierarchicalSoftmax(
            initial_weights.value.copy(), vocabulary.value.mass
        )
        usage_counts = np.zeros(len(initial_weights.value))
        for batch in chunk_text_batches(batches):
            tokens = Tokens.of(batch["text"])
            softmax.learn(tokens, vocabulary.value.find(tokens)[1], usage_counts)
        if usage_counts.any():
            mixing_weights = usage_counts.astype(np.float32)[:, None]
            yield np.hstack(
                [
                    (softmax.weights - initial_weights.value) * mixing_weights,
                    mixing_weights,
                ]
            )

    total = sum_partition_arrays(texts, train_partition, (len(weights), FAN_OUT + 1))
    initial_weights.destroy()
    return total[:, :-1] / np.maximum(total[:, -1:], 1)


def _score_texts(
    tokens: Tokens, vocabulary: Vocabulary, softmax: HierarchicalSoftmax
) -> dict:
    rank, slots = vocabulary.find(tokens)
    in_head = rank >= 0
    log_counts = np.zeros(len(rank))
    log_counts[in_head] = np.log10(vocabulary.counts[rank[in_head]] + 1)
    slot_log_probs = softmax.log_probabilities(tokens, slots) / math.log(10)
    within_slot_log_probs = log_counts - np.log10(softmax.mass)[slots]
    known_counts = tokens.sum_per_text(in_head).astype(np.int64)
    return {
        "n_tokens": tokens.counts,
        "n_known": known_counts,
        "base_score": tokens.sum_per_text(
            log_counts - math.log10(vocabulary.mass.sum() + 1)
        ),
        "score": tokens.sum_per_text(slot_log_probs + within_slot_log_probs),
        "rare": to_list_array(
            tokens.hashes[~in_head].view(np.int64), tokens.counts - known_counts
        ),
    }
