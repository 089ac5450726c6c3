"""Temperature sampling: sample a token budget across corpus sources using smoothed proportions.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 keeps the natural proportions and 0 weights all sources equally. Each source's documents are
hash-partitioned into blocks, the block order is permuted every epoch, and sampling stops at the
source's token quota. No source is ever sorted or cumulatively summed in a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import TextChunk
from tenderhouse.llm.tasks import apply_text_udf
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import with_running_total
from tenderhouse.runtime.scratch import materialize, scratch_scope

# Broadcast threshold for per-source tables (about a million sources). Larger ones are shuffled.
SOURCE_LIST_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixture sampling.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of the corpus. The exponent
    is the largest for which the weights' normalised entropy is at least ``entropy``, but never so
    low that a source would be sampled for more than ``max_epochs`` epochs.
    """

    budget_share: float = 0.8
    budget_tokens: int | None = None
    entropy: float = 0.98
    max_epochs: float = 4.0
    block_tokens: int = 100_000
    seed: int = 0

    def budget(self, corpus_tokens: float) -> float:
        default_budget = self.budget_share * corpus_tokens
        budget = default_budget if self.budget_tokens is None else self.budget_tokens
        if corpus_tokens and not 0 <= budget <= self.max_epochs * corpus_tokens:
            raise ValueError(
                "the budget must be between nothing and max_epochs times the corpus"
            )
        return float(budget)

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
        if source_counts.sum() < 2:
            return 1.0
        budget = self.budget(sizes @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ source_counts)

        def meets_entropy_target(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return entropy >= self.entropy * math.log(source_counts.sum())

        def within_epoch_limit(exponent: float) -> bool:
            return (compute_weights(exponent) * budget / sizes).max() <= self.max_epochs

        return max(
            _bisect_boundary(meets_entropy_target, 0.0, 1.0),
            _bisect_boundary(within_epoch_limit, 1.0, 0.0),
        )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect for the last value from ``start`` towards ``end`` that satisfies ``predicate``."""
    if predicate(end):
        return end
    for _ in range(50):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Returns 0 for null."""
    return apply_text_udf(
        lambda texts: pa.array(TextChunk(texts).words.counts), "long", text
    )


def sample_mixture(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Sample documents, returning ``doc_id``, ``source``, ``n_tokens`` and ``epoch`` per sample.

    ``position`` is a sort key from 0 to 1 that interleaves the sources evenly. ``weight`` is the
    source weight and ``exponent`` the mixture exponent. Each source meets its token quota to
    within half a document. ``token_count`` gives a document's length. It defaults to the word
    count of ``text`` plus one end token, so null and empty texts are sampled like any others.

    A null source is treated as a separate source. Rows with the same id within a source count as
    one document, with their token counts summed. Rows with a null id or no tokens are never
    sampled, and other columns are ignored. Results depend on the seed, not on input partitioning.
    """
    with scratch_scope() as keep:
        samples = _build_draws(documents, config, token_count)
        return keep(samples.drop("source_key", "blocks", "block", "start", "quota"))


def mix_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the full rows of ``documents``, repeated as often as :func:`sample_mixture` picks them.

    Sampling order is determined by hashes, so each document's repeat count can be derived from its
    source's last sample. Texts are joined to only that one row per source and need not be shuffled.
    """
    sort_key = F.struct(
        "epoch",
        _block_sort_key(config.seed),
        "block",
        *_document_sort_keys(config.seed),
    )
    with scratch_scope() as keep:
        samples = _build_draws(documents, config, token_count)
        cutoffs = keep(
            samples.groupBy("source_key", "blocks").agg(F.max(sort_key).alias("last"))
        )

    eligible = documents.dropna(subset="doc_id").filter(
        F.lit(token_count is None or token_count > 0)
    )
    rows = eligible.select(
        "doc_id", _source_key().alias("source_key"), F.struct("*").alias("row")
    )
    repeat_count = F.col("epoch") + (sort_key <= F.col("last")).cast("int")
    return (
        lookup_join(rows, cutoffs, ["source_key"], "inner", "doc_id", SOURCE_LIST_BYTES)
        .withColumns({"epoch": F.col("last.epoch"), "block": _block_id(config.seed)})
        .select("row", F.explode(F.array_repeat(F.lit(True), repeat_count)))
        .select("row.*")
    )


def _block_id(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))


def _block_sort_key(seed: int) -> Column:
    return F.xxhash64("source_key", "epoch", "block", F.lit(seed))


def _document_sort_keys(seed: int) -> list[Column]:
    return [F.xxhash64("epoch", "doc_id", F.lit(seed)), F.col("doc_id")]


def _build_draws(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    token_count = word_count() + 1 if token_count is None else token_count
    doc_sizes = materialize(
        documents.dropna(subset="doc_id")
        .select("doc_id", "source", token_count.cast("long").alias("n_tokens"))
        .groupBy("doc_id", "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter(F.col("n_tokens") > 0)
        .withColumn("source_key", _source_key())
    )
    quotas = _compute_source_quotas(doc_sizes, config)
    block_counts = quotas.select("source_key", "blocks")
    doc_blocks = lookup_join(
        doc_sizes, block_counts, ["source_key"], "inner", "doc_id", SOURCE_LIST_BYTES
    )
    doc_blocks = materialize(doc_blocks.withColumn("block", _block_id(config.seed)))

    cumulative_window = (
        Window.partitionBy("source_key", "block", "epoch")
        .orderBy(*_document_sort_keys(config.seed))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        F.col("start")
        + F.sum("n_tokens").over(cumulative_window)
        - F.col("n_tokens") / 2
    )
    return (
        doc_blocks.join(
            _compute_block_offsets(doc_blocks, quotas, config.seed),
            ["source_key", "block"],
        )
        .withColumn("position", midpoint / F.col("quota"))
        .filter(F.col("position") < 1)
    )


def _source_key() -> Column:
    """Return the source as a null-safe join key."""
    return F.array("source")


def _compute_source_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``size``, ``weight``, token ``quota`` and number of ``blocks``."""
    sources = materialize(
        doc_sizes.groupBy("source_key").agg(F.sum("n_tokens").alias("size"))
    )
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2n) distinct sizes.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    exponent = config.exponent(sizes, counts)
    weight = F.pow("size", F.lit(exponent)) / float(sizes**exponent @ counts)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": weight * config.budget(sizes @ counts),
            "blocks": F.ceil(F.col("size") / config.block_tokens),
        }
    )


def _compute_block_offsets(
    doc_blocks: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Compute ``start`` per block and epoch: the number of tokens already sampled from its source."""
    block_sizes = doc_blocks.groupBy("source_key", "block").agg(
        F.sum("n_tokens").alias("tokens")
    )
    last_epoch = F.ceil(F.col("quota") / F.col("size")).cast("int") - 1
    block_epochs = lookup_join(
        block_sizes, quotas.filter(F.col("quota") > 0), ["source_key"], "inner", "block"
    )
    block_epochs = block_epochs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )

    sort_keys = ["source_key", "epoch", _block_sort_key(seed), "block"]
    block_offsets = with_running_total(block_epochs, "tokens", sort_keys)
    block_offsets = materialize(
        block_offsets.withColumn("before", F.col("running_total") - F.col("tokens"))
    )
    source_offsets = block_offsets.groupBy("source_key").agg(
        F.min("before").alias("first")
    )
    return (
        lookup_join(block_offsets, source_offsets, ["source_key"], "inner", "rank")
        .withColumn("start", F.col("before") - F.col("first"))
        .filter(F.col("start") < F.col("quota"))
        .select("source_key", "block", "epoch", "start", "quota", "weight", "exponent")
    )
