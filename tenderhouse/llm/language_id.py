"""Language identification trained on labelled documents.

Training runs stochastic gradient descent in parallel on shards of a bounded sample and averages
the parameters after each epoch. A holdout set is used to calibrate confidence scores and to choose
the threshold below which predictions are rejected. Inference is exposed as a column expression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import TextChunk, pack_rows, unpack_rows
from tenderhouse.llm.corpus import bounded_sample, with_texts
from tenderhouse.llm.subwords import Calibration, Network, random_window
from tenderhouse.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    sum_partition_arrays,
    chunk_text_batches,
)
from tenderhouse.runtime.scratch import materialize_with_metrics, scratch_scope

UNDETERMINED = "und"
SHARD_BYTES = 8 * 1024**2
# The sample is split into this many folds, and one is held out for calibration.
CALIBRATION_FOLDS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Each shard runs about ``steps`` SGD steps per epoch."""

    max_training_rows: int = 20_000
    hash_bits: int = 17
    dimensions: int = 16
    epochs: int = 2
    steps: int = 5_000
    learning_rate: float = 0.2
    precision: float = 0.99


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier: its ``languages``, broadcast network and confidence calibration."""

    languages: list[str]
    scorer: Broadcast
    calibration: Calibration

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageIdentifier":
        """Train on at most ``config.max_training_rows`` documents to predict ``lang`` from ``text``.

        The limit is split equally across languages. Rows with a null ``doc_id`` or ``lang`` or with
        no letters are dropped, and duplicates are removed. If no rows remain, every prediction is
        ``und``. Other columns are ignored.
        """
        sc = documents.sparkSession.sparkContext
        ids = documents.select("doc_id", "lang").dropna().distinct()
        with scratch_scope():
            sample, metrics = materialize_with_metrics(
                with_texts(
                    bounded_sample(ids, config.max_training_rows, by="lang"), documents
                )
                .filter(_has_letter("text"))
                .groupBy("doc_id", "lang")
                .agg(F.min("text").alias("text")),
                languages=F.sort_array(F.collect_set("lang")),
                rows=F.count("*"),
                size=F.sum(F.octet_length("text")),
            )
            languages = list(metrics["languages"]) or [UNDETERMINED]
            network = Network.untrained(
                2**config.hash_bits, config.dimensions, len(languages)
            )
            if not metrics["size"]:
                return cls(languages, sc.broadcast(network.frozen()), Calibration())

            label = F.array_position(F.lit(languages), F.col("lang")) - 1
            examples = sample.select("doc_id", label.alias("label"), "text")
            is_holdout = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
            num_shards = math.ceil(metrics["size"] / SHARD_BYTES)
            shards = examples.filter(~is_holdout).repartition(
                num_shards, F.xxhash64("doc_id")
            )
            shards = shards.sortWithinPartitions("doc_id", "label")
            num_passes = math.ceil(config.steps * num_shards / metrics["rows"])
            for epoch in range(config.epochs):
                network.parameters[:] += _compute_epoch_update(
                    shards, network, config, epoch, num_passes
                )
            scorer = sc.broadcast(network.frozen())
            calibration = _calibrate(
                examples.filter(is_holdout), scorer, config.precision
            )
        return cls(languages, scorer, calibration)

    def predict(self, text: Column | str = "text") -> Column:
        """Classify the full text, returning a struct of the top ``lang``, its ``score`` and ``accepted``.

        The score is a calibrated probability. The acceptance threshold is tuned to meet
        ``TrainingConfig.precision`` on held-out texts and their excerpts. Text that is null or has
        no letters returns ``und`` with score 0. Ties go to the language that sorts first.
        """
        languages = self.languages
        scorer = self.scorer
        calibration = self.calibration

        def classify(texts: pa.Array) -> pa.Array:
            probabilities = calibration.probabilities(
                *scorer.value.logits_of(TextChunk(texts))
            )
            predictions = np.array(languages, object)[probabilities.argmax(axis=1)]
            predictions[texts.is_null().to_numpy(zero_copy_only=False)] = UNDETERMINED
            score = probabilities.max(axis=1) * (predictions != UNDETERMINED)
            fields = [
                pa.array(predictions, pa.string()),
                score,
                score >= calibration.threshold,
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "accepted"])

        valid_text = F.when(
            _has_letter(text), F.col(text) if isinstance(text, str) else text
        )
        return apply_text_udf(
            classify, "lang string, score double, accepted boolean", valid_text
        )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _iter_labelled_texts(batches: Batches) -> Iterator[tuple[np.ndarray, int]]:
    for batch in chunk_text_batches(batches):
        texts = TextChunk(batch["text"])
        yield from zip(
            np.split(texts.data, texts.offsets[1:-1]), batch["label"].to_pylist()
        )


def _compute_epoch_update(
    shards: DataFrame,
    network: Network,
    config: TrainingConfig,
    epoch: int,
    num_passes: int,
) -> np.ndarray:
    """Return the mean parameter update after ``num_passes`` passes over each shard.

    The learning rate decays linearly to zero across all epochs.
    """
    initial_network = shards.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Batches) -> Iterator[np.ndarray]:
        if shard := list(_iter_labelled_texts(batches)):
            local_network = initial_network.value._replace(
                parameters=initial_network.value.parameters.copy()
            )
            rng = np.random.default_rng(epoch)
            order = np.concatenate(
                [rng.permutation(len(shard)) for _ in range(num_passes)]
            )
            for step, example_index in enumerate(order):
                text_bytes, label = shard[example_index]
                decay = 1 - (epoch + step / len(order)) / config.epochs
                local_network.learn(
                    random_window(text_bytes, rng), label, config.learning_rate * decay
                )
            yield np.append(
                local_network.parameters - initial_network.value.parameters,
                np.float32(1),
            )

    # The last element counts the non-empty shards.
    total = sum_partition_arrays(
        shards, train_partition, (network.parameters.size + 1,)
    )
    initial_network.destroy()
    return total[:-1].reshape(network.parameters.shape) / max(total[-1], 1)


def _calibrate(examples: DataFrame, scorer: Broadcast, precision: float) -> Calibration:
    """Fit the calibration on each held-out text and one random window of it."""

    def compute_logits(batches: Batches) -> Batches:
        rows = []
        for text_bytes, label in _iter_labelled_texts(batches):
            for segment in (
                text_bytes,
                random_window(text_bytes, np.random.default_rng(int(text_bytes.sum()))),
            ):
                logits, subword_counts = scorer.value.logits(segment, np.zeros(1, int))
                rows.append([label, subword_counts[0], *logits[0]])
        if rows:
            yield pa.record_batch({"measured": pack_rows(np.array(rows, np.float64))})

    scored = (
        map_batches(examples, compute_logits, "measured binary")
        .toArrow()
        .sort_by("measured")
    )
    if not len(scored):
        return Calibration()
    rows = unpack_rows(scored["measured"].combine_chunks(), np.float64)
    return Calibration.fit(rows[:, 2:], rows[:, 1], rows[:, 0].astype(int), precision)
