"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al.,
"Strategies for Training Large Scale Neural Network Language Models" (2011). Token probability is

    P(class | history) * P(slot | class, history) * P(token | slot).

The most frequent words get dedicated slots. The rest are bucketed into shared slots by suffix, with
probabilities proportional to their counts. The first two factors are softmaxes over the unigram
log-probabilities plus one hashed weight row per context feature, so with zero weights the model
reduces to the unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenderhouse.llm.arrays import GOLDEN_GAMMA, TextChunk, mix64, sizes_to_offsets

FAN_OUT = 16
SLOTS = FAN_OUT * FAN_OUT
SHARED_SLOTS = SLOTS // 2

# Each feature is a tuple of lags that select preceding tokens. Using only their slots generalizes
# to rare words; omitting the nearest tokens gives skip-gram features.
WORD_FEATURES = ((1,), (2, 1))
SLOT_FEATURES = ((1,), (2,), (3,))
FEATURES = len(WORD_FEATURES) + len(SLOT_FEATURES)

MINIBATCH_SIZE = 2_048
# A row's step size decays with the number of tokens that have updated it, as in a running mean.
LEARNING_RATE = 6.0
PRIOR_TOKENS = 150.0
# Updates within a minibatch are computed from the same weights, so their sum must be damped.
CROWDING = 8.0
# Logits are clipped to this range so that their exponentials and ratios fit in float32.
LOGIT_RANGE = 40.0

END_TOKEN = np.uint64(0)


class Tokens(NamedTuple):
    """A tokenized batch of texts: hash and shared slot per token, and token count per text."""

    hashes: np.ndarray
    endings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        """Tokenize texts into ASCII-lowercased words, appending an end token to each text."""
        texts = TextChunk(column, lower=True)
        words = texts.words
        second_last_bytes = texts.data[words.ends - 2] * (words.ends - words.starts > 1)
        suffixes = (
            second_last_bytes.astype(np.uint64) << np.uint64(8)
            | texts.data[words.ends - 1]
        )
        positions = np.arange(len(suffixes)) + words.owner
        hashes = np.full(len(suffixes) + len(texts), END_TOKEN)
        suffix_slots = np.zeros(len(hashes), np.int16)
        hashes[positions] = texts.hashes(words)
        suffix_slots[positions] = mix64(suffixes) % np.uint64(SHARED_SLOTS)
        return cls(hashes, suffix_slots, words.counts + 1)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, sizes_to_offsets(self.counts)[:-1], dtype=np.float64
        )


class _SoftmaxBatch(NamedTuple):
    """Minibatch inputs for one softmax: weight row indices per feature, log prior and targets."""

    tokens: slice
    rows: np.ndarray
    log_prior: np.ndarray
    chosen: np.ndarray


class HierarchicalSoftmax:
    """Two-level softmax with hashed rows of ``FAN_OUT`` context weights and a unigram slot prior."""

    def __init__(self, weights: np.ndarray, slot_counts: np.ndarray):
        self.weights = weights
        # Add a pseudocount to each shared slot for unseen tokens.
        self.mass = np.maximum(slot_counts + (np.arange(SLOTS) < SHARED_SLOTS), 1e-9)
        slot_mass = self.mass.reshape(FAN_OUT, FAN_OUT)
        class_mass = slot_mass.sum(axis=1)
        self._class_prior = np.log(class_mass / class_mass.sum()).astype(np.float32)
        self._slot_prior = np.log(slot_mass / class_mass[:, None]).astype(np.float32)

    def log_probabilities(self, tokens: Tokens, slots: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of P(slot | history) for each token."""
        log_probs = np.zeros(len(slots))
        for batch in self._choices(tokens, slots):
            exp_logits, sums = self._odds(batch)
            log_probs[batch.tokens] += np.log(
                exp_logits[np.arange(len(exp_logits)), batch.chosen] / sums
            )
        return log_probs

    def learn(
        self, tokens: Tokens, slots: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run minibatch SGD on ``tokens``, incrementing the per-row ``update_counts`` in place."""
        # Scatter-add is the bottleneck. A complex64 view updates two weights per operation.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(FAN_OUT // 2)
        for batch in self._choices(tokens, slots):
            gradient, sums = self._odds(batch)
            gradient /= -sums[:, None]
            gradient[np.arange(len(gradient)), batch.chosen] += 1
            columns = np.tile(pair_offsets, len(gradient))
            for rows in batch.rows:
                prev_counts = update_counts[rows]
                np.add.at(update_counts, rows, 1.0)
                effective_counts = (
                    PRIOR_TOKENS
                    + prev_counts
                    + CROWDING * (update_counts[rows] - prev_counts)
                )
                updates = (
                    gradient
                    * (LEARNING_RATE / effective_counts).astype(np.float32)[:, None]
                )
                flat_indices = (
                    np.repeat(rows * len(pair_offsets), len(pair_offsets)) + columns
                )
                np.add.at(
                    weight_pairs, flat_indices, updates.view(np.complex64).ravel()
                )

    def _odds(self, batch: _SoftmaxBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's exponentiated logits and their sum."""
        logits = self.weights.take(batch.rows[0], axis=0) + batch.log_prior
        for rows in batch.rows[1:]:
            logits += self.weights.take(rows, axis=0)
        exp_logits = np.exp(
            logits.clip(-LOGIT_RANGE, LOGIT_RANGE, out=logits), out=logits
        )
        return exp_logits, np.einsum("ij->i", exp_logits)

    def _choices(self, tokens: Tokens, slots: np.ndarray) -> Iterator[_SoftmaxBatch]:
        # Each feature hashes into its own row range, so sparse features add no noise to dense ones.
        rows_per_feature = len(self.weights) // FEATURES
        feature_offsets = np.arange(FEATURES)[:, None] * rows_per_feature
        context_hashes = (_hash_context_features(tokens, slots) >> np.uint64(32)).view(
            np.int64
        )
        class_rows = feature_offsets + (
            context_hashes * (rows_per_feature - FAN_OUT) >> 32
        )
        classes, slot_in_class = np.divmod(slots.astype(np.int64), FAN_OUT)
        for start in range(0, len(slots), MINIBATCH_SIZE):
            batch = slice(start, start + MINIBATCH_SIZE)
            rows = class_rows[:, batch]
            targets = classes[batch]
            yield _SoftmaxBatch(batch, rows, self._class_prior, targets)
            yield _SoftmaxBatch(
                batch,
                rows + 1 + targets,
                self._slot_prior.take(targets, 0),
                slot_in_class[batch],
            )


def _hash_context_features(tokens: Tokens, slots: np.ndarray) -> np.ndarray:
    """Hash each context feature at each token, treating texts as left-padded with end tokens."""
    positions = np.arange(len(slots)) - np.repeat(
        sizes_to_offsets(tokens.counts)[:-1], tokens.counts
    )
    feature_groups = [
        (tokens.hashes, WORD_FEATURES),
        (slots.astype(np.uint64) + GOLDEN_GAMMA, SLOT_FEATURES),
    ]
    features = []
    for values, patterns in feature_groups:
        for pattern in patterns:
            feature = GOLDEN_GAMMA
            for lag in pattern:
                feature = mix64(feature + np.roll(values, lag) * (positions >= lag))
            features.append(feature)
    return np.stack(features)
