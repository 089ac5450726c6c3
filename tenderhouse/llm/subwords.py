"""Numerical routines for a text classifier based on averaged embeddings of hashed subwords.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A subword is a
UTF-8 byte n-gram within a word, with each word boundary counted as a byte.
"""

from typing import NamedTuple

import numpy as np

from tenderhouse.llm.arrays import TextChunk

SUBWORD_BYTES = (2, 3, 4)
# Training windows range from this size to the full text, so the model handles any text length.
MIN_WINDOW_BYTES = 12

# Lowercases ASCII letters and maps all other ASCII bytes to 0, the word boundary marker.
_CASE_FOLD_TABLE = np.array(
    [byte if byte > 127 else (byte | 32) * chr(byte).isalpha() for byte in range(256)],
    np.uint8,
)


def hash_subwords(data: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of the subword ending at each byte, per length, or 0 if none."""
    padded = np.concatenate([np.zeros(3, np.uint8), _CASE_FOLD_TABLE.take(data)])
    four_grams = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
    in_word = padded != 0
    is_valid = {
        2: in_word[3:] | in_word[2:-1],
        3: in_word[2:-1],
        4: in_word[2:-1] & in_word[1:-2],
    }
    bucket_ids = np.empty((len(SUBWORD_BYTES), len(data)), np.int64)
    for row, length in zip(bucket_ids, SUBWORD_BYTES):
        hashed = (four_grams << np.uint32(32 - 8 * length)) + np.uint32(length)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x9E3779B1)
        row[:] = (hashed >> np.uint32(33 - num_buckets.bit_length())) * is_valid[length]
    return bucket_ids


def random_window(data: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a window of the text with a log-uniformly distributed length."""
    min_length = min(MIN_WINDOW_BYTES, len(data))
    length = round(min_length * (len(data) / min_length) ** rng.random())
    start = rng.integers(len(data) - length + 1)
    return data[start : start + length]


class Network(NamedTuple):
    """Weights with a row per subword bucket, then per label. ``buckets`` is a power of two."""

    parameters: np.ndarray
    buckets: int

    @classmethod
    def untrained(
        cls, num_buckets: int, embedding_dim: int, num_labels: int
    ) -> "Network":
        """Create a network with zero embeddings, so unseen subwords contribute to no label."""
        parameters = np.zeros((num_buckets + num_labels, embedding_dim), np.float32)
        parameters[num_buckets:] = np.random.default_rng(0).normal(
            size=(num_labels, embedding_dim)
        )
        return cls(parameters, num_buckets)

    def learn(self, data: np.ndarray, label: int, learning_rate: float) -> None:
        """Run one stochastic gradient descent step on the cross-entropy loss of one example."""
        embeddings, output = np.split(self.parameters, [self.buckets])
        bucket_ids = hash_subwords(data, self.buckets)
        bucket_ids, counts = np.unique(bucket_ids[bucket_ids > 0], return_counts=True)
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        vectors = embeddings.take(bucket_ids, axis=0)
        hidden = frequencies @ vectors
        error = softmax(output @ hidden)
        error[label] -= 1
        embeddings[bucket_ids] = vectors - np.outer(
            frequencies, learning_rate * error @ output
        )
        output -= np.outer(learning_rate * error, hidden)

    def frozen(self) -> "Scorer":
        """Build a scorer. With few labels, averaging subword logits is equivalent and cheaper."""
        embeddings, output = np.split(self.parameters, [self.buckets])
        if len(output) <= output.shape[1]:
            return Scorer(output @ embeddings.T, np.eye(len(output)))
        return Scorer(np.ascontiguousarray(embeddings.T), output.astype(np.float64))


class Scorer(NamedTuple):
    """An inference model: logits are ``output`` times the mean of a text's ``table`` columns."""

    table: np.ndarray
    output: np.ndarray

    def logits(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and subword count, given ``TextChunk`` bytes and offsets."""
        sums = np.zeros((len(self.table), len(starts)))
        subword_counts = 0
        for bucket_ids in hash_subwords(data, self.table.shape[1]):
            subword_counts += np.add.reduceat(bucket_ids > 0, starts, dtype=np.int64)
            for total, values in zip(sums, self.table):
                total += np.add.reduceat(values.take(bucket_ids), starts)
        return (self.output @ sums / np.maximum(subword_counts, 1)).T, subword_counts

    def logits_of(self, texts: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        return self.logits(texts.data, texts.offsets[:-1])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Calibration(NamedTuple):
    """Temperature scaling, with higher temperatures for short texts, and a confidence threshold."""

    sharpness: float = 1.0
    half_trust_subwords: float = 8.0
    threshold: float = 0.5

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        length_weight = subword_counts / (subword_counts + self.half_trust_subwords)
        return softmax(logits * (self.sharpness * length_weight)[:, None])

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        subword_counts: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> "Calibration":
        """Minimize held-out log-loss, then pick a threshold for max coverage at ``precision``."""
        # Platt's label smoothing keeps the temperature finite when no example is misclassified.
        smoothing = 1 / (len(labels) + 2)
        targets = (
            np.eye(logits.shape[1])[labels] * (1 - smoothing)
            + smoothing / logits.shape[1]
        )

        def loss(candidate: Calibration) -> float:
            return -(
                targets
                * np.log(candidate.probabilities(logits, subword_counts) + 1e-300)
            ).sum()

        best = min(
            (cls(2 ** (a / 2), 2.0**b) for a in range(-4, 9) for b in range(10)),
            key=loss,
        )
        probabilities = best.probabilities(logits, subword_counts)
        confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
        num_correct = np.cumsum(
            (probabilities.argmax(axis=1) == labels)[confidence_order]
        )
        valid_cutoffs = confidence_order[
            num_correct >= precision * np.arange(1, len(labels) + 1)
        ]
        min_confidence = (
            probabilities[valid_cutoffs[-1]].max() if len(valid_cutoffs) else 1.0
        )
        return best._replace(threshold=max(float(min_confidence), best.threshold))
