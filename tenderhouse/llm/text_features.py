"""Text structure and repetition features for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from tenderhouse.llm.arrays import GOLDEN_GAMMA, TextChunk, distinct_per_text

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    "bytes",
    *_CHARACTER_CLASSES,
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "line_length",
    "finished_lines",
    "distinct_lines",
)


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. All except the lengths are ratios in [0, 1]."""
    texts = TextChunk(column)
    words, lines = texts.words, texts.lines

    def sum_per_text(
        text_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts))

    sizes = np.diff(texts.offsets)
    byte_counts = np.bincount(
        np.repeat(np.arange(len(texts)) * 256, sizes) + texts.data,
        minlength=256 * len(texts),
    ).reshape(-1, 256)
    byte_stats = {
        name: byte_counts[:, list(codes)].sum(axis=1)
        for name, codes in _CHARACTER_CLASSES.items()
    }

    hashes = texts.hashes(words)
    lengths = words.ends - words.starts
    text_ids, _, frequency = distinct_per_text(words.owner, hashes)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, text_ids, frequency)
    bigram_starts = np.flatnonzero(words.owner[1:] == words.owner[:-1])
    bigram_text_ids = words.owner[bigram_starts]
    left = hashes[bigram_starts]
    right = hashes[bigram_starts + 1]
    word_stats = {
        "word_length": sum_per_text(words.owner, lengths),
        "short_words": sum_per_text(words.owner, lengths <= 3),
        "long_words": sum_per_text(words.owner, lengths >= 20),
        "distinct_words": sum_per_text(text_ids),
        "commonest_word": max_frequency,
        "doubled_words": sum_per_text(bigram_text_ids, left == right),
        "distinct_word_pairs": sum_per_text(
            distinct_per_text(bigram_text_ids, left * GOLDEN_GAMMA + right)[0]
        ),
    }
    line_stats = {
        "line_length": sum_per_text(lines.owner, lines.ends - lines.starts),
        "finished_lines": sum_per_text(
            lines.owner, np.isin(texts.data[lines.ends - 1], list(b'.!?"'))
        ),
        "distinct_lines": sum_per_text(
            distinct_per_text(lines.owner, texts.hashes(lines))[0]
        ),
    }

    features = {"bytes": sizes - 1}
    for stats, counts in (
        (byte_stats, sizes - 1),
        (word_stats, words.counts),
        (line_stats, lines.counts),
    ):
        features |= {
            name: values / np.maximum(counts, 1) for name, values in stats.items()
        }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
