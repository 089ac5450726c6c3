"""Vectorized word splitting, line splitting and hashing on flat NumPy arrays within a task."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk and its derived arrays fit in the CPU cache. A longer text gets its own
# chunk.
CHUNK_BYTES = 512 * 1024
TEXT_INDEX_BITS = 10
MAX_TEXTS_PER_CHUNK = 1 << TEXT_INDEX_BITS

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values in ``keys``, which must not be empty."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(dtype).reshape(len(column), -1)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and each value's offset."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide a column into size-bounded chunks without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + MAX_TEXTS_PER_CHUNK)
        yield slice(start, end)
        start = end


class PairCache:
    """A vectorized, direct-mapped cache that memoizes an expensive function of two integers.

    The first argument must be at least -1, the second in ``range(width)``, and the result must fit
    in 24 bits. Each slot stores the key with its result, so a collision only causes a cache miss.
    """

    def __init__(self, function: Callable[[int, int], int], width: int, slot_bits: int):
        self._function = function
        self._width = width
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.full(1 << slot_bits, -1, np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = np.add(first, 1, dtype=np.int64) * self._width + second
        slot_idx = (keys.view(np.uint64) * GOLDEN_GAMMA >> self._shift).view(np.int64)
        entries = self._slots.take(slot_idx)
        if len(misses := np.flatnonzero(entries >> 24 != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            first_args, second_args = np.divmod(missing_keys - self._width, self._width)
            results = np.fromiter(
                map(self._function, first_args.tolist(), second_args.tolist()), np.int64
            )
            entries[misses] = self._slots[slot_idx[misses]] = (
                missing_keys << 24 | results
            )[inverse]
        return entries & 0xFFFFFF


class Spans(NamedTuple):
    """Ordered byte ranges in a chunk, with each span's text index and the span count per text."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    counts: np.ndarray


class TextChunk:
    """A chunk of newline-terminated texts in one UTF-8 byte array. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        empty, newline = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(column, empty, newline)
        # Lowercase last, on the new copy: Arrow's kernel misreads a slice that has been cast.
        self.data, self.offsets = get_bytes_and_offsets(
            pc.ascii_lower(terminated) if lower else terminated
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, np.repeat(np.arange(len(self)), counts), counts)

    def _runs_between(self, is_separator: np.ndarray) -> Spans:
        boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    @cached_property
    def words(self) -> Spans:
        """Spans of words delimited by ASCII whitespace (space, and tab through carriage return)."""
        return self._runs_between((self.data == 32) | (self.data - np.uint8(9) <= 4))

    @cached_property
    def lines(self) -> Spans:
        """Spans of non-empty lines."""
        return self._runs_between(self.data == 10)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix64(
            blocks[spans.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )

        long_spans = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, num_tail_blocks)
        tail_starts = sizes_to_offsets(num_tail_blocks)[:-1]
        byte_offsets = 8 * (
            np.arange(len(span_idx)) - np.repeat(tail_starts, num_tail_blocks) + 1
        )
        masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
        tail_hashes = mix64(blocks[spans.starts[span_idx] + byte_offsets] & masks)
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_hashes + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            tail_starts,
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def distinct_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate hashes per text; return text indices, hashes truncated to 54 bits, and counts."""
    hash_bits = np.uint64(64 - TEXT_INDEX_BITS)
    keys = text_idx.astype(np.uint64) << hash_bits | hashes >> np.uint64(
        TEXT_INDEX_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_idx = keys >> hash_bits
    return text_idx.view(np.int64), keys ^ text_idx << hash_bits, counts


def shingle_hashes(
    words: Spans, hashes: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle of ``shingle_size`` consecutive words.

    A non-blank text with fewer words produces a single shingle.
    """
    word_offsets = sizes_to_offsets(words.counts)
    remaining_words = word_offsets[1:][words.owner] - np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(shingle_size, np.uint64)])
    shingles = mix64(hashes)
    for offset in range(1, shingle_size):
        shingles = mix64(
            shingles
            + padded[offset : offset + len(hashes)] * (remaining_words > offset)
        )
    is_complete = remaining_words >= np.minimum(words.counts, shingle_size)[words.owner]
    return words.owner[is_complete], shingles[is_complete]
