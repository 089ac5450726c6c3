"""SentencePiece encoding and decoding, using backtracking to reproduce BPE merges exactly.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the BPE
encoding of its own characters. The encoder therefore takes the longest piece compatible with the
previous one, falls back to shorter pieces, and backtracks when none is left. Each prefix of a
text has exactly one valid encoding, so a failed position is never retried.

A merge cannot cross a position that no piece spans. These boundaries split the texts into
segments, mostly single words, and each search step is vectorized over all segments of a chunk.
"""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm.arrays import (
    PairCache,
    get_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
)
from tenderhouse.llm.longest_matches import NO_MATCH, LongestMatchAutomaton
from tenderhouse.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tenderhouse.llm.tasks import apply_text_udf
from tenderhouse.runtime.session import expose_package_to_workers

SPACE_MARKER = "▁"
# Longer segments are searched individually so that they do not stall the vectorized search.
LONG_STRETCH_BYTES = 256

_NONE = -1
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full ``text``, without BOS or EOS ids.

    ``with_decoded`` also adds ``decoded``, as :func:`decode` would, in the same pass. Null or
    empty texts produce no ids. Rows are encoded independently, so duplicates are preserved. Other
    columns pass through, unless an output column of the same name replaces them.
    """
    model = documents.sparkSession.sparkContext.broadcast(PieceModel.read(model_path))
    output_types = {"ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = codec_for(model.value)
        ids = codec.encode(texts)
        results = [ids, codec.decode(ids)] if with_decoded else [ids]
        return pa.StructArray.from_arrays(results, list(output_types))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    result = apply_text_udf(encode_batch, schema, F.make_valid_utf8("text"))
    return documents.withColumns({name: result[name] for name in output_types})


def decode(df: DataFrame, model_path: str, ids: Column | str = "ids") -> DataFrame:
    """Add or replace the ``decoded`` column with the text of each list of ``ids``.

    Null or empty lists decode to an empty string, control ids are skipped, and each invalid UTF-8
    byte becomes U+FFFD. Null and out-of-vocabulary ids are treated as the unknown piece.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel.read(model_path))

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec_for(model.value).decode(id_lists)

    expose_package_to_workers(df.sparkSession)
    return df.withColumn("decoded", decode_batch(ids))


class PieceCodec:
    """Encoder and decoder holding the lookup tables for one SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        vocab = list(enumerate(zip(model.pieces, model.types)))
        ids = {piece: id_ for id_, (piece, type_) in vocab if type_ == NORMAL}
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._scores = {piece: model.scores[id_] for piece, id_ in ids.items()}
        byte_ids = {
            int(piece[1:-1], 16): id_ for id_, (piece, type_) in vocab if type_ == BYTE
        }
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._shorter = np.full(len(vocab), _NONE)
        for piece, id_ in ids.items():
            prefixes = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self._shorter[id_] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), _NONE
            )
        self._compatible = PairCache(self._merges_back, len(vocab), slot_bits=22)
        self._follows = lru_cache(maxsize=1 << 16)(self._merges_back)

        surfaces = {
            id_: piece.replace(SPACE_MARKER, " ").encode() for piece, id_ in ids.items()
        }
        self._longest = LongestMatchAutomaton(
            {surface: id_ for id_, surface in surfaces.items()}
        )
        surfaces |= {id_: bytes([byte]) for byte, id_ in byte_ids.items()}
        self._unknown = model.types.index(UNKNOWN)
        surfaces[self._unknown] = model.unknown_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(id_, b"") for id_, _ in vocab], pa.large_binary()
        )
        self._lengths = pc.binary_length(self._surfaces).to_numpy()
        self._is_control = np.array(model.types) == CONTROL

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = self._spelled(texts)
        longest_ids = self._longest(data)
        # Out-of-vocabulary characters use byte fallback, with one segment per byte.
        unmatched = np.flatnonzero(longest_ids == NO_MATCH)
        longest_ids[unmatched] = self._byte_ids[data[unmatched]]
        positions = np.arange(len(data))
        max_end = np.maximum.accumulate(positions + self._lengths.take(longest_ids))
        is_boundary = np.concatenate([[True], max_end - 1 == positions])
        boundaries = np.flatnonzero(is_boundary)

        starts, ends = boundaries[:-1], boundaries[1:]
        is_long = ends - starts > LONG_STRETCH_BYTES
        ids_by_end = self._search_together(
            longest_ids, is_boundary, starts[~is_long & (data[starts] != 255)]
        )
        for start, end in zip(starts[is_long], ends[is_long]):
            ids = self._search_alone(longest_ids[start:end].tolist())
            ids_by_end[start + np.cumsum(self._lengths[ids]) - 1] = ids
        last_bytes = np.flatnonzero(ids_by_end != _NONE)
        return to_list_array(
            ids_by_end[last_bytes], np.diff(np.searchsorted(last_bytes, offsets))
        )

    def _spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized bytes and offsets. Byte 255, invalid in UTF-8, terminates each text."""
        texts = pc.replace_substring(
            texts.cast(pa.large_string()).fill_null(""), SPACE_MARKER, " "
        )
        prefix = b" " * self._model.dummy_prefix
        prefix, empty, sentinel = pa.array([prefix, b"", b"\xff"], pa.large_binary())
        prefixes = pc.if_else(pc.equal(texts, ""), empty, prefix)
        return get_bytes_and_offsets(
            pc.binary_join_element_wise(
                prefixes, texts.cast(sentinel.type), sentinel, empty
            )
        )

    def _search_together(
        self, longest_ids: np.ndarray, is_boundary: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Encode the segments starting at ``pos``, storing each id at its piece's last byte."""
        lengths, prefix_ids = self._lengths, self._shorter
        ids_by_end = np.full(len(longest_ids), _NONE, np.int32)
        failed = np.zeros(len(longest_ids) // 64 + 1, np.int64)
        prev = np.full(len(pos), _NONE)
        piece = longest_ids[pos].astype(np.int64)
        while len(pos):
            end = pos + lengths[piece]
            is_valid = self._compatible(prev, piece) > (
                failed[end >> 6] >> (end & 63) & 1
            )
            accepted = np.flatnonzero(is_valid)
            rejected = np.flatnonzero(~is_valid)
            ids_by_end[end[accepted] - 1] = piece[accepted]
            accepted = accepted[~is_boundary[end[accepted]]]
            next_state = end[accepted], piece[accepted], longest_ids[end[accepted]]

            pos = pos[rejected]
            prev = prev[rejected]
            piece = prefix_ids[piece[rejected]]
            while len(exhausted := np.flatnonzero(piece == _NONE)):
                failed_pos = pos[exhausted]
                popped = prev[exhausted]
                np.bitwise_or.at(failed, failed_pos >> 6, 1 << (failed_pos & 63))
                ids_by_end[failed_pos - 1] = _NONE
                pos[exhausted] = prev_pos = failed_pos - lengths[popped]
                prev[exhausted] = np.where(
                    is_boundary[prev_pos], _NONE, ids_by_end[prev_pos - 1]
                )
                piece[exhausted] = prefix_ids[popped]
            pos, prev, piece = map(np.concatenate, zip(next_state, (pos, prev, piece)))
        return ids_by_end

    def _search_alone(self, longest_ids: list[int]) -> list[int]:
        """Encode one segment by backtracking, given the longest matching piece at each byte."""
        get_length = self._lengths.item
        get_prefix_id = self._shorter.item
        failed = bytearray(len(longest_ids) // 8 + 1)
        stack, pos, piece = [_NONE], 0, longest_ids[0]
        while True:
            end = pos + get_length(piece)
            if (
                self._follows(stack[-1], piece)
                and not failed[end >> 3] >> (end & 7) & 1
            ):
                stack.append(piece)
                if end == len(longest_ids):
                    return stack[1:]
                pos, piece = end, longest_ids[end]
                continue
            while get_prefix_id(piece) == _NONE:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= get_length(piece)
            piece = get_prefix_id(piece)

    def _merges_back(self, prev: int, piece: int) -> bool:
        """Check that BPE reproduces a pair of pieces, or an initial piece, from its characters."""
        if self._model.types[piece] == BYTE:
            return True
        expected = [self._model.pieces[id_] for id_ in (prev, piece) if id_ != _NONE]
        symbols = list("".join(expected))
        while merges := [
            (-self._scores[left + right], pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        control_positions = np.flatnonzero(self._is_control[ids])
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        controls_by_list = np.split(
            control_positions, np.searchsorted(control_positions, offsets[1:-1])
        )

        texts = []
        for (start, end), list_controls in zip(
            pairwise(offsets.tolist()), controls_by_list
        ):
            # Bytes on either side of a control id never form one character.
            boundaries = [start - 1, *list_controls.tolist(), end]
            runs = [
                (left + 1, right)
                for left, right in pairwise(boundaries)
                if right > left + 1
            ]
            text = "".join(
                _decode_utf8_lossy(data[byte_offsets[a] : byte_offsets[b]].tobytes())
                for a, b in runs
            )
            has_leading_space = runs and self._model.pieces[ids[runs[0][0]]].startswith(
                SPACE_MARKER
            )
            texts.append(
                text[1:] if has_leading_space and self._model.dummy_prefix else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


@lru_cache(maxsize=1)
def codec_for(model: PieceModel) -> PieceCodec:
    """Return the model's codec, cached per worker for reuse across tasks."""
    return PieceCodec(model)
