"""Tests for encoding and decoding parity with SentencePiece. The garbled texts are synthetic."""

import hashlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tenderhouse.llm import pieces, queries
from tenderhouse.llm.corpus import read_documents
from tenderhouse.llm.piece_model import PieceModel
from tests.builders import make_df_from_columns, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=queries.default_piece_model())


@pytest.fixture(scope="module")
def codec() -> pieces.PieceCodec:
    return pieces.PieceCodec(PieceModel.read(queries.default_piece_model()))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text(" ▁\n\r\t=-*.a<s>", max_size=80))
def test_encode_and_decode_match_sentencepiece(codec, library, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert codec.decode(ids).to_pylist() == [library.decode(library.encode(text))]


def test_backtracking_on_concatenated_pieces_and_long_runs_matches_sentencepiece(
    codec, library
):
    rng = Random(0)
    vocabulary = [library.id_to_piece(id_).lstrip("▁") for id_ in range(259, 32_000)]
    texts = [
        "".join(rng.choices(vocabulary[:size], k=9)) for size in (300, 32_000) * 1500
    ]
    texts += [
        f"{pattern * n}x" for pattern in (" ", "=", "a", "ab", "-") for n in range(70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_around_long_segment_threshold(codec, library):
    rng = Random(2)
    sizes = [
        *range(pieces.LONG_STRETCH_BYTES - 20, pieces.LONG_STRETCH_BYTES + 20),
        30_000,
    ]
    texts = [
        f"é {''.join(rng.choices(alphabet, k=size))} 𐍈 end"
        for alphabet in ("a", " ", "=-", "acgt", "етон")
        for size in sizes
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_tokens_do_not_cross_text_boundaries_in_sliced_array(codec, library):
    texts = ["skipped", "inter ", " ", None, "", "  national", "▁", "skipped"]
    expected = library.encode([text or "" for text in texts[1:-1]])
    assert codec.encode(pa.array(texts)[1:-1]).to_pylist() == expected
    assert codec.encode(pa.array([], pa.string())).to_pylist() == []


def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library):
    rng = Random(1)
    edge_case_ids = [0, 1, 2, 35, 198, 172, 229, 133, 175, 243, 259, 264, 28705, 28706]
    id_sequences = [rng.choices(edge_case_ids, k=rng.randrange(6)) for _ in range(5000)]
    decoded = codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_sequences]


def test_rejects_unsupported_model_type(tmp_path):
    model_bytes = Path(queries.default_piece_model()).read_bytes()
    # The last trainer spec takes precedence, so append one that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(model_bytes + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.read(str(tmp_path / "unigram.model"))


def test_round_trip_preserves_edge_case_rows(spark, library):
    model_path = queries.default_piece_model()
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    actual = pieces.decode(pieces.encode(docs_df, model_path), model_path).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or ""),
            row.text or "",
        )
        assert row.score == "extra"
    assert (
        pieces.encode(documents(spark, []), model_path, with_decoded=True).collect()
        == []
    )

    invalid_ids_df = pieces.decode(
        make_df_from_columns(spark, ids=[None, [], [None], [-1, 10**6]]), model_path
    )
    assert collect_sorted_tuples(invalid_ids_df, "decoded") == [
        ("",),
        ("",),
        (" ⁇ ",),
        (" ⁇  ⁇ ",),
    ]


def test_query_hashes_match_sentencepiece_output(spark, library, small_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, text in collect_sorted_tuples(
            read_documents(spark, small_dir), "doc_id", "text"
        )
        for ids in [library.encode(text)]
    ]
    assert collect_sorted_tuples(queries.piece_round_trip(spark, small_dir)) == expected
