"""Tests for Merkle tree fingerprints and edit detection, using a pure Python reference."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tenderhouse.llm.fingerprints import (
    fingerprint,
    likeness,
    locate_edits,
    merkle_tree,
)
from tests.builders import make_df_from_columns, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def compute_reference_root_hash(text: str | None) -> str:
    def sha256_hex(*parts: str) -> str:
        return hashlib.sha256(",".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(f"{sha256_hex(paragraph)[:32]}{len(paragraph)}")
        if not paragraph or int(sha256_hex(paragraph)[:7], 16) % 8 == 0:
            sections.append([])
    return sha256_hex(
        "root", *[sha256_hex("section", *leaves) for leaves in sections if leaves]
    )


def test_root_hashes_match_reference_on_edge_cases_without_python_udfs(spark):
    texts = ["a\nb", "b\na", "a\nb\n", "a\n\nb", "ab", "\n", "\n" * 50_000]
    trees_df = fingerprint(
        with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *texts]))
    )
    assert "Python" not in trees_df._jdf.queryExecution().executedPlan().toString()
    actual = trees_df.select("text", "tree.root", "score").collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + len(texts)
    assert all(
        (root, extra) == (compute_reference_root_hash(text), "extra")
        for text, root, extra in actual
    )
    assert len({row.root for row in actual}) == len({row.text or "" for row in actual})
    assert fingerprint(documents(spark, [])).collect() == []


def test_similarity_is_shared_length_ratio_and_one_only_for_identical_texts(spark):
    expected = {
        ("aaa\nbbbb", "aaa\nbbbb"): 1,
        (None, ""): 1,
        ("aaa\nbbbb", "bbbb\naaa"): 9 / 10,
        ("aaa\nbbbb", "aaa\nc"): 4 / 12,
        ("aaa", "bbb"): 0,
    }
    pairs_df = make_df_from_columns(
        spark, a=[a for a, _ in expected], b=[b for _, b in expected]
    )
    actual = pairs_df.select(
        "a", "b", likeness(merkle_tree("a"), merkle_tree("b"))
    ).collect()
    assert {(a, b): similarity for a, b, similarity in actual} == pytest.approx(
        expected
    )


def test_insertion_changes_only_one_branch(spark):
    lines = generate_text(1, 5000).split("\n")
    texts = ["\n".join(lines), "\n".join([*lines[:3], "inserted", *lines[3:]])]
    sections_df = fingerprint(documents(spark, texts)).select(
        "doc_id", "tree.sections.digest"
    )
    old, new = (set(digests) for _, digests in collect_sorted_tuples(sections_df))
    assert len(old) > 10 and len(old - new) <= 1 and 1 <= len(new - old) <= 2


def test_locates_edits_by_paragraph(spark):
    body = generate_text(2, 600)
    old = {
        1: f"{body}\nfirst é\nlast",
        2: body,
        3: "x\ny",
        4: "x",
        5: "gone",
        None: "old",
    }
    new = {
        1: f"{body}\nsecond\nlast",
        2: body,
        3: "y\nx",
        4: "x\nx",
        6: None,
        None: "new",
    }
    before_df, after_df = (
        fingerprint(
            documents(spark, [{"doc_id": i, "text": t} for i, t in texts.items()] * 2)
        )
        for texts in (old, new)
    )
    actual = collect_sorted_tuples(
        locate_edits(before_df, after_df), "doc_id", "change", "start", "end"
    )
    offset = len(body) + 1
    assert actual == [
        (1, "added", offset, offset + len("second")),
        (1, "removed", offset, offset + len("first é")),
        (4, "added", 2, 3),
        (5, "removed", 0, 4),
        (6, "added", 0, 0),
    ]
    assert locate_edits(
        before_df.filter(F.lit(False)), after_df.filter(F.lit(False))
    ).isEmpty()
