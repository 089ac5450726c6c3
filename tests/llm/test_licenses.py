"""Tests for license detection and inheritance. Repositories and owners are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tenderhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tenderhouse.llm.licenses import UNRECOGNISED, scan_licenses
from tests.builders import make_df_from_columns, collect_sorted_tuples
from tests.llm.corpora import LONG_TEXT, generate_text, with_clashing_columns

# Map each license to its first template, which is also its longest.
LICENSE_TEXTS = dict(reversed(TEMPLATES))


def files(spark, rows: list[tuple]):
    repositories, paths, texts = zip(*rows)
    return make_df_from_columns(
        spark, doc_id=range(len(rows)), repository=repositories, path=paths, text=texts
    )


def format_license_header(license_text: str) -> str:
    comment = textwrap.indent(textwrap.fill(" ".join(license_text.split()), 70), "# ")
    return f"# Copyright (c) 2020 Made Up. All rights reserved.\n#\n{comment}\n\nimport os\n"


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    long_licenses = [
        license_
        for license_, license_text in LICENSE_TEXTS.items()
        if len(license_text) > 150
    ]
    expected = {
        **{
            format_license_header(LICENSE_TEXTS[license_]): license_
            for license_ in long_licenses
        },
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{generate_text(1, 50)} Released under the MIT licence. {generate_text(2, 50)}": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1\nint x;": "LGPL-2.1",
        "This page is available under CC BY-SA 4.0": "CC-BY-SA-4.0",
        f"{generate_text(3, 50)}\nAll rights reserved.": PROPRIETARY,
        "She lost her driving licence and asked for permission to leave.": None,
        generate_text(4, 300): None,
    }
    result_df = scan_licenses(files(spark, [("r", "a.txt", text) for text in expected]))
    assert collect_sorted_tuples(result_df, "doc_id", "own_license") == list(
        enumerate(expected.values())
    )


def test_cosine_similarity_matches_reference(spark):
    templates = [
        ("A", "licensed red red green"),
        ("B", "licensed blue green"),
        ("B", "cc0"),
    ]
    text = "Licensed: red, green and green"

    def count_terms(passage: str) -> Counter:
        words = re.findall(r"[a-z]+|\d+", passage.lower())
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])

    def compute_normalized_tfidf(passage: str) -> dict[str, float]:
        weights = {}
        for term, count in count_terms(passage).items():
            licenses = {
                license_
                for license_, license_text in templates
                if term in count_terms(license_text)
            }
            weights[term] = (1 + math.log(count)) * math.log(
                1 + 2 / max(len(licenses), 1)
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = compute_normalized_tfidf(text)
    template_vector = compute_normalized_tfidf(templates[0][1])
    cosine = sum(
        weight * template_vector.get(term, 0) for term, weight in text_vector.items()
    )
    result_df = scan_licenses(
        files(spark, [("r", "a", text)]), templates, min_cosine=0.1
    )
    assert collect_sorted_tuples(result_df, "license", "cosine") == [
        ("A", pytest.approx(cosine))
    ]


def test_files_inherit_nearest_license_unless_repository_or_path_is_null(spark):
    expected = {
        ("r", "LICENSE", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", "LICENSE"),
        ("r", "main.py", None): ("MIT", "inherited", "LICENSE"),
        ("r", "/a//b/./deep.py", ""): ("MIT", "inherited", "LICENSE"),
        ("r", "a/license.py", "x = 1"): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/Copying.md", LICENSE_TEXTS["GPL-3.0"]): (
            "GPL-3.0",
            "license_file",
            "lib/Copying.md",
        ),
        ("r", "lib/x/y.c", "int y;"): ("GPL-3.0", "inherited", "lib/Copying.md"),
        ("r", "library/z.c", "int z;"): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/own.py", format_license_header(LICENSE_TEXTS["ISC"])): (
            "ISC",
            "notice",
            "lib/own.py",
        ),
        ("r", "odd/LICENCE", None): (UNRECOGNISED, "license_file", "odd/LICENCE"),
        ("r", "odd/a.py", "x"): (UNRECOGNISED, "inherited", "odd/LICENCE"),
        ("other", "main.py", "x"): (None, None, None),
        ("r", None, "x"): (None, None, None),
        (None, "LICENSE", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", "LICENSE"),
        (None, "main.py", "x"): (None, None, None),
    }
    files_df = with_clashing_columns(files(spark, list(expected)))
    actual = collect_sorted_tuples(
        scan_licenses(files_df.union(files_df)),
        "doc_id",
        "license",
        "origin",
        "license_path",
    )
    assert actual == sorted(
        [(i, *result) for i, result in enumerate(expected.values())] * 2
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(files(spark, [("r", "a", "x")]).limit(0)).isEmpty()
