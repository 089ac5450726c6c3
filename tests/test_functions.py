"""Tests for column expressions. The malformed values are synthetic."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tenderhouse.functions.dates import (
    month_label,
    months_ago,
    read_timestamp,
    timestamp_ntz_literal,
)
from tenderhouse.functions.json_text import extract_object_fields
from tenderhouse.functions.numbers import read_integer, read_number, rounded_ratio
from tenderhouse.functions.strict_json import is_json, parse_json
from tenderhouse.functions.text import (
    NULL_STRINGS,
    WHITE_SPACE,
    abbreviate,
    contains_term,
    fold,
    is_blank,
    strip,
    text_or_null,
)
from tenderhouse.schemas import TEXT, columns
from tests.builders import make_df_from_columns


def evaluate(spark, column_fn, values) -> dict:
    return dict(
        make_df_from_columns(spark, x=values)
        .select("x", column_fn(F.col("x")))
        .collect()
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(WHITE_SPACE + "aN~ção\x00\N{ROCKET}", max_size=9),
        min_size=80,
        max_size=80,
    )
)
def test_text_cleaning_matches_python(spark, texts):
    texts = [*texts, "None", " nan", "Nonesuch", "abcdefg", "~abcdef~", "não é"]
    actual = evaluate(
        spark, lambda x: F.struct(strip(x), is_blank(x), text_or_null(x, 6)), texts
    )
    for text in texts:
        stripped = text.strip(WHITE_SPACE)
        truncated = None if stripped in NULL_STRINGS else stripped[:6]
        assert tuple(actual[text]) == (stripped, not stripped, truncated)


def test_numbers_are_parsed_strictly(spark):
    valid = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "1.5e3": 1500.0,
        ".5": 0.5,
        "7.\N{NO-BREAK SPACE}": 7.0,
    }
    invalid = dict.fromkeys(
        [None, "", "1,5", "NaN", "Infinity", "1d", "0x1p3", "1 2", "."]
    )
    assert evaluate(spark, read_number, valid | invalid) == valid | invalid


def test_read_integer_truncates_fractions_and_preserves_precision(spark):
    expected = {
        "3.0": 3,
        "-3.9": -3,
        "1e2": 100,
        "9007199254740993": 2**53 + 1,
        "1e30": None,
    }
    assert evaluate(spark, read_integer, expected) == expected


def test_read_timestamp_parses_three_formats_and_truncates_to_milliseconds(spark):
    valid = {
        "20240115": datetime(2024, 1, 15),
        " 2024-02-29\n": datetime(2024, 2, 29),
        "2024-01-15T10:11:12.999999": datetime(2024, 1, 15, 10, 11, 12, 999_000),
        "8406-01-01": datetime(8406, 1, 1),
    }
    invalid = dict.fromkeys(
        [None, "00000000", "2025-02-29", "2024", "2024-01-15T10:11:12Z", "now"]
    )
    assert evaluate(spark, read_timestamp, valid | invalid) == valid | invalid


def test_timestamps_are_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    dst_gap_midnight = datetime(2018, 11, 4)
    timestamp_col = timestamp_ntz_literal(dst_gap_midnight)
    df = session.range(1).select(
        timestamp_col, read_timestamp(F.lit("20181104")), month_label(timestamp_col)
    )
    assert tuple(df.first()) == (dst_gap_midnight, dst_gap_midnight, "2018-11")


def test_months_ago_crosses_year_boundary():
    assert months_ago(date(2026, 3, 21), 6) == "202509"
    assert months_ago(date(2026, 12, 31), 0) == "202612"


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [
        ("0.05", 10),
        ("-0.05", 10),
        ("2.03", 2),
        ("99999999999.99", 20_000_000_000_000),
        ("0", 3),
    ]
    df = make_df_from_columns(
        spark, a=[Decimal(a) for a, _ in pairs], b=[b for _, b in pairs]
    )
    ratios_df = df.withColumn("ratio", rounded_ratio(F.col("a"), F.col("b"), 2))
    with localcontext(Context(prec=50, rounding=ROUND_HALF_UP)):
        for a, b, actual in ratios_df.collect():
            assert actual == (a / b).quantize(Decimal("0.01"))
    assert df.select(rounded_ratio(F.col("a"), 0, 2)).first()[0] is None


@pytest.mark.parametrize(
    ("term", "matching", "other"),
    [
        ("sa_de", ["Fundo de SAÚDE", "sa\nde", "sa\N{ROCKET}de"], ["sade", "saúúde"]),
        ("são%ltda", ["SÃO JOÃO\nLTDA", "sãoltda"], ["SAO JOAO LTDA", "ltda são"]),
        ("a\\.b(", ["xA\\.B(y"], ["a.b(", "a\\xb("]),
        ("%%%", ["", "anything"], []),
    ],
)
def test_contains_term_supports_wildcards_and_ignores_case(
    spark, term, matching, other
):
    actual = evaluate(spark, lambda x: contains_term(x, term), matching + other)
    assert actual == dict.fromkeys(matching, True) | dict.fromkeys(other, False)


def test_text_normalization_and_truncation(spark):
    spellings = [
        "Soluções  S/A.",
        "SOLUC\N{COMBINING CEDILLA}O\N{COMBINING TILDE}ES S.A",
    ]
    assert set(evaluate(spark, fold, spellings).values()) == {"SOLUCOES S A"}
    assert evaluate(spark, lambda x: abbreviate(x, 3), ["abc", "abcd"]) == {
        "abc": "abc",
        "abcd": "abc…",
    }


def test_is_json_requires_single_strictly_valid_value(spark):
    valid = [" [1]\n", "null", '"text"', "{}", json.dumps([{"a": "é"}])]
    invalid = [
        None,
        "",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[NaN]",
        "['a']",
        "[1,]",
        '["a\nb"]',
        "[01]",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_json, expected) == expected


def test_parse_json_type_mismatch_nulls_only_affected_field(spark):
    schema = ArrayType(columns(inner=columns(x=TEXT), a=TEXT))
    expected = {
        '[{"inner": 5, "a": 1.5}, {"inner": {"x": "y"}}]': '[{"a":"1.5"},{"inner":{"x":"y"}}]',
        '[{"inner": 5, "a": 1.5}': None,
        '[{"a": 1}], "b": [2]': None,
        '{"a": 1}': None,
        '[{"a": "a"}]],"x":[1': None,
        '[{"a": "a"}],[{}]],"x":[1': None,
        '1],"values":[[{"a": "a"}]': None,
    }
    assert (
        evaluate(spark, lambda x: F.to_json(parse_json(x, schema)), expected)
        == expected
    )


def test_extract_object_fields_requires_single_strictly_valid_object(spark):
    invalid = [
        None,
        "",
        "[]",
        "{} x",
        '{"a"}',
        '{"a":1,}',
        "{1:2}",
        '{"a":NaN}',
        '{"a":1:2}',
        "{",
    ]
    expected = dict.fromkeys(invalid) | {
        " { } ": ("[]", None, 0),
        '{"n": 1.50, "data": [ 1e9,[] ]}': ("[ 1e9,[] ]", "1.50", 2),
        '{"data": [1], "data": "[1]", "n": "2"}': ("[]", "2", 0),
    }
    assert (
        evaluate(spark, lambda x: extract_object_fields(x, "data", ["n"]), expected)
        == expected
    )
