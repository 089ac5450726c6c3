"""Small test corpora. All words, texts and languages are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka ki ko ra ri ro ma mi mo na ta shi".split(),
    "bb": "sch ung ver keit ein ber lich ge ä ü tz pf".split(),
    "cc": "при вет мир до ка ст но ли во ра ть ны".split(),
}

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """anchor block candidates component_id copies count digest directory embedding_key epoch
features ids kept key label license member n_shingles n_tokens node owner passages position quality
rank row score secrets source_key text_key tree weight wording""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences and lines of random words built from the syllables of ``lang``."""
    rng = Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in separators
    ]
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def documents(spark: SparkSession, rows: Iterable[Mapping | str | None]) -> DataFrame:
    """Build a documents DataFrame from strings or dicts. ``doc_id`` defaults to the row index."""
    row_dicts = [row if isinstance(row, Mapping) else {"text": row} for row in rows]
    rows_with_defaults = [
        {"doc_id": index, "source": "web", "n_chars": len(row.get("text") or ""), **row}
        for index, row in enumerate(row_dicts)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows_with_defaults, DOCUMENTS_SCHEMA)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


LONG_TEXT = generate_text(0, 120_000)

# Covers nulls in every column; empty, whitespace-only and very long texts; and a duplicate row.
EDGE_CASE_ROWS = [
    {"doc_id": -1, "text": None},
    {"doc_id": -2, "text": "", "source": None, "n_chars": None},
    {"doc_id": -3, "text": " \t\r\n\v\f"},
    {"doc_id": -4, "text": LONG_TEXT},
    {"doc_id": -5, "text": "x" * 70_000},
    {"doc_id": -6, "text": "İSTANBUL Straße \N{ROCKET}\x00 日本語 a b"},
    {"doc_id": -7, "text": generate_text(1, 40)},
    {"doc_id": -7, "text": generate_text(1, 40)},
    {"doc_id": None, "text": generate_text(2, 40)},
]
