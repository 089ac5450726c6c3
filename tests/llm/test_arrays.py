"""Test the NumPy helpers against pure Python, and the utilities that run them in Spark tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderhouse.llm import arrays
from tenderhouse.llm.corpus import bounded_sample
from tenderhouse.llm.tasks import map_groups, sum_partition_arrays
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import LONG_TEXT, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé \n\t\x00\x1f\x85", max_size=40), min_size=1, max_size=8
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_sliced_column_words_and_shingles_match_python_reference(texts, shingle_size):
    chunk = arrays.TextChunk(
        pa.array(["BEFORE", *texts, "after"], pa.string())[1:-1], lower=True
    )
    hashes = chunk.hashes(chunk.words)
    words = [word for text in texts for word in words_of(text)]
    assert [
        bytes(chunk.data[start:end])
        for start, end in zip(chunk.words.starts, chunk.words.ends)
    ] == words
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))

    text_indices, _, _ = arrays.distinct_per_text(
        *arrays.shingle_hashes(chunk.words, hashes, shingle_size)
    )
    expected = [
        len(
            {
                tuple(text_words[i : i + shingle_size])
                for i in range(max(len(text_words) - shingle_size + 1, 1))
            }
            - {()}
        )
        for text_words in map(words_of, texts)
    ]
    assert np.bincount(text_indices, minlength=len(texts)).tolist() == expected


def test_distinct_long_words_have_distinct_hashes():
    words = ["a" * n + "b" + "a" * (99 - n) for n in range(100)] + [
        "a" * n for n in range(1, 100)
    ]
    chunk = arrays.TextChunk(pa.array(words))
    assert len(set(chunk.hashes(chunk.words))) == len(words)


def test_chunks_cover_all_texts_and_respect_size_limits():
    column = pa.array([None, LONG_TEXT, *["a b"] * 3000, *["c" * 100_000] * 9])
    chunks = [column[chunk_slice] for chunk_slice in arrays.chunks(column)]
    assert pa.concat_arrays(chunks) == column
    for chunk in chunks:
        num_bytes = len(arrays.get_bytes_and_offsets(chunk)[0])
        assert len(chunk) <= arrays.MAX_TEXTS_PER_CHUNK and (
            num_bytes <= arrays.CHUNK_BYTES or len(chunk) == 1
        )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("key"))

    def count_group_rows(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "n": np.diff(offsets)}
        )

    result_df = map_groups(df, "key", count_group_rows, "key long, n long")
    assert collect_sorted_tuples(result_df) == [(key, 2 * key + 1) for key in range(20)]


def test_sums_arrays_across_partitions(spark):
    def scale_by_row_count(batches):
        yield sum(map(len, batches)) * np.arange(40_000).reshape(2, -1)

    total = sum_partition_arrays(
        spark.range(0, 10, 1, 3), scale_by_row_count, (2, 20_000)
    )
    assert (total == 10 * np.arange(40_000).reshape(2, -1)).all()


def test_bounded_sample_respects_limit_and_keeps_all_rare_group_rows(spark):
    ids_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), (F.col("id") < 20).alias("rare")
    )
    sample = collect_sorted_tuples(bounded_sample(ids_df, 200, by="rare"))
    group_counts = Counter(is_rare for _, is_rare in sample)
    assert group_counts[True] == 20 and 60 < group_counts[False] <= 180
    assert (
        collect_sorted_tuples(bounded_sample(ids_df.repartition(3), 200, by="rare"))
        == sample
    )
