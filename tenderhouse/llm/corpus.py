"""Corpus table readers and deterministic sampling helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.scratch import materialize, materialize_with_metrics
from tenderhouse.runtime.sizing import ensure_parallelism
from tenderhouse.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return ensure_parallelism(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 ``quality`` and ``toxic`` labels for a subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(ids: DataFrame, max_rows: int, by: str | None = None) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by hashing ``doc_id``.

    With ``by``, stratify on that column with equal quotas, so rare values keep all their rows.
    Rows are filtered within their partitions, so only about ``max_rows`` of them are shuffled.
    """
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    if by is None:
        candidates = ids
        approx_rank = uniform_hash * ids.count()
    else:
        stratum_sizes = ids.groupBy(by).agg(F.count("*").alias("_rows"))
        stratum_sizes, metrics = materialize_with_metrics(
            stratum_sizes, parts=F.count("*")
        )
        candidates = lookup_join(
            ids, stratum_sizes, [by], "inner", "doc_id", size="_rows"
        )
        approx_rank = uniform_hash * F.col("_rows") * metrics["parts"]
    sample = (
        candidates.filter(approx_rank < max_rows)
        .orderBy(approx_rank, "doc_id")
        .limit(max_rows)
    )
    return materialize(sample.select(*ids.columns))


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``text`` to a bounded ``sample`` of ids, using a broadcast join to avoid a corpus shuffle."""
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
