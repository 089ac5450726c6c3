"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages pass through extra columns regardless of name, process texts of any length without
truncation, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.llm import pieces
from tenderhouse.llm.corpus import read_documents, read_labels
from tenderhouse.llm.mixing import MixtureConfig, mix_documents
from tenderhouse.llm.near_duplicates import drop_near_duplicates
from tenderhouse.llm.quality import QualityClassifier
from tenderhouse.llm.queries import default_piece_model
from tenderhouse.llm.secrets import redact_secrets
from tenderhouse.runtime.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there
    are no labels, all rows are kept.
    """
    return QualityClassifier.fit(docs, read_labels(spark, sf_dir)).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, 0.8 similarity threshold), keeping the lowest id.

    Rows with null or blank text or a null id are always kept. Rows with the same id are
    deduplicated to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and keeps its ``n_chars``.
    """
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as evenly across sources as possible.

    Sampling is without replacement. A null source is treated as a separate source, and null or
    empty text counts as one token. Rows with a null id are excluded, and rows with the same id
    are sampled together.
    """
    return mix_documents(docs, MixtureConfig(budget_share=0.8, max_epochs=1))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and the token count ``n_tokens``.

    All rows are kept; null or empty text yields no token ids. Existing ``ids`` and ``n_tokens``
    columns are overwritten.
    """
    encoded = pieces.encode(docs, default_piece_model())
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
