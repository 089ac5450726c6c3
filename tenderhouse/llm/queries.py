"""Predefined corpus queries over a data directory, each returning a row per document or vector."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.llm import mixing, pieces
from tenderhouse.llm.corpus import in_fold, read_documents, read_embeddings, read_labels
from tenderhouse.llm.language_id import LanguageIdentifier
from tenderhouse.llm.language_model import LanguageModel
from tenderhouse.llm.near_duplicates import find_near_duplicates
from tenderhouse.llm.quality import MIN_SCORE, QualityClassifier
from tenderhouse.llm.similar_vectors import find_similar_vectors


def default_piece_model() -> str:
    """Return the path of the 32,000-piece model under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    return find_similar_vectors(read_embeddings(spark, data_dir), cosine=0.95)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log-probability under a model trained on 6/7 of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    scores = LanguageModel.fit(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded text."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return pieces.encode(
        texts, model_path or default_piece_model(), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's probability of being high quality, training on 80% of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    classifier = QualityClassifier.fit(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    score = classifier.score().alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture totalling 80% of the corpus size, with roughly balanced sources."""
    return mixing.sample_mixture(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's predicted language and confidence, training on 2/3 of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).predict()
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        prediction["accepted"].alias("accepted"),
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at word-bigram Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=2, similarity=0.8
    )
