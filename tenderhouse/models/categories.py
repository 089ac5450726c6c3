"""Predict a contract's category from its description with a naive Bayes classifier.

The model is a DataFrame with one row per word, so the vocabulary is unbounded and is never
collected to the driver. Descriptions are scored by joining their words to the model.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.operators.joins import lookup_join
from tenderhouse.plans.cleaning import source_order_columns
from tenderhouse.runtime.scratch import materialize_with_metrics
from tenderhouse.schemas import MONTH_COLUMN


def _distinct_words(text_col: str) -> Column:
    """Tokenize text into distinct words, so that repeated clauses do not inflate confidence."""
    return F.array_distinct(
        F.split(F.coalesce(F.upper(text_col), F.lit("")), r"(?U)\W+")
    )


def _word_counts(train_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``word`` with a map of its ``counts`` by category, and the vocabulary size."""
    tokens = train_df.select("actual_id", F.explode("words").alias("word"))
    word_counts = (
        tokens.groupBy("word", "actual_id")
        .count()
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("actual_id", "count"))).alias(
                "counts"
            )
        )
    )
    word_counts, metrics = materialize_with_metrics(word_counts, words=F.count("*"))
    return word_counts, metrics["words"]


def predict_categories(silver: DataFrame, cut_off: str) -> DataFrame:
    """Train on the labelled rows collected before ``cut_off`` and predict all other rows.

    Output rows are keyed by their source order columns. Their ``role`` is ``test`` if they have a
    label to evaluate against, otherwise ``fill``.
    """
    order_cols = source_order_columns(silver)
    tokenized = silver.select(
        *order_cols,
        MONTH_COLUMN,
        F.nullifzero("categoria_processo_id").alias("actual_id"),
        _distinct_words("objeto_contrato").alias("words"),
    )
    is_labelled = F.col("actual_id").isNotNull()
    is_training = is_labelled & (F.col(MONTH_COLUMN) < cut_off)
    train_df = tokenized.filter(is_training)
    inference_df = tokenized.filter(~is_training)

    # Safe to collect: the categories come from a short official list.
    category_counts = train_df.groupBy("actual_id").agg(
        F.count("*"), F.sum(F.size("words"))
    )
    predicted = confidence = F.lit(None)
    if categories := sorted(category_counts.collect()):
        word_counts, vocab_size = _word_counts(train_df)
        ids = F.lit([id_ for id_, _, _ in categories]).cast("array<bigint>")
        log_priors = F.lit([math.log(n_contracts) for _, n_contracts, _ in categories])
        log_totals = F.lit(
            [math.log(n_words + vocab_size) for _, _, n_words in categories]
        )

        def log_likelihood(category: Column, log_total: Column) -> Column:
            return (
                F.log1p(F.coalesce(F.try_element_at("counts", category), F.lit(0)))
                - log_total
            )

        model = word_counts.select(
            "word", F.zip_with(ids, log_totals, log_likelihood).alias("evidence")
        )
        # Sort before summing, so that identical descriptions get identical floating-point scores.
        scores = F.aggregate(
            F.sort_array(F.collect_list("evidence")),
            log_priors,
            lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
        )
        tokens = inference_df.select(
            *order_cols, "actual_id", F.explode("words").alias("word")
        )
        inference_df = (
            lookup_join(tokens, model, ["word"], row_key=order_cols[0])
            .groupBy(*order_cols, "actual_id")
            .agg(scores.alias("scores"))
        )
        max_score = F.array_max("scores")
        predicted = F.element_at(ids, F.array_position("scores", max_score).cast("int"))
        confidence = 1 / F.aggregate(
            "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score)
        )
    return inference_df.select(
        *order_cols,
        F.when(is_labelled, "test").otherwise("fill").alias("role"),
        "actual_id",
        predicted.cast("bigint").alias("predicted_id"),
        confidence.cast("double").alias("confidence"),
    )
