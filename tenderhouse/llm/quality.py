"""An interpretable quality classifier whose predictions come from lookup tables.

The model is fitted on a bounded sample of labelled documents, with features computed in Spark.
Scoring is a column expression, so a corpus is filtered in one scan, without any shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm.additive import AdditiveModel, BoostingConfig
from tenderhouse.llm.arrays import get_bytes_and_offsets, pack_rows
from tenderhouse.llm.corpus import bounded_sample, with_texts
from tenderhouse.llm.tasks import apply_text_udf
from tenderhouse.llm.text_features import FEATURES, extract_text_features
from tenderhouse.runtime.scratch import scratch_scope

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over the :data:`FEATURES` of a text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> "QualityClassifier":
        """Fit to ``labels.quality`` (0 or 1) using at most ``max_training_rows`` full texts.

        The tables are joined on ``doc_id``; scores depend only on ``text``. Null ids, null labels
        and ids with conflicting labels are dropped, and the remaining ids are deduplicated.
        If there are no labelled documents, every text scores 0.5.
        """
        consistent_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("quality"))
            .filter(F.col("quality").isin(0, 1))
            .join(documents.select("doc_id").distinct(), "doc_id")
        )
        features = apply_text_udf(
            lambda texts: pack_rows(extract_text_features(texts)), "binary", "text"
        )
        with scratch_scope():
            sample = (
                with_texts(
                    bounded_sample(consistent_labels, max_training_rows), documents
                )
                .select("doc_id", "quality", features.alias("features"))
                .groupBy("doc_id", "quality")
                .agg(F.min("features").alias("features"))
                .toArrow()
                .sort_by("doc_id")
            )
        feature_values = get_bytes_and_offsets(sample["features"].combine_chunks())[
            0
        ].view(np.float32)
        targets = sample["quality"].to_numpy()
        return cls(
            AdditiveModel.fit(
                feature_values.reshape(-1, len(FEATURES)), targets, boosting
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        model = self.model
        return apply_text_udf(
            lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
            "double",
            text,
        )

    def filter(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return rows scoring at least ``min_score``, preserving duplicates and all columns."""
        return documents.filter(self.score() >= min_score)

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contributions of each feature or feature pair."""
        return {
            tuple(FEATURES[feature] for feature in term): table
            for term, table in self.model.tables.items()
        }
