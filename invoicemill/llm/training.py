"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from invoicemill.llm.tasks import to_valid_utf8
from invoicemill.operators.frames import union_all
from invoicemill.session import write_scratch_table


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample up to `per_label` documents (`doc_id`, `text`, `label`) for each of labels 0 and 1.

    `labels` has `doc_id` and `label`. Null and non-binary labels, and ids with conflicting labels,
    are skipped. Sampling is deterministic by id, and `weight` is the inverse sampling rate.
    """
    valid_labels = write_scratch_table(
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(col("label") == col("other"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sampled_labels = union_all(
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(per_label)
        .select("doc_id", "label")
        .withColumn("weight", lit(max(1.0, label_counts.get(label, 0) / per_label)))
        for label in (0, 1)
    )
    texts = documents.select("doc_id", to_valid_utf8().alias("text"))
    return write_scratch_table(texts.join(broadcast(sampled_labels), "doc_id"))


@dataclass(frozen=True)
class Calibration:
    """A logistic curve that maps a classifier's raw score to the probability of label 1."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit by Platt scaling, with label smoothing to keep the slope finite on separable data.

        Both labels are smoothed equally, so 0.5 stays midway between separable classes regardless
        of class imbalance. With no training data, the probability is 0.5.
        """
        smoothing = 1 / (len(labels) + 2)
        targets = np.where(labels == 1, 1 - smoothing, smoothing)
        features = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, features @ params) - targets * (features @ params)
            )

        params = np.zeros(2)
        for _ in range(50):
            probs = _logistic(features @ params)
            hessian = features.T * (
                weights * probs * (1 - probs)
            ) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
            params = min(
                (params - step / 2**halvings for halvings in range(8)), key=loss
            )
            if np.abs(step).max() < 1e-6:
                break
        return cls(*params.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each raw score."""
        return _logistic(self.slope * scores + self.intercept)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
