"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)

from wickwork.llm.frames import document_key, stored, sanitize_text
from wickwork.sources.folders import scratch_scope


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts in random order. ``weights`` restore the class proportions and sum to 1."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> TrainingSample:
        weights = self.weights[mask]
        return TrainingSample(
            self.texts.filter(mask), self.labels[mask], weights / weights.sum()
        )

    @property
    def rarer_count(self) -> int:
        return np.bincount(self.labels, minlength=2).min()

    @property
    def prior_logit(self) -> float:
        """The log odds of label 1, with add-one smoothing to keep them finite."""
        negatives, positives = np.bincount(
            self.labels, self.weights * len(self.labels), minlength=2
        )
        return float(np.log((positives + 1) / (negatives + 1)))


def is_held_out(num_folds: int) -> Column:
    """Flag rows where ``doc_id`` is null or its CRC-32, as text, is a multiple of ``num_folds``."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds == 0


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> TrainingSample:
    """Sample untruncated texts labelled 0 or 1 by id hash. Each class gets half of both limits.

    Null ids, other labels and ids with conflicting labels are ignored. Duplicates count once.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    valid_labels = (
        valid_labels.filter("label = top")
        .withColumn("luck", xxhash64("doc_id"))
        .drop("top")
    )
    with scratch_scope():
        valid_labels = stored(
            valid_labels.join(
                documents.select("doc_id").distinct(), "doc_id", "left_semi"
            )
        )
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        texts = documents.select(
            "doc_id", document_key().alias("key"), sanitize_text().alias("text")
        )
        texts = stored(
            texts.join(broadcast(_sample_per_label(valid_labels, max_rows)), "doc_id")
        )

        sizes = texts.select(
            "label", "luck", "key", octet_length("text").alias("bytes")
        )
        sizes = _sample_per_label(
            sizes.filter(col("bytes") <= max_bytes // 2).distinct(), max_rows
        )
        running_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("luck", "key")
        )
        within_limit = sizes.withColumn("so_far", running_bytes).filter(
            col("so_far") <= max_bytes // 2
        )
        sampled = texts.join(broadcast(within_limit.select("key")), "key", "left_semi")
        table = sampled.select("luck", "text", "label").distinct().toArrow()

    table = table.sort_by([("luck", "ascending"), ("text", "ascending")])
    targets = table["label"].to_numpy()
    weights = (
        np.array([class_counts[label] for label in targets.tolist()])
        / np.bincount(targets)[targets]
    )
    return TrainingSample(
        table["text"].combine_chunks(), targets, weights / weights.sum()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy and its gradient with respect to the logits."""
    loss = weights @ (np.logaddexp(0, logits) - targets * logits)
    return loss, weights * (sigmoid(logits) - targets)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=6)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / (grad_diff @ grad_diff)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step

        for halvings in range(30):
            step = direction / 2**halvings
            new_value, new_gradient = objective(x + step)
            if new_value < value + 1e-4 * (gradient @ step):
                break
        else:
            return x
        grad_diff = new_gradient - gradient
        improvement = value - new_value
        if (curvature := step @ grad_diff) > 0:
            history.append((step, grad_diff, curvature))
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement < 1e-7 * value:
            break
    return x


def _sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    negatives, positives = (
        df.filter(col("label") == label)
        .orderBy("luck", *df.columns)
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    return negatives.union(positives)
