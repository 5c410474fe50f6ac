"""Utilities for fitting small models on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from landloom.llm.staging import stage_to_parquet
from landloom.workspace import materialize_with


def labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    per_class: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, float]:
    """Sample up to ``per_class`` distinct texts for each of the labels 0 and 1, deterministically by id hash.

    Null ids, null texts and other labels are ignored. An id or text with conflicting labels is assigned label 1.
    Ids are sampled first and broadcast, so the corpus is scanned once and not shuffled.

    Returns:
        A DataFrame of ``text``, ``label`` and ``draw`` (a hash of the text), and the positive rate before sampling.
    """
    deduped_labels_df, metrics = materialize_with(
        labels_df.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label")),
        prior="coalesce(avg(label), 0.5)",
    )

    def limit_per_class(df: DataFrame, order_by: str) -> DataFrame:
        class_dfs = (
            df.where(col("label") == label).orderBy(expr(order_by)).limit(per_class)
            for label in (0, 1)
        )
        return reduce(DataFrame.union, class_dfs)

    texts_df = docs_df.select(
        col(id_col).alias("id"), col(text_col).alias("text")
    ).where("text IS NOT NULL")
    joined_df = texts_df.join(
        broadcast(limit_per_class(deduped_labels_df, "xxhash64(id)")), "id"
    )
    deduped_df = (
        joined_df.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
    sample_df = stage_to_parquet(deduped_df, "labelled-sample")
    # One id can map to many texts, so apply the per-class limit to the texts as well.
    cutoffs_df = (
        limit_per_class(sample_df.select("label", "draw"), "draw")
        .groupBy("label")
        .agg(F.max("draw"))
    )
    predicates = [
        f"(label = {label} AND draw <= {cutoff}L)"
        for label, cutoff in cutoffs_df.collect()
    ]
    return sample_df.where(" OR ".join(predicates) or "false"), metrics["prior"]


def weights_for_prior(labels: np.ndarray, prior: float) -> np.ndarray:
    """Return sample weights that rebalance the positive rate to ``prior`` while preserving the total weight."""
    return (
        np.where(labels == 1, prior, 1 - prior)
        * len(labels)
        / np.bincount(labels, minlength=2)[labels]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting at zero. ``objective`` returns (value, gradient)."""
    params = np.zeros(size)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )

        while (expected_decrease := -gradient @ direction) > 1e-8 * max(
            1.0, abs(value)
        ):
            new_value, new_gradient = objective(params + direction)
            if value - new_value >= 1e-4 * expected_decrease:
                break
            direction = direction / 2
        else:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps a classifier's raw scores to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, prior: float, usual: "Calibration"
    ) -> "Calibration":
        """Fit the calibration on held-out rows, with one column in ``scores`` per raw score.

        Parameters are regularized towards the ``usual`` baseline, so that a few rows can't override the classifier.
        """
        design_matrix = np.column_stack([scores, np.ones(len(labels))])
        weights = weights_for_prior(labels, prior)

        def apply_delta(delta: np.ndarray) -> "Calibration":
            return cls(usual.slopes + delta[:-1], usual.intercept + float(delta[-1]))

        def compute_loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
            calibration = apply_delta(delta)
            errors = weights * (calibration.probability(scores) - labels)
            return (
                calibration.log_loss(scores, labels, prior) + delta @ delta / 4,
                design_matrix.T @ errors + delta / 2,
            )

        return apply_delta(minimize(compute_loss_and_gradient, design_matrix.shape[1]))

    def _margins(self, scores: np.ndarray) -> np.ndarray:
        return (scores * self.slopes).sum(axis=1) + self.intercept

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of raw scores."""
        return sigmoid(self._margins(scores))

    def log_loss(self, scores: np.ndarray, labels: np.ndarray, prior: float) -> float:
        """Return the negative log-likelihood of a sample, reweighted to a positive rate of ``prior``."""
        logits = self._margins(scores)
        return float(
            weights_for_prior(labels, prior)
            @ (np.logaddexp(0, logits) - labels * logits)
        )
