"""Bounded samples of labelled texts and the calibration of raw scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = 20


def spread_pieces(text: Column, most_chars: int) -> Column:
    """A text of up to ``most_chars`` characters whole; of a longer one so many, in pieces spread evenly from end to end."""
    size = most_chars // PIECES
    step = (F.char_length(text) - size) / (PIECES - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)),
                         lambda i: F.substring(text, F.floor(i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.char_length(text) <= most_chars, text).otherwise(F.concat_ws("\n", pieces))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, most_chars: int) -> DataFrame:
    """Texts with a 0 or 1 in ``labels[label]``: doc_id, text and label.

    At most ``most_rows`` of each label value, chosen by a hash of doc_id, and ``most_chars``
    characters of each text (``spread_pieces``), so that the sample fits in one task at any size of
    the corpus. Rows without an id, a text or a label teach nothing and are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
        chosen = part if chosen is None else chosen.union(part)
    # The chosen ids are at most twice most_rows, so every executor can hold them.
    return (docs.select("doc_id", spread_pieces(F.col("text"), most_chars).alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(chosen), "doc_id"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last one is the intercept) of a ridge logistic regression, by Newton steps.

    With one class only, the weights are 0 and the intercept states the smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = np.append(np.zeros(features.shape[1]), np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return prior
    x = np.column_stack([features, np.ones(len(features))])
    penalty = ridge * len(labels) / 100 * np.append(np.ones(features.shape[1]), 1e-6)
    weights = prior
    for _ in range(50):
        p = probabilities(features, weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(hessian, x.T @ (labels - p) - penalty * weights)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_logistic_rows(rows: DataFrame, size: int, ridge: float = 1e-2) -> np.ndarray:
    """The weights of ``fit_logistic`` for a table of any length (features, an array of ``size`` numbers, and label)."""
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return fit_logistic(np.zeros((1, size)), np.array([next(iter(counts))])) if counts else fit_logistic(np.zeros((0, size)), np.zeros(0))
    # Rounded, because the order in which tasks end changes the last digits.
    model = LogisticRegression(regParam=ridge / 100, standardization=False, tol=1e-9).fit(
        rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")))
    return np.append(model.coefficients.toArray(), model.intercept).round(6)


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The fitted probability of label 1 for each row of features."""
    z = np.clip(features @ weights[:-1] + weights[-1], -35, 35)
    return 1 / (1 + np.exp(-z))
