"""What the trained filters share: a bounded training sample and a calibrated score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_rows(rows: DataFrame, key: str, text: str, labels: DataFrame,
                  limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``limit`` labelled rows.

    ``labels`` holds the key and the label. Which labels are used depends on a hash of the key
    alone. The chosen labels are few enough to broadcast, so no text is shuffled.
    """
    chosen = labels.toDF("_key", "label").dropna().orderBy(F.xxhash64("_key"), "_key").limit(limit)
    return rows.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias(
        "text")).join(F.broadcast(chosen), "_key").select("text", F.col("label").cast("int"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the last one the constant, by Newton's method."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
