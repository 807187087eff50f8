"""Bounded samples of labelled texts to fit classifiers on, and small models shared by them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_CLASS = 1500
SAMPLE_BYTES = 24 << 20


def fold(doc_id: Column, folds: int) -> Column:
    """The fold, from 0, that a document id falls into; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def sample_labelled(
    docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, sample_bytes: int = SAMPLE_BYTES
) -> list[tuple[str, object]]:
    """(text, label) of about ``per_class`` documents of each label, at most half as many again.

    ``labels`` has doc_id and label. Rows are chosen by a hash of their id, so
    every part of the table is drawn from alike. Every label is used, and texts
    of any length are. Each label has an equal share of ``sample_bytes``; once its
    texts fill that, no more are drawn, so at most one text goes beyond it.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    counts = known.groupBy("label").count().collect()
    if not counts:
        return []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    kind = known.schema["label"].dataType
    shares = [c for r in counts for c in (F.lit(r["label"]).cast(kind), F.lit(1.1 * per_class / r["count"]))]
    most = len(counts) * per_class * 3 // 2
    ids = known.where(draw < F.create_map(*shares)[F.col("label")]).limit(most)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    earlier = Window.partitionBy("label").orderBy(draw, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum(F.octet_length("text")).over(earlier), F.lit(0))
    texts = texts.withColumn("filled", filled).where(F.col("filled") < sample_bytes // len(counts))
    return [(r["text"], r["label"]) for r in texts.select("text", "label").limit(most).collect()]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant; by Newton's method."""
    x = np.column_stack((features, np.ones(len(features))))
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6)
        w -= np.linalg.solve((x * curve[:, None]).T @ x + penalty, x.T @ (p - labels) + penalty @ w)
    return w


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
