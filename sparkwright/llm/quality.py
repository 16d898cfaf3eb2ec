"""Text quality classifier: naive Bayes features in a linear support vector machine.

Each document becomes the set of its hashed word n-grams (one and two words)
and of its word-shape trigrams (case, digits, marks, symbols, repetition of the
word before).  An indicator is scaled by the log-count ratio of its feature
between good and bad documents; a linear hinge-loss model is then fitted by
dual coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import arrow, labelled, textbytes
from sparkwright.session import read_table

BITS = 20
FOLDS, HELD_OUT = 5, 0


@dataclass(frozen=True)
class Model:
    """``weights`` per hashed feature, and the logistic curve that maps margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: bytes) -> float:
        """Probability (0 to 1) that a text is good; a text without words has only the bias."""
        found = features(text)
        margin = self.bias + (float(self.weights[found].sum()) / np.sqrt(len(found)) if len(found) else 0.0)
        return float(1.0 / (1.0 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def features(text: bytes) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text."""
    hashes, shapes = textbytes.words(text)
    shape = shapes.astype(np.uint64)
    shape[1:] |= (hashes[1:] == hashes[:-1]).astype(np.uint64) << np.uint64(6)
    runs = textbytes.ngrams(textbytes.mix(shape + np.uint64(1)), 3)
    every = np.concatenate([hashes, textbytes.ngrams(hashes, 2), runs])
    return np.unique((every >> np.uint64(64 - BITS)).astype(np.uint32))


def _hinge(rows: list[np.ndarray], ratio: np.ndarray, sign: np.ndarray, cost: np.ndarray,
           epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss; returns feature weights and bias."""
    weights, bias = np.zeros(1 << BITS), 0.0
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    diagonal = 0.5 / cost
    curvature = np.array([v @ v + 1.0 for v in values]) + diagonal
    alpha = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row, value = rows[i], values[i]
            slope = sign[i] * (weights[row] @ value + bias) - 1.0 + diagonal[i] * alpha[i]
            moved = max(alpha[i] - slope / curvature[i], 0.0) - alpha[i]
            if moved:
                alpha[i] += moved
                weights[row] += moved * sign[i] * value
                bias += moved * sign[i]
    return weights * ratio, bias


def _logistic(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best fits labels to margins (Newton steps, softened targets)."""
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        w, g = np.maximum(p * (1 - p), 1e-9), p - target
        h = np.array([[w @ (margin * margin) + 1e-3, w @ margin], [w @ margin, w.sum() + 1e-3]])
        step = np.linalg.solve(h, [g @ margin + 1e-3 * (a - 1), g.sum()])
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(max(a, 1e-3)), float(b)


def fit(sample: DataFrame, smoothing: float = 1.0, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> Model:
    """Fit the classifier on a bounded sample with columns ``text`` and ``label`` (1 good, 0 bad).

    Features are extracted in the cluster's tasks; only their numbers come to
    the driver.  Both classes weigh the same in the loss.  A fifth of the
    sample is kept aside to fit the logistic curve.  Without examples of both
    classes every text scores the share of good ones (a half without any).
    """
    numbered = arrow.with_columns(sample.select("doc_id", "text", "label"),
                                  lambda texts: [[features(t).tobytes() for t in texts]], "found binary")
    rows, label = [], []
    for r in numbered.select("doc_id", "found", "label").orderBy("doc_id").toLocalIterator():
        rows.append(np.frombuffer(r.found, np.uint32))
        label.append(r.label)
    y = np.array(label, dtype=int)
    if len(set(label)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return Model(np.zeros(1 << BITS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))

    counts = np.full((2, 1 << BITS), smoothing)
    for r, k in zip(rows, label):
        counts[k, r] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratio = np.log(counts[1] / counts[0])
    sign = np.where(y == 1, 1.0, -1.0)
    each = cost * len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))

    aside = np.random.default_rng(seed).random(len(y)) < 0.2
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        aside[:] = False
    part = np.flatnonzero(~aside)
    weights, bias = _hinge([rows[i] for i in part], ratio, sign[part], each[part], epochs, seed)
    judged = np.flatnonzero(aside) if aside.any() else part
    margin = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) + bias for i in judged])
    slope, shift = _logistic(margin, y[judged])
    return Model(weights.astype(np.float32), bias, slope, shift)


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of being good) and ``predicted`` (1 at or above ``threshold``) to every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: list[bytes]) -> list:
        values = [shared.value.score(t) for t in texts]
        return [values, [int(v >= threshold) for v in values]]

    return arrow.with_columns(docs, scores, "score double, predicted int")


def trained(docs: DataFrame, labels: DataFrame, max_docs: int = 8000) -> Model:
    """Fit on at most ``max_docs`` labelled documents outside the held-out fold."""
    return fit(labelled.training_sample(docs, labels, "quality", max_docs, FOLDS, HELD_OUT))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, trained(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", labelled.in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
                         "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(trained(docs, labels))
    return arrow.keep_where(docs, lambda texts: [shared.value.score(t) >= threshold for t in texts])
