"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text becomes a short vector of statistics (length, repetition, symbols,
case), transformed so that clean text lies near a normal distribution. Each class gets
a mean and a covariance, shrunk towards the pooled covariance and its diagonal.
A text's score is the probability that follows from the difference between the
two log densities. The densities come from Mahalanobis distances by Cholesky
factors that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.common import read_corpus
from hammerprice.llm.labels import fold, labelled_texts

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
LABELLED_PER_CLASS = 4000  # documents of each class that the model is fitted on
SHRINK_TO_POOLED = 0.1
SHRINK_TO_DIAGONAL = 0.1
FLOOR = 0.02  # least standard deviation of a statistic, as a share of its overall one
CLIP = 12.0  # how many overall standard deviations a statistic counts at most

_LETTER, _UPPER, _DIGIT, _SPACE, _SYMBOL = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    kinds[128:] = _LETTER  # letters beyond ASCII, counted by byte
    kinds[ord("a") : ord("z") + 1] = _LETTER
    kinds[ord("A") : ord("Z") + 1] = _UPPER
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    return kinds


_KINDS = _byte_kinds()


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one text; an empty or null text has defined ones, too."""
    text = text or ""
    words = text.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, weights=counts, minlength=5)
    written = max(1.0, kinds.sum() - kinds[_SPACE])
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(n),
        np.log1p(written / max(n, 1)),
        np.sqrt(kinds[_UPPER] / written),
        np.sqrt(kinds[_DIGIT] / written),
        np.sqrt(kinds[_SYMBOL] / written),
        np.log1p(len(set(words))) / np.log1p(n) if n else 1.0,
        np.sqrt(repeats / max(1, n - 1)),
        np.sqrt(counts[10] / max(n, 1)),
    ]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))


@dataclass
class QuadraticDiscriminant:
    """Two normal densities over standardised statistics, with their Cholesky factors inverted once."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    log_determinants: list[float]
    log_odds: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, share: float) -> QuadraticDiscriminant:
        """Fit on rows ``x`` with labels ``y``; ``share`` is the share of ones to expect."""
        k = x.shape[1]
        centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(k), np.ones(k))
        z = np.clip((x - centre) / scale, -CLIP, CLIP)
        rows = [z[y == c] for c in (0, 1)]
        means = [r.mean(0) if len(r) else np.zeros(k) for r in rows]
        own = [(r - m).T @ (r - m) for r, m in zip(rows, means)]
        pooled = (own[0] + own[1]) / max(1, len(z))
        whiteners, determinants = [], []
        for r, scatter in zip(rows, own):
            # a class of few rows leans on the pooled covariance
            trust = (1 - SHRINK_TO_POOLED) * len(r) / (len(r) + k)
            covariance = trust * scatter / max(1, len(r)) + (1 - trust) * pooled
            covariance = (1 - SHRINK_TO_DIAGONAL) * covariance + SHRINK_TO_DIAGONAL * np.diag(np.diag(covariance))
            factor = np.linalg.cholesky(covariance + FLOOR**2 * np.eye(k))
            whiteners.append(np.linalg.inv(factor))
            determinants.append(2 * float(np.log(np.diag(factor)).sum()))
        share = min(max(share, 1e-3), 1 - 1e-3)
        return cls(centre, scale, means, whiteners, determinants, float(np.log(share / (1 - share))))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        z = np.clip((x - self.centre) / self.scale, -CLIP, CLIP)
        density = [
            -0.5 * (((z - m) @ w.T) ** 2).sum(1) - 0.5 * d for m, w, d in zip(self.means, self.whiteners, self.log_determinants)
        ]
        return _sigmoid(density[1] - density[0] + self.log_odds)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> QuadraticDiscriminant:
    """Learn ``labels.quality`` from the labelled documents that are not held out.

    Uses at most ``per_class`` documents of each class. Without any labels, every
    text scores alike.
    """
    frame, share = labelled_texts(docs, labels, "quality", FOLDS, HELD_OUT, per_class)
    x = np.array([text_statistics(t) for t in frame["text"]], dtype=float).reshape(len(frame), len(text_statistics("")))
    return QuadraticDiscriminant.fit(x, frame["label"].to_numpy(), share)


def quality_score(model: QuadraticDiscriminant, text: str = "text") -> Column:
    """A column with the quality score of a text column, 0 to 1; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=float)
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts], dtype=float)))

    return score(F.col(text))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good is each document? Its quality score, and whether its label was kept from the model."""
    docs = read_corpus(spark, root, "documents")
    model = fit_quality(docs, read_corpus(spark, root, "labels"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
