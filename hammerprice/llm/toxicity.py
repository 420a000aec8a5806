"""A toxicity classifier that compares how well two compression dictionaries fit a text.

One zstandard dictionary is trained on toxic and one on ordinary text. They share a
stretch of ordinary text, so that common language compresses alike with both,
and differ in what stands out in their class. Each word is a window of its own,
followed by a fixed phrase that both dictionaries hold: a window is long enough to be
compressed, and its lengths differ by what the word alone costs. How often and how much the toxic
dictionary saves makes a document's profile, and a logistic curve fitted on
labelled documents that the dictionaries have not seen turns it into a score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm.common import read_corpus
from hammerprice.llm.labels import fold, labelled_texts

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
LABELLED_PER_CLASS = 3000  # documents of each class that the model is fitted on
SHARED_BYTES = 16_000
CLASS_BYTES = 4_000
PIECE = 5  # letters; also the shortest match of the compressor
LEAST_Z, LEAST_RATIO, LEAST_DOCS = 5.0, 4.0, 3  # what makes a piece stand out in a class
SAVINGS = (1, 2, 3, 4, 6)  # bytes saved in a window, counted from each of these thresholds
MEMO_WORDS = 1_000_000


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _pieces(word: str) -> set[str]:
    return {word[i : i + PIECE] for i in range(max(1, len(word) - PIECE + 1))}


def _standing_out(own: list[set[str]], other: list[set[str]]) -> list[str]:
    """Words of one class with a piece that is much more common there, the most common words last."""

    def piece_counts(docs: list[set[str]]) -> Counter:
        counts: Counter = Counter()
        for words in docs:
            counts.update(set().union(*map(_pieces, words)) if words else ())
        return counts

    a, b, n, m = piece_counts(own), piece_counts(other), max(1, len(own)), max(1, len(other))
    kept = set()
    for piece, count in a.items():
        if count >= LEAST_DOCS and count / n >= LEAST_RATIO * b[piece] / m:
            overall = (count + b[piece]) / (n + m)
            spread = np.sqrt(overall * (1 - overall) * (1 / n + 1 / m))
            if count / n - b[piece] / m >= LEAST_Z * spread:
                kept.add(piece)
    words = Counter(w for doc in own for w in doc if not kept.isdisjoint(_pieces(w)))
    return [w for w, _ in sorted(words.items(), key=lambda x: (x[1], x[0]))]


def _profile(savings: list[int]) -> list[float]:
    s = np.asarray(savings or [0])
    return [float((s >= t).mean()) for t in SAVINGS] + [float((s <= -2).mean()), float(np.clip(s, 0, 4).mean())]


@dataclass
class CompressionClassifier:
    """Two dictionaries and the weights that turn a profile of savings into a probability."""

    toxic: bytes
    ordinary: bytes
    phrase: bytes
    centre: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVINGS) + 2))
    scale: np.ndarray = field(default_factory=lambda: np.ones(len(SAVINGS) + 2))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVINGS) + 3))

    def profiles(self, texts: list[str | None]) -> np.ndarray:
        """How much the toxic dictionary saves over the ordinary one in the words of each text."""
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_LAZY2, min_match=PIECE, write_content_size=0, write_dict_id=0, write_checksum=0
        )
        toxic, ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings
            )
            for d in (self.toxic, self.ordinary)
        )
        memo: dict[str, int] = {}  # the same word always saves the same
        rows = []
        for text in texts:
            savings = []
            for word in _words(text):
                saved = memo.get(word)
                if saved is None:
                    window = b" " + word.encode("utf-8", "replace") + b" " + self.phrase
                    saved = len(ordinary.compress(window)) - len(toxic.compress(window))
                    if len(memo) < MEMO_WORDS:
                        memo[word] = saved
                savings.append(saved)
            rows.append(_profile(savings))
        return np.array(rows, dtype=float).reshape(len(rows), len(SAVINGS) + 2)

    def score_profiles(self, profiles: np.ndarray) -> np.ndarray:
        x = np.clip((profiles - self.centre) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression, by Newton steps."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_classifier(texts: list[str], labels: np.ndarray, share: float) -> CompressionClassifier:
    """Train dictionaries on three of four texts of each class, and the curve on the rest.

    ``share`` is the share of toxic texts to expect. Without texts of both
    classes, every text scores ``share``.
    """
    share = min(max(share, 1e-4), 1 - 1e-4)
    prior = np.log(share / (1 - share))
    rank = np.zeros(len(labels), dtype=int)
    for c in (0, 1):
        rank[labels == c] = np.arange((labels == c).sum())
    fits = rank % 4 != 3
    words = [[set(_words(t)) for t, y, f in zip(texts, labels, fits) if f and y == c] for c in (0, 1)]
    plain = " ".join(" ".join(_words(t)) for t, y, f in zip(texts[:400], labels, fits) if f and y == 0).encode()
    shared, phrase = plain[:SHARED_BYTES], plain[-48:]
    tails = []
    for own, other in ((1, 0), (0, 1)):
        tail = (" " + " ".join(_standing_out(words[own], words[other])) + " ").encode()[-CLASS_BYTES:]
        tails.append(plain[SHARED_BYTES : SHARED_BYTES + CLASS_BYTES - len(tail)] + tail)
    model = CompressionClassifier(tails[0] + shared + phrase, tails[1] + shared + phrase, phrase)
    model.weights[0] = prior
    tested = [i for i in range(len(texts)) if not fits[i]]
    y = labels[tested] if tested else np.zeros(0)
    if 0 < y.sum() < len(y):
        x = model.profiles([texts[i] for i in tested])
        model.centre, model.scale = x.mean(0), x.std(0) + 1e-4
        model.weights = _logistic(np.clip((x - model.centre) / model.scale, -8, 8), y)
        model.weights[0] += prior - np.log(y.sum() / (len(y) - y.sum()))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> CompressionClassifier:
    """Learn ``labels.toxic`` from at most ``per_class`` documents of each class, none of them held out."""
    frame, share = labelled_texts(docs, labels, "toxic", FOLDS, HELD_OUT, per_class)
    return train_classifier(frame["text"].tolist(), frame["label"].to_numpy(), share)


def toxicity_score(model: CompressionClassifier, text: str = "text") -> Column:
    """A column with the toxicity of a text column, 0 to 1; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score_profiles(model.profiles(texts.tolist())), dtype=float)

    return score(F.col(text))


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic is each document? Its score, and whether its label was kept from the model."""
    docs = read_corpus(spark, root, "documents")
    model = fit_toxicity(docs, read_corpus(spark, root, "labels"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
