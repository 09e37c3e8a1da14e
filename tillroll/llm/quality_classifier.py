"""Text quality scores learnt from trusted positives and unlabelled texts.

A linear model over character-class patterns is fitted by non-negative positive-unlabelled learning: the risk
of the negatives is what remains of the unlabelled texts' risk after taking out the positives' share, given
by the class prior, and it is never allowed to fall below zero. The prior is estimated from how the scores of unlabelled
texts compare with those of positives, so no negative label is ever needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import smallest_hashes

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 20_000
STEPS = 400
ACCEPT_SCORE = 0.3
FOLDS = 5

# Character classes; a text's features are the shares of neighbouring class pairs.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"!?",
    b"#*$%&|<>@^~_=+\\/", b"'\"()[]{}-`", bytes(range(128, 192)), bytes(range(192, 256)),
)
_CLASS_OF = bytearray([len(CLASSES)] * 256)
for _number, _members in enumerate(CLASSES):
    for _member in _members:
        _CLASS_OF[_member] = _number
_WIDTH = len(CLASSES) + 1
N_FEATURES = _WIDTH * _WIDTH + 2
_PIECE = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Shares of class pairs and of words that repeat the one before, and the length."""
    raw = (text or "").encode()
    kinds = np.frombuffer(raw.translate(bytes(_CLASS_OF)), np.uint8)
    pairs = np.zeros(_WIDTH * _WIDTH)
    for start in range(0, max(len(kinds) - 1, 0), _PIECE):
        part = kinds[start : start + _PIECE + 1].astype(np.int64)
        pairs += np.bincount(part[:-1] * _WIDTH + part[1:], minlength=len(pairs))
    words = raw.split()
    repeats = sum(map(bytes.__eq__, words[1:], words[:-1]))
    extra = [repeats / max(len(words), 1), np.log1p(len(words)) / 10]
    return np.concatenate([np.sqrt(pairs / max(len(kinds) - 1, 1)), extra])


@dataclass(frozen=True)
class QualityClassifier:
    """Weights of standardised features; scores are probabilities of the positive class."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = (rows - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, rate: float = 0.05, decay: float = 1e-3
) -> QualityClassifier:
    """Minimise the non-negative unbiased risk with the logistic loss and Adam steps."""
    everything = np.concatenate([positives, unlabelled])
    mean, scale = everything.mean(0), everything.std(0) + 1e-3
    p, u = (positives - mean) / scale, (unlabelled - mean) / scale
    weights, first, second = np.zeros(p.shape[1] + 1), 0.0, 0.0
    with_bias = lambda rows: np.column_stack([rows, np.ones(len(rows))])
    p, u = with_bias(p), with_bias(u)
    for step in range(1, steps + 1):
        score_p, score_u = (1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) for rows in (p, u))
        negative_risk = -np.log(1 - score_u + 1e-12).mean() + prior * np.log(1 - score_p + 1e-12).mean()
        negative = score_u @ u / len(u) - prior * (score_p @ p) / len(p)
        if negative_risk < 0:
            gradient = -negative  # step back from fitting the unlabelled texts too closely
        else:
            gradient = prior * ((score_p - 1) @ p) / len(p) + negative
        gradient = gradient + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityClassifier(mean, scale, weights[:-1], float(weights[-1]))


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray, confidence: float = 0.9) -> float:
    """Share of positives among the unlabelled texts.

    A model is fitted on one half of the rows, and scores the other. Above any score lie at least as many unlabelled
    texts as the positives among them, so the share of unlabelled texts above it, divided by that of positives,
    bounds the prior. The bound is taken at the score where it is lowest, allowing for chance in small samples.
    """
    bounds = []
    for fit, judge in ((0, 1), (1, 0)):
        halves = [rows[half::2] for half in (fit, judge) for rows in (positives, unlabelled)]
        if min(map(len, halves)) == 0:
            return 0.5
        model = fit_positive_unlabelled(*halves[:2], prior=0.5)
        p, u = (np.sort(model.score(rows)) for rows in halves[2:])
        above_p = 1 - np.arange(len(p)) / len(p)  # share of positives that score at least p[i]
        above_u = 1 - np.searchsorted(u, p) / len(u)
        chance = sum(np.sqrt(np.log(4 / (1 - confidence)) / (2 * len(scores))) for scores in (p, u))
        best = np.argmin((above_u + chance) / above_p)
        bounds.append(above_u[best] / above_p[best])
    return float(np.clip(np.mean(bounds), 0.01, 0.99))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are kept for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> QualityClassifier | None:
    """Fit on at most `max_positives` trusted positives and `max_unlabelled` texts without their labels.

    Only labels of 1 outside the held-out fold are read. Texts without an id are not learnt from, and of several texts
    with one id only one is. Without any positive or unlabelled text there is nothing to learn from and the result is None.
    """
    trusted = labels.where((F.col(label_col) == 1) & ~held_out(id_col)).select(F.col(id_col).alias("_id")).distinct()
    ids = docs.where(~held_out(id_col)).select(F.col(id_col).alias("_id")).distinct()
    chosen = smallest_hashes(trusted, "_id", max_positives).withColumn("_positive", F.lit(True))
    chosen = chosen.unionByName(smallest_hashes(ids, "_id", max_unlabelled).withColumn("_positive", F.lit(False)))

    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()).astype(np.float32) for t in texts], pa.list_(pa.float32()))

    # `chosen` has at most max_positives + max_unlabelled ids, so it can be sent to every executor.
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .select("_id", "_positive", measure("_text").alias("features"))
        .groupBy("_id", "_positive")
        .agg(F.min("features").alias("features"))
        .orderBy("_id")
        .toArrow()
    )
    positive = rows["_positive"].to_numpy()
    values = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)
    if positive.all() or not positive.any():
        return None
    trusted_rows, other_rows = values[positive], values[~positive]
    return fit_positive_unlabelled(trusted_rows, other_rows, estimate_prior(trusted_rows, other_rows))


def score_quality(docs: DataFrame, model: QualityClassifier | None, text_col: str = "text") -> DataFrame:
    """Add `score`, from 0 to 1; null and empty texts are scored as empty, and no model gives 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None or len(texts) == 0:
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(shared.value.score(np.stack([text_features(t.as_py()) for t in texts])))

    return docs.withColumn("score", score(F.col(text_col)))


def quality_scores(scored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: whether its label was held out, the score, and the class it gives."""
    return scored.select(
        id_col,
        held_out(id_col).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
