"""Quality rules whose verdict comes from an isolation forest over rule statistics.

Each text is reduced to a few counts (symbols, repeated lines, repeated word windows, capitals, word length).
Two of them reject a text by themselves. Then an isolation forest measures how few random splits set a text
apart from the others by what lies outside the range of good texts. That range and the score from which a text
is rejected both come from labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.sampling import smallest_hashes
from tillroll.llm.storage import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_FIT_ROWS = 10_000
TREES = 200
TREE_ROWS = 256
SCORE_BINS = 2_000
GOOD_LOSS_WEIGHT = 5.0
# Part of the good texts that may lie beyond either end of the usual range, so that a few wrong labels don't widen it.
BEYOND_USUAL = 0.001
# Room at either end, as part of the range, since good texts without a label reach a little further.
ROOM = 0.5

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:-_=+~^/\\"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
BLANKS = b" \t\n\r\x0b\x0c"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marks", "n_capitals", "n_small",
)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of consecutive words that occur twice or more; windows compare by 64-bit hash."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = ids[: len(ids) - window + 1].copy()
    for j in range(1, window):
        windows *= _BASE
        windows += ids[j : j + len(windows)]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int32)
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    starts[repeated] = 1
    seen = np.cumsum(starts)
    seen[window:] -= seen[:-window].copy()
    return int((seen[: len(words)] > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers of COUNTS for one text; null counts as empty."""
    text = text or ""
    raw = text.encode()
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - count(BLANKS), count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), count(MARKS), count(CAPITALS), count(SMALL),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def rule_statistics(texts: pa.Array) -> pa.Array:
    """COUNTS of each text, as a struct."""
    rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(COUNTS))


def base_failed(stats: str) -> Column:
    """The fixed rules: too few words, or too many words in repeated windows."""
    words = F.col(f"{stats}.n_words")
    return (words < MIN_WORDS) | (F.col(f"{stats}.n_repeat_words") * 100 > words * MAX_REPEAT_PERCENT)


def shares(counts: np.ndarray) -> np.ndarray:
    """Symbols, marks and characters per word, capitals per letter, repeated lines per line, repeated words per word."""
    c = dict(zip(COUNTS, counts.astype(np.float64).T))
    # The added constants keep a few characters in a short text from looking like a habit.
    words, lines, letters = c["n_words"] + 10, c["n_lines"] + 2, c["n_capitals"] + c["n_small"] + 50
    return np.column_stack([
        c["n_symbols"] / words, c["n_marks"] / words, c["word_chars"] / np.maximum(c["n_words"], 1),
        c["n_capitals"] / letters, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
    ])


def usual_range(counts: np.ndarray) -> np.ndarray:
    """Lowest and highest usual value of each share, from the counts of good texts; without any, all values are usual."""
    if len(counts) == 0:
        return np.array([[-np.inf], [np.inf]])
    low, high = np.quantile(shares(counts), [BEYOND_USUAL, 1 - BEYOND_USUAL], axis=0)
    room = ROOM * (high - low)
    return np.stack([low - room, high + room])


def features(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far each share of a text lies outside its usual range."""
    found = shares(counts)
    return np.log1p(np.maximum(np.maximum(found - usual[1], usual[0] - found), 0))


def _average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of a random binary search tree over n rows."""
    n = np.asarray(n, np.float64)
    path = 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1)
    return np.where(n > 2, path, np.where(n == 2, 1.0, 0.0))


@dataclass(frozen=True)
class IsolationForest:
    """Random trees; per node the feature and value of its split, its first child, and its depth if a leaf."""

    trees: tuple[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], ...]
    rows: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        grown = (cls._grow(rows[random.choice(len(rows), size, replace=False)], random) for _ in range(trees if size else 0))
        return cls(tuple(grown), size)

    @staticmethod
    def _grow(rows: np.ndarray, random: np.random.Generator) -> tuple:
        limit = int(np.ceil(np.log2(max(len(rows), 2))))
        nodes, waiting = [[0, 0.0, 0, 0.0]], [(0, rows, 0)]
        while waiting:
            at, here, depth = waiting.pop()
            low, high = here.min(0), here.max(0)
            open_features = np.flatnonzero(high > low)
            if depth >= limit or len(open_features) == 0:
                nodes[at][3] = depth + float(_average_path(len(here)))
                continue
            feature = int(random.choice(open_features))
            value = random.uniform(low[feature], high[feature])
            left = here[:, feature] <= value
            nodes[at][:3] = [feature, value, len(nodes)]
            waiting += [(len(nodes), here[left], depth + 1), (len(nodes) + 1, here[~left], depth + 1)]
            nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
        feature, value, child, path = map(np.array, zip(*nodes))
        return feature, value, child, path

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; the shorter the mean path, the higher."""
        if not self.trees:
            return np.zeros(len(rows))
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, child, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := child[at] > 0).any():
                step = child[at] + (rows[each, feature[at]] > value[at])
                at = np.where(inner, step, at)
            total += path[at]
        return 2.0 ** (-total / len(self.trees) / max(float(_average_path(self.rows)), 1e-9))


@dataclass(frozen=True)
class QualityModel:
    """The usual range of each share, a fitted forest and the score from which a text is rejected."""

    usual: np.ndarray
    forest: IsolationForest
    threshold: float


def calibrate(bins: list[tuple[int, int, int]], good_loss_weight: float = GOOD_LOSS_WEIGHT) -> float:
    """The rejecting score with the best trade between bad rows caught and good rows lost.

    `bins` holds (score bin, good rows, bad rows). Without bad rows nothing is rejected.
    """
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    best, threshold, lost, caught = 0.0, 2.0, 0, 0
    ordered = sorted(bins, reverse=True)
    for i, (number, n_good, n_bad) in enumerate(ordered):
        lost, caught = lost + n_good, caught + n_bad
        gain = caught / max(bad, 1) - good_loss_weight * lost / max(good, 1)
        if gain > best:
            below = ordered[i + 1][0] + 1 if i + 1 < len(ordered) else number
            best, threshold = gain, (number + below) / 2 / SCORE_BINS
    return threshold


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_fit_rows: int = MAX_FIT_ROWS,
) -> QualityModel:
    """Grow the forest on at most `max_fit_rows` labelled texts and calibrate its threshold on all of them.

    Labels are 1 (good) and 0 (bad); null labels are left out. With no labelled text nothing is rejected.
    """
    stats = docs.select(F.col(id_col).alias("_id"), rule_statistics(text_col).alias("stats"))
    marks = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    labelled = stored(stats.join(marks, "_id").where(~base_failed("stats")), "labelled-statistics")
    sample = smallest_hashes(labelled, "_id", max_fit_rows).select("stats.*", "label").collect()
    sample = np.array(sample, np.int64).reshape(-1, len(COUNTS) + 1)
    counts, good = sample[:, :-1], sample[:, -1] == 1
    usual = usual_range(counts[good] if good.any() else counts)
    forest = IsolationForest.fit(features(counts, usual))
    bins = (
        labelled.groupBy(F.floor(_score(docs, usual, forest)("stats") * SCORE_BINS).cast("int").alias("bin"))
        .agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1))
        .collect()
    )
    return QualityModel(usual, forest, calibrate([tuple(b) for b in bins]))


def _score(docs: DataFrame, usual: np.ndarray, forest: IsolationForest):
    shared = docs.sparkSession.sparkContext.broadcast((usual, forest))

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        counts = np.column_stack([stats.field(name).to_numpy(zero_copy_only=False) for name in COUNTS])
        usual, forest = shared.value
        return pa.array(forest.score(features(counts, usual)))

    return score


def judge(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add `quality`: the rule statistics, `base_failed`, `anomaly` and the verdict `kept`.

    Null and empty texts have no words and so are rejected. A column named `quality` is replaced.
    """
    scored = docs.withColumn("quality", rule_statistics(text_col)).withColumn(
        "quality",
        F.col("quality")
        .withField("base_failed", base_failed("quality"))
        .withField("anomaly", _score(docs, model.usual, model.forest)("quality")),
    )
    kept = ~F.col("quality.base_failed") & (F.col("quality.anomaly") < model.threshold)
    return scored.withColumn("quality", F.col("quality").withField("kept", kept))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that `judge` keeps, with their own columns; null and empty texts go, repeated rows stay."""
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("own")
    judged = judge(docs.select(own, F.col(text_col).alias("text")), model)
    return judged.where("quality.kept").select("own.*")


def quality_report(judged: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: the rule statistics and both verdicts."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
    return judged.select(id_col, *(F.col(f"quality.{name}").alias(name) for name in names))
