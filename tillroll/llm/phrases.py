"""Phrases whose words stand together more often than chance has it, from exact counts of all frequent phrases.

Frequent phrases are found by sampling (Toivonen's method). A sample of the documents proposes phrases. One pass over
all documents then counts all words and the proposals, and with them the negative border: phrases that were not proposed
though their parts were. A border phrase that turns out frequent was missed by the sample; it joins the proposals, and
another pass counts it and what can grow from it. When nothing new is frequent, no frequent phrase is missing.

Proposals are counted by name. The border is large and nearly all of it rare, so it is counted by 64-bit hash: a
phrase is never more frequent than its hash, and frequent hashes are counted by name in the next pass. Proposals are
held in a bit filter of fixed size. What it lets through by mistake costs a count and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ordering import numbered
from tillroll.llm.storage import stored

FILTER_BITS = 1 << 27
STRETCH = 2 << 20  # bytes of text counted together
COUNTS = "lang string, phrase string, hash bigint, n bigint"

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECE_END = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_BETWEEN = b" \t" + _PIECE_ENDS
# 0: part of a word, 1: between words, 2: between pieces
_KIND = bytes(2 if i in _PIECE_ENDS else 1 if i in _BETWEEN else 0 for i in range(256))


class BitFilter:
    """A set of hashes in a fixed number of bits; it holds all that were added, and some others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = (hashes & np.uint64(FILTER_BITS - 1), (hashes >> np.uint64(32)) & np.uint64(FILTER_BITS - 1))
        one, two = (self.bits[p >> np.uint64(6)] >> (p & np.uint64(63)) & np.uint64(1) for p in places)
        return (one & two).astype(bool)

    def with_hashes(self, rows: DataFrame) -> BitFilter:
        """This filter with the column `hash` of `rows` added. Its size bounds what reaches the driver."""
        places = F.explode(F.array(F.col("hash"), F.shiftrightunsigned("hash", 32))).alias("place")
        words = (
            rows.select(places)
            .selectExpr(f"place & {FILTER_BITS - 1} AS place")
            .groupBy(F.expr("place >> 6").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits"))
            .toArrow()
        )
        bits = self.bits.copy()
        bits[words["at"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
        return BitFilter(bits)


def _extended(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hashes of phrases, each with one more word."""
    mixed = (hashes + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = ((mixed ^ (mixed >> np.uint64(32))) + word_hashes) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _stretches(text: bytes) -> Iterator[bytes]:
    """The text in parts of at least STRETCH bytes that end where a piece ends."""
    start = 0
    while start < len(text):
        cut = _PIECE_END.search(text, start + STRETCH)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def _rows(lang: str | None, phrases: pa.Array | None, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    size = len(counts)
    columns = [
        pa.nulls(size, pa.string()) if phrases is None else pa.repeat(pa.scalar(lang, pa.string()), size),
        pa.nulls(size, pa.string()) if phrases is None else phrases.cast(pa.string()),
        pa.array(hashes.view(np.int64)),
        pa.array(counts.astype(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash", "n"])


def count_stretch(
    text: bytes, lang: str, max_words: int, now: BitFilter | None, before: BitFilter | None
) -> Iterator[pa.RecordBatch]:
    """Counts of one stretch of text.

    Without `now` (the sample), every phrase is counted by hash. Without `before` (the first pass), all words and the
    proposals in `now` are counted by name, and the border by hash; the row with an empty phrase counts all words.
    Otherwise, what `now` holds beyond `before` is counted by name, and all that can grow from it by one word.
    """
    kind = np.frombuffer(b"\1" + text.translate(_KIND) + b"\1", np.uint8)
    edges = np.flatnonzero((kind[1:] == 0) != (kind[:-1] == 0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text.lower().translate(None, _BETWEEN))]
    coded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)

    seed = xxhash.xxh64_intdigest(lang.encode())
    word_hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)
    hashes, counts = word_hashes, np.bincount(codes, minlength=len(words))
    members = [np.arange(len(words))]  # the words of each phrase, by place in the phrase
    open_now = np.ones(len(words), bool)
    open_before = np.full(len(words), before is not None)
    if now and not before:
        yield _rows(lang, words, hashes, counts)
        yield _rows(lang, pa.array([""]), np.zeros(1, np.uint64), np.array([len(codes)]))

    together = piece[1:] == piece[:-1]
    for _ in range(1, max_words):
        left, right = codes[:-1], codes[1:]
        at = np.flatnonzero(together[: len(left)] & (left >= 0) & (right >= 0))
        at = at[open_now[left[at]] & open_now[right[at]]]
        if not len(at):
            return
        found, keys = pd.factorize(left[at] * len(hashes) + right[at])
        first, rest = keys // len(hashes), keys % len(hashes)
        counts = np.bincount(found, minlength=len(keys))
        members = [place[first] for place in members] + [members[-1][rest]]
        hashes = _extended(hashes[first], word_hashes[members[-1]])
        was_reached = open_before[first] & open_before[rest]
        if now is None:
            named, border = np.zeros(len(keys), bool), np.ones(len(keys), bool)
            open_now, open_before = border, named
        else:
            open_now = now.holds(hashes)
            open_before = was_reached & before.holds(hashes) if before else was_reached
            named = (open_now & ~open_before) | (~was_reached & (before is not None))
            border = ~open_now & (before is None)
        if named.any():
            parts = [words.take(pa.array(place[named])) for place in members]
            yield _rows(lang, pc.binary_join_element_wise(*parts, b" "), hashes[named], counts[named])
        if border.any():
            yield _rows(None, None, hashes[border], counts[border])
        codes = np.full(len(left), -1, np.int64)
        codes[at] = found


def count_phrases(docs: DataFrame, max_words: int, now: BitFilter | None, before: BitFilter | None) -> DataFrame:
    """One pass over `docs` (lang, text): counts by name and, where lang and phrase are null, by hash alone."""
    shared = docs.sparkSession.sparkContext.broadcast((now and now.bits, before and before.bits))

    def count(batches):
        filters = [None if bits is None else BitFilter(bits) for bits in shared.value]
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                waiting.setdefault(lang, []).append(text.as_py())
                size += len(waiting[lang][-1])
                if size > 2 * STRETCH:
                    for name, texts in waiting.items():
                        yield from count_texts(name, texts, filters)
                    waiting, size = {}, 0
        for lang, texts in waiting.items():
            yield from count_texts(lang, texts, filters)

    def count_texts(lang, texts, filters):
        for stretch in _stretches(b"\n".join(texts)):
            yield from count_stretch(stretch, lang, max_words, *filters)

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"))


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    lang_col: str = "lang",
    text_col: str = "text",
    sample_share: float = 0.05,
    sample_count: int = 2,
) -> DataFrame:
    """Every phrase of up to `max_words` words that occurs at least `min_count` times in its language.

    Columns `lang`, `phrase` and `n`, and one row per language whose phrase is empty and whose `n` counts all words.
    Words are lower-cased in A-Z and split at blanks and tabs; punctuation and line breaks end a phrase. A null
    language is `und`; null and empty texts have no words; repeated rows count as often as they occur.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    sample = count_phrases(texts.sample(sample_share, seed=1), max_words, None, None).where(F.col("n") >= sample_count)
    before, now = None, BitFilter(np.zeros(FILTER_BITS // 64, np.uint64)).with_hashes(sample)
    passes = []
    while True:
        counts = count_phrases(texts, max_words, now, before)
        passes.append(stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts"))
        # Frequent phrases that nothing has grown from yet: the border's, or those first counted in this pass.
        grown = F.size(F.split("phrase", " ")).between(2, max_words - 1)
        missed = passes[-1].where(F.col("phrase").isNull() if before is None else grown)
        known, before, now = now, now, now.with_hashes(missed)
        if np.array_equal(known.bits, now.bits):
            found = reduce(DataFrame.unionByName, passes).where("phrase IS NOT NULL").select("lang", "phrase", "n")
            # Later passes may count a phrase again, with the same result.
            return found if len(passes) < 3 else stored(found.distinct(), "phrase-counts")


def collocations(counts: DataFrame, top: int = 2_000, absorbed_percent: int = 50) -> DataFrame:
    """The `top` phrases of each language by how far they exceed chance, from `frequent_phrases`.

    A phrase of count a is cut into two parts of counts l and r where a * a / (l * r) is least; its score is a
    millionfold of that, rounded down. A phrase is left out if a longer one around it has at least
    `absorbed_percent` of its count. Ties go to the more frequent phrase, then to the first in byte order.
    """
    sized = counts.withColumn("words", F.size(F.split("phrase", " ")))
    phrases = sized.where("words > 1")
    part = counts.withColumnsRenamed({"lang": "_lang", "phrase": "_part"})
    cut = (
        phrases.selectExpr("lang", "phrase", "n AS a", "words", "explode(sequence(1, words - 1)) AS k")
        .selectExpr("*", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - words) AS rest")
        .join(part.withColumnRenamed("n", "l"), F.expr("lang = _lang AND first = _part"))
        .drop("_lang", "_part")
        .join(part.withColumnRenamed("n", "r"), F.expr("lang = _lang AND rest = _part"))
    )
    exact = {name: f"cast({name} AS decimal(16,0))" for name in "alr"}
    score = "cast({a} * {a} * 1000000 AS decimal(38,0)) div cast({l} * {r} AS decimal(38,0))".format(**exact)
    scored = (
        cut.selectExpr("lang", "phrase", "a", f"struct({score} AS score, k, l, r) AS cut")
        .groupBy("lang", "phrase", "a")
        .agg(F.min("cut").alias("cut"))
    )
    inside = (
        phrases.where("words > 2")
        .selectExpr("lang", "n", "words", "split(phrase, ' ') AS w", "explode(sequence(2, words - 1)) AS size")
        .selectExpr("lang", "n", "w", "size", "explode(sequence(1, words - size + 1)) AS start")
        .groupBy(F.col("lang").alias("_lang"), F.expr("array_join(slice(w, start, size), ' ')").alias("_part"))
        .agg(F.max("n").alias("around"))
    )
    kept = (
        scored.join(inside, F.expr("lang = _lang AND phrase = _part"), "left")
        .where(f"around IS NULL OR 100 * around < {absorbed_percent} * a")
        .select("lang", "phrase", "a", "cut.*")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = numbered(stored(kept, "collocations"), "lang", order).where(F.col("position") < top)
    totals = counts.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").selectExpr(
        "lang", "position + 1 AS rank", "phrase", "a", "l", "r", "n", "cast(score AS bigint) AS score"
    )
