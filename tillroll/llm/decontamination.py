"""Removal of benchmark passages from training documents.

The benchmark's texts are cut into windows of consecutive normalised words. Their hashes are broadcast
as a sorted array, in blocks of bounded size, and every window of every document is looked up in it. A hit
is verified word by word before it counts. Documents can then lose the covered words or be left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import free_name
from tillroll.llm.storage import stored

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000

# Words are runs of digits, letters and all characters above 127; A-Z become a-z, the rest separates.
_TO_WORDS = bytes(
    c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_TO_WORDS).split()


def _window_hashes(word_ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` word numbers from each position on."""
    out = np.zeros(max(len(word_ids) - size + 1, 0), np.uint64)
    for j in range(size):
        out *= _BASE
        out += word_ids[j : j + len(out)]
    return out


class WindowSet:
    """The distinct windows of some benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], list[str | None]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text or b"")]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                owners = self.items.setdefault(tuple(words[i : i + size]), [])
                if item not in owners:
                    owners.append(item)
        self.hashes = {
            size: np.unique(
                np.concatenate([_window_hashes(np.array(w, np.uint64), size) for w in self.items if len(w) == size])
            )
            for size in sorted({len(w) for w in self.items})
        }

    def find(self, word_ids: np.ndarray) -> list[tuple[int, int, list[str | None]]]:
        """(start, length, items) of every occurring window; word number 0 matches nothing."""
        hits = []
        for size, known in self.hashes.items():
            # Only runs of benchmark words can hold a window.
            gaps = np.concatenate([[0], np.cumsum(word_ids == 0)])
            starts = np.flatnonzero(gaps[size:] == gaps[:-size]) if len(word_ids) >= size else np.array([], np.int64)
            if len(starts) == 0:
                continue
            hashes = _window_hashes(word_ids, size)[starts]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in starts[known[at] == hashes].tolist():
                owners = self.items.get(tuple(word_ids[start : start + size].tolist()))
                if owners:
                    hits.append((start, size, owners))
        return hits


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_windows: int) -> Iterator[list[tuple]]:
    """The benchmark in blocks of about `block_windows` words; one block at a time is broadcast."""
    items = benchmark.select(F.col(item_col).cast("string").alias("i"), F.col(text_col).cast("binary").alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    count = max(1, math.ceil(size / 2 / block_windows))
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(count)) == block).collect()
        yield [(r["i"], bytes(r["t"]) if r["t"] is not None else None) for r in rows]


def _scanner(spark: SparkSession, windows: WindowSet):
    """A function of texts that looks their windows up in the broadcast set."""
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf("n_words bigint, hit_words array<int>, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        known = shared.value
        n_words, hit_words, names = [], [], []
        for text in texts.cast(pa.binary()):
            words = split_words(text.as_py() or b"")
            ids = np.fromiter(map(known.numbers.get, words, repeat(0)), np.uint64, len(words))
            hits = known.find(ids) if len(words) else []
            n_words.append(len(words))
            hit_words.append(sorted({p for start, size, _ in hits for p in range(start, start + size)}))
            names.append(sorted({i for _, _, owners in hits for i in owners if i is not None}))
        lists = [pa.array(hit_words, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), *lists], ["n_words", "hit_words", "items"])

    return scan


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
    result_col: str = "passages",
) -> DataFrame:
    """Add `result_col` to the documents: n_words, hit_words (word positions) and items found.

    A window is `window` consecutive words of an item, or the whole item if it has fewer. Null and empty
    texts have no words; items without an id still mark words but are not listed. A column
    named `result_col` is replaced. A benchmark beyond `block_windows` is applied block after block, with the documents
    written in between, so that no task holds more than one block.
    """
    found = None
    for items in _blocks(benchmark, item_col, item_text_col, block_windows):
        new = _scanner(docs.sparkSession, WindowSet(items, window))(F.col(text_col))
        if found is None:
            found = docs.withColumn(result_col, new)
            continue
        new_col = free_name(found, "_new")
        both = lambda name: F.array_sort(F.array_union(f"{result_col}.{name}", f"{new_col}.{name}")).alias(name)
        merged = F.struct(f"{result_col}.n_words", both("hit_words"), both("items"))
        found = stored(found, "passages").withColumn(new_col, new).withColumn(result_col, merged).drop(new_col)
    return found


def contamination_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    n_hit = F.size("passages.hit_words").cast("long")
    return found.select(
        id_col,
        F.col("passages.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    name = free_name(docs, "passages")
    return find_passages(docs, benchmark, result_col=name, **options).where(F.size(f"{name}.hit_words") == 0).drop(name)


def remove_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents with the words of benchmark passages, and what separates them, cut from their text."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        return pa.array([cut_words(t, h) for t, h in zip(texts.to_pylist(), hit_words.to_pylist())], pa.string())

    name = free_name(docs, "passages")
    found = find_passages(docs, benchmark, text_col=text_col, result_col=name, **options)
    return found.withColumn(text_col, cut(F.col(text_col), F.col(f"{name}.hit_words"))).drop(name)


def cut_words(text: str | None, hit_words: list[int]) -> str | None:
    """The text without the words at these positions; each removed run leaves one space."""
    if not hit_words:
        return text
    raw = text.encode()
    mask = np.frombuffer(raw.translate(_TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hit = np.array(hit_words)
    first = hit[np.concatenate([[True], np.diff(hit) > 1])]
    last = hit[np.concatenate([np.diff(hit) > 1, [True]])]
    kept, at = [], 0
    for a, b in zip(first.tolist(), last.tolist()):
        kept.append(raw[at : starts[a]])
        at = ends[b]
    return b" ".join([*kept, raw[at:]]).decode()
