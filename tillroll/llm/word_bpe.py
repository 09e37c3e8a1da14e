"""BPE encoding with word ends, for texts of any length, and decoding.

A long text is halved until the pieces are short, wherever the cuts fall, and the pieces are encoded in parallel.
Two encoded neighbours are joined by encoding a window of text around the cut again. The window grows until it
holds a token of the left side and a token of the right side exactly as they stand there; what lies between the two
comes from the window. BPE decides every pair of neighbouring tokens by these two alone, so the joined ids are those
of the whole text. If a window never agrees with a side, it grows to the whole text, which is just as exact.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import packed
from tillroll.llm.word_cache import WordCache
from tillroll.llm.word_ranks import settled_characters, text_encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"
FIRST_WINDOW = 64
LONG_WORD = 200
CACHED_CHARS = 6_000_000

# No token and no composed character reaches over these.
_WORD = re.compile(r"[^ \t-\r]+")


class Codec(NamedTuple):
    """A tokenizer, its cache of words, and a faster way for texts of settled characters."""

    tokenizer: Tokenizer
    words: WordCache
    encode_text: Callable[[str], list[int]] | None
    settled: frozenset[str]


def _load(path: str | None) -> Tokenizer:
    return Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


@lru_cache(maxsize=2)
def load_codec(path: str | None) -> Codec:
    """The tokenizer of a file, loaded once per process. Control tokens spelled out in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = _load(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return Codec(tokenizer, WordCache(tokenizer, CACHED_CHARS), text_encoder(tokenizer), settled_characters())


@lru_cache(maxsize=2)
def load_tokens(path: str | None) -> list[str]:
    """The tokens of a file by id: all that decoding needs, at a fraction of an encoder's memory."""
    vocabulary = _load(path).get_vocab(with_added_tokens=True)
    tokens = [""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = token
    return tokens


class Piece(NamedTuple):
    """Tokens of a stretch of text: ids, and where each starts and ends in the whole text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_piece(codec: Codec, text: str, start: int, end: int) -> Piece:
    """Tokens of text[start:end], as if nothing stood around it. All tokens of a short word get the word's span."""
    spans = np.array([m.span() for m in _WORD.finditer(text, start, end)], np.int64).reshape(-1, 2)
    words = _WORD.findall(text, start, end)
    known = codec.words.look_up(word for word in words if len(word) <= LONG_WORD)
    long = {
        i: codec.tokenizer.encode(word, add_special_tokens=False) for i, word in enumerate(words) if len(word) > LONG_WORD
    }
    ids = [np.array(long[i].ids, "<u4").tobytes() if i in long else known[word] for i, word in enumerate(words)]
    counts = np.array([len(own) // 4 for own in ids], np.int64)
    tokens = np.repeat(spans, counts, axis=0)
    for i, encoded in long.items():
        first = int(counts[:i].sum())
        tokens[first : first + counts[i]] = np.array(encoded.offsets, np.int64).reshape(-1, 2) + spans[i, 0]
    return Piece(np.frombuffer(b"".join(ids), "<u4").astype(np.int64), tokens[:, 0], tokens[:, 1])


def _composes(text: str, place: int) -> bool:
    """Whether the character at `place` may merge with the one before it when text is normalised."""
    return place < len(text) and (unicodedata.category(text[place])[0] == "M" or "ᅠ" <= text[place] <= "ᇿ")


def shared_cuts(one: Piece, other: Piece, text: str, after: bool) -> list[tuple[int, int]]:
    """Where both pieces can be cut `after` (or before) a token that stands in both alike, as pairs of indices.

    The cut must fall between whole characters, or between whole words where tokens have the span of their word.
    """
    keys = [(piece.starts << 20) | piece.ids for piece in (one, other)]
    _, left, right = np.intersect1d(*keys, return_indices=True)
    alike = one.ends[left] == other.ends[right]
    for piece, places in ((one, left), (other, right)):
        open_after = np.append(piece.starts[1:] < piece.ends[:-1], False)
        open_before = np.append(False, open_after[:-1])
        alike &= ~(open_after if after else open_before)[places]
    edges = (one.ends if after else one.starts)[left]
    return [
        (i + after, j + after)
        for i, j, edge in zip(left[alike].tolist(), right[alike].tolist(), edges[alike].tolist())
        if not _composes(text, edge)
    ]


def _part(piece: Piece, first: int, last: int | None = None) -> Piece:
    return Piece(*[values[first:last] for values in piece])


def join(codec: Codec, text: str, left: Piece, right: Piece, start: int, cut: int, end: int) -> Piece:
    """Tokens of text[start:end] from those of text[start:cut] and text[cut:end]."""
    reach = FIRST_WINDOW
    while True:
        low, high = max(start, cut - reach), min(end, cut + reach)
        window = encode_piece(codec, text, low, high)
        near = int(np.searchsorted(left.starts, low))
        past = int(np.searchsorted(right.starts, high))
        before = shared_cuts(_part(left, near), window, text, after=True)
        after = shared_cuts(window, _part(right, 0, past), text, after=False)
        # A window that reaches the edge of the text stands for that whole side.
        head = (near + before[0][0], before[0][1]) if before else (0, 0) if low == start else None
        tail = after[-1] if after else (len(window.ids), len(right.ids)) if high == end else None
        if head and tail and head[1] <= tail[0]:
            parts = (_part(left, 0, head[0]), _part(window, head[1], tail[0]), _part(right, tail[1]))
            return Piece(*map(np.concatenate, zip(*parts)))
        if low == start and high == end:
            return window
        reach *= 2


def join_all(codec: Codec, text: str, pieces: list[Piece], cuts: list[int]) -> Piece:
    """Tokens of the whole text; piece i covers cuts[i] to cuts[i + 1]. Halves are joined first, then their results."""
    if len(pieces) == 1:
        return pieces[0]
    half = len(pieces) // 2
    left = join_all(codec, text, pieces[:half], cuts[: half + 1])
    right = join_all(codec, text, pieces[half:], cuts[half:])
    return join(codec, text, left, right, cuts[0], cuts[half], cuts[-1])


def text_ids(codec: Codec, text: str) -> bytes:
    """Ids of a whole text at once."""
    if codec.encode_text and codec.settled.issuperset(text):
        return array("I", codec.encode_text(text)).tobytes()
    words = _WORD.findall(text)
    return b"".join(map(codec.words.look_up(words).__getitem__, words))


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_chars: int = 32_768,
) -> DataFrame:
    """Token ids per document: `id_col` and `token_ids` (little-endian unsigned 32-bit integers).

    `tokenizer` is the path of a tokenizer file. A null or empty text has no ids. Every input row gives one row,
    repeated rows included; other columns are ignored. Texts longer than `piece_chars` are encoded in pieces.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    @F.arrow_udf("binary")
    def encode_texts(text: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer)
        return packed((text_ids(codec, t.as_py()) for t in text), pa.binary())

    @F.arrow_udf("array<string>")
    def cut(text: pa.Array) -> pa.Array:
        rows = (t.as_py() for t in text)
        return pa.array([[t[i : i + piece_chars] for i in range(0, len(t), piece_chars)] for t in rows], pa.list_(pa.string()))

    @F.arrow_udf("binary")
    def encode_pieces(text: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer)
        found = (encode_piece(codec, t.as_py(), 0, len(t.as_py())) for t in text)
        return packed((np.stack(piece).astype("<i4").tobytes() for piece in found), pa.binary())

    def join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["place"] == 0).sum())
        rows = rows.drop_duplicates("place").sort_values("place")
        cuts = [0, *rows["piece"].str.len().cumsum()]
        pieces = [
            Piece(ids, starts + first, ends + first)
            for first, (ids, starts, ends) in zip(
                cuts, (np.frombuffer(p, "<i4").astype(np.int64).reshape(3, -1) for p in rows["encoded"])
            )
        ]
        whole = join_all(load_codec(tokenizer), "".join(rows["piece"]), pieces, cuts)
        return pd.DataFrame({"id": [rows["id"].iloc[0]] * copies, "token_ids": [whole.ids.astype("<u4").tobytes()] * copies})

    is_short = F.length("text") <= piece_chars
    # As the row of a generator, the ids are made once, not again for each column that later steps derive from them.
    encoded = F.inline(F.array(F.struct(encode_texts("text").alias("token_ids"))))
    short = texts.where(is_short).select("id", encoded)
    # Rows of one document are told apart from other rows with its id by the hash of their text.
    long = (
        texts.where(~is_short)
        .select("id", F.xxhash64("text").alias("hash"), F.posexplode(cut("text")).alias("place", "piece"))
        .repartition("id", "hash", "place")
        .withColumn("encoded", encode_pieces("piece"))
        .groupBy("id", "hash")
        .applyInPandas(join_pieces, short.schema)
    )
    return short.unionByName(long).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add `decoded`, the tokens with a space between them, as the tokenizer file names no decoder; null stays null."""

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        names = load_tokens(tokenizer)
        rows = (None if i.as_py() is None else np.frombuffer(i.as_py(), "<u4").tolist() for i in ids)
        return packed((None if row is None else " ".join(map(names.__getitem__, row)).encode() for row in rows), pa.string())

    return tokens.withColumn("decoded", decode_ids(F.col(ids_col)))


def digest_ids(ids: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids as text. Only one such text is held at a time, as it is longer than the document."""
    texts = (" ".join(map(str, np.frombuffer(i.as_py(), "<u4").tolist())) for i in ids)
    return pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts], pa.string())


def encoding_digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids as text and of the decoded text."""
    ids_digest = F.arrow_udf(digest_ids, "string")

    return tokens.select(
        id_col,
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
