"""Byte-level BPE encoding and decoding of documents of any length.

A text is cut into overlapping chunks that are split into pre-tokens in parallel. Two neighbouring
chunks agree again at the first pre-token boundary they share inside their overlap, and from there on
the split is that of the whole text. The pieces between such boundaries are encoded and their ids
concatenated. A text no longer than one chunk needs no stitching. Decoding concatenates the raw bytes
of the ids, so it restores every text exactly.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"


def ranks_path(path: str | None) -> str:
    """The rank file: `path`, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


@lru_cache(maxsize=2)
def load_encoding(path: str | None) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per process."""
    with open(ranks_path(path), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    return np.asarray(encoding.encode_ordinary(text), "<u4").tobytes()


def cut_chunks(text: str, length: int, overlap: int) -> list[str]:
    """Chunks that start every `length` characters and reach `overlap` characters into the next."""
    return [text[i : i + length + overlap] for i in range(0, max(len(text) - overlap, 1), length)]


def chunk_boundaries(chunk: str, length: int, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries in the chunk's overlaps with the chunk before and the chunk after.

    Both lists count from the start of their overlap. Boundaries after white space are left out, since
    the split pattern looks ahead there, and so is the end of the chunk, which may cut a pre-token.
    """
    ends = [m.end() for m in regex.finditer(SPLIT_PATTERN, chunk)]
    ends = [e for e in ends if e < len(chunk) and not chunk[e - 1].isspace()]
    return [e for e in ends if e < overlap], [e - length for e in ends if e >= length]


def stitch(chunks: list[str], heads: list[list[int]], tails: list[list[int]], length: int) -> list[str]:
    """Pieces of the whole text, cut where the boundaries of neighbouring chunks meet again.

    If two chunks share no boundary in their overlap (one very long pre-token), the rest of the text
    becomes a single piece.
    """
    pieces, start = [], 0
    for i in range(1, len(chunks)):
        shared = set(tails[i - 1]).intersection(heads[i])
        if not shared:
            rest = [chunk[:length] for chunk in chunks[i:-1]] + [chunks[-1]]
            return [*pieces, chunks[i - 1][start:length] + "".join(rest)]
        meet = min(shared)
        pieces.append(chunks[i - 1][start : length + meet])
        start = meet
    return [*pieces, chunks[-1][start:]]


def encode(
    docs: DataFrame,
    ranks: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap: int = 1_024,
) -> DataFrame:
    """Token ids per document: `id_col` and `token_ids` (little-endian unsigned 32-bit integers).

    `ranks` is the path of a tiktoken rank file. A null or empty text has no ids. Every input row gives
    one row, repeated rows included; other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    @F.arrow_udf("binary")
    def encode_text(text: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks)
        return pa.array([_ids(encoding, t.as_py()) for t in text], pa.binary())

    @F.arrow_udf("array<string>")
    def cut(text: pa.Array) -> pa.Array:
        return pa.array([cut_chunks(t.as_py(), chunk_chars, overlap) for t in text], pa.list_(pa.string()))

    @F.arrow_udf("head array<int>, tail array<int>")
    def boundaries(chunk: pa.Array) -> pa.Array:
        found = [chunk_boundaries(c.as_py(), chunk_chars, overlap) for c in chunk]
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], kind)], ["head", "tail"]
        )

    def encode_pieces(chunks: pd.DataFrame) -> pd.DataFrame:
        encoding = load_encoding(ranks)
        copies = int((chunks["_no"] == 0).sum())
        chunks = chunks.drop_duplicates("_no").sort_values("_no")
        pieces = stitch(list(chunks["_chunk"]), list(chunks["_head"]), list(chunks["_tail"]), chunk_chars)
        ids = b"".join(_ids(encoding, piece) for piece in pieces)
        return pd.DataFrame({id_col: [chunks[id_col].iloc[0]] * copies, "token_ids": [ids] * copies})

    one_chunk = F.length("_text") <= chunk_chars + overlap
    short = texts.where(one_chunk).select(id_col, encode_text("_text").alias("token_ids"))
    # Rows of one document are told apart from other rows with its id by the hash of their text.
    chunks = (
        texts.where(~one_chunk)
        .select(id_col, F.xxhash64("_text").alias("_hash"), F.posexplode(cut("_text")).alias("_no", "_chunk"))
        .repartition(F.col(id_col), F.col("_hash"), F.col("_no"))
        .withColumn("_cuts", boundaries("_chunk"))
        .select("*", F.col("_cuts.head").alias("_head"), F.col("_cuts.tail").alias("_tail"))
        .drop("_cuts")
    )
    long = chunks.groupBy(id_col, "_hash").applyInPandas(encode_pieces, short.schema)
    return short.unionByName(long)


def decode(tokens: DataFrame, ranks: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add `decoded`, the concatenated raw bytes of the ids; null ids give null."""

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks)
        return pa.array(
            [None if i is None else encoding.decode_bytes(np.frombuffer(i, "<u4").tolist()) for i in ids.to_pylist()],
            pa.binary(),
        )

    return tokens.withColumn("decoded", decode_ids(F.col(ids_col)))


def encoding_digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids and of the decoded bytes."""
    return tokens.select(
        id_col,
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
