"""Token ids in seekable binary files.

A file holds one independent zstandard frame per document, then a frame with the documents' ids and a
seek table in the format of the zstandard seekable extension: sizes and a checksum for each frame. Both tail
frames are skippable, so any zstandard tool can decompress the file, while a reader that wants some documents
reads the tail and decompresses only those frames. Files come in ascending order of document ids.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.byte_words import ByteWordCache
from tillroll.llm.storage import stored
from tillroll.session import job_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
NO_ID = -(1 << 63)
SKIPPABLE_INDEX, SKIPPABLE_TABLE, SEEKABLE_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
TEXTS_TOGETHER = 64

# Where this matches, a pre-token may reach over a space; such texts are encoded in one go.
_SPACES = re.compile(r"\s (?:\s|\Z)")


class WordTokenizer:
    """The tokenizer with a cache of the ids of space-separated words.

    A byte-level BPE never joins a space to what stands before it, so words can be encoded one by one. Control
    tokens spelled out in a text are ordinary text.
    """

    def __init__(self, path: str | None):
        self.tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        self.tokenizer.encode_special_tokens = True
        self.cache = ByteWordCache(self.tokenizer)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        split = [None if _SPACES.search(text) else _words(text) for text in texts]
        known = self.cache.look_up(set().union(*filter(None, split)))
        return [
            self._whole(text) if words is None else b"".join(map(known.__getitem__, words))
            for text, words in zip(texts, split)
        ]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _words(text: str) -> list[str]:
    words = text.split(" ")
    words[0] += " "
    return words


@lru_cache(maxsize=2)
def load_tokenizer(path: str | None) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordTokenizer(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to one file; closing it writes the index and the seek table."""

    def __init__(self, folder: str, name: str):
        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root)
        self.name, self.stream = name, filesystem.open_output_stream(f"{root}/{name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.compressor.compress(tokens)
        self.stream.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def close(self) -> None:
        self.stream.write(_skippable(SKIPPABLE_INDEX, self.compressor.compress(np.array(self.ids, "<i8").tobytes())))
        footer = struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(_skippable(SKIPPABLE_TABLE, np.array(self.entries, "<u4").tobytes() + footer))
        self.stream.close()


class TokenFileReader:
    """Reads documents of one file by their place in it."""

    def __init__(self, folder: str, name: str):
        filesystem, root = fs.FileSystem.from_uri(folder)
        self.file = filesystem.open_input_file(f"{root}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        table = size - 9 - 12 * count
        self.entries = np.frombuffer(self.file.read_at(12 * count, table), "<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        index = self.file.read_at(table - 8 - int(self.offsets[-1]), int(self.offsets[-1]))[8:]
        self.decompressor = zstandard.ZstdDecompressor()
        self.ids = np.frombuffer(self.decompressor.decompress(index), "<i8")

    def tokens(self, place: int) -> bytes:
        """The ids of the document at `place`; only its frame is read, and its checksum must hold."""
        size, _, checksum = self.entries[place].tolist()
        tokens = self.decompressor.decompress(self.file.read_at(size, int(self.offsets[place])))
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.ids[place]} is damaged")
        return tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
) -> DataFrame:
    """Encode all texts and write them, in ascending id order, to files in `folder`.

    Returns the manifest: `file`, `first_id`, `n_docs`, `n_tokens`, and `start`, the ids in all files before.
    A null text counts as empty and holds only `end_id`; rows without an id come first. A task that is run
    again writes a new file, and the manifest names the files of the runs that counted.
    """

    def write(batches):
        writer, encoder, tokens = None, load_tokenizer(tokenizer), 0
        ending = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(first, TEXTS_TOGETHER)
                encoded = encoder.ids([text or "" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded):
                    writer = writer or TokenFileWriter(folder, f"tokens-{uuid.uuid4().hex}.zst")
                    writer.add(doc_id, ids + ending)
                    tokens += len(ids) // 4 + 1
        if writer:
            writer.close()
            row = {"file": [writer.name], "first_id": [writer.ids[0]], "n_docs": [len(writer.ids)], "n_tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    files = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write, "file string, first_id bigint, n_docs bigint, n_tokens bigint")
    )
    # One row per file: few enough for a running total in one place.
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document in the files: its id, `start`, `n_tokens` and `tokens` (unsigned 32-bit integers)."""

    def read(batches):
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = TokenFileReader(folder, name)
                for first in range(0, len(reader.ids), 256):
                    places = range(first, min(first + 256, len(reader.ids)))
                    tokens = [reader.tokens(place) for place in places]
                    sizes = np.array([len(t) // 4 for t in tokens])
                    ids = [None if i == NO_ID else i for i in reader.ids[first : first + 256].tolist()]
                    columns = [pa.array(ids, pa.int64()), start + np.cumsum(sizes) - sizes, sizes, tokens]
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [id_col, "start", "n_tokens", "tokens"]
                    )

    schema = f"{id_col} bigint, start bigint, n_tokens bigint, tokens binary"
    # The manifest is small, the files are not: a fixed number keeps Spark from reading them all in one task.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file", "start").repartition(tasks, "file").mapInArrow(read, schema)


def token_file_report(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' ids under the shared work folder and describe what the files give back."""
    folder = job_folder(docs.sparkSession, "token-files", fresh=True)
    manifest = write_token_files(docs, folder, tokenizer, id_col, text_col)
    return read_token_files(manifest, folder, id_col).select(
        id_col, "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
