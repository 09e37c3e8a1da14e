"""Near-duplicate documents by SimHash: exact comparison of fingerprints in tiles.

Equal fingerprints are collapsed first. The distinct ones are dealt into shards: with 64 bits in
radius + EXTRA_BLOCKS blocks, two fingerprints within the radius agree on at least EXTRA_BLOCKS blocks, so
they meet in the shard of those blocks. A shard is sorted by bit count and cut into tiles; a pair of tiles
whose bit counts differ by more than the radius cannot hold a link and is skipped, all others are compared
exactly by exclusive-or and bit counts. The links are then joined into components by message passing between
the smallest known members, with every round written to the shared checkpoint folder.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

SHINGLE_WORDS = 4
RADIUS = 4
EXTRA_BLOCKS = 2
HASH_SEED = 42
TILE = 512
MAX_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of all shingle hashes (XXH64); no words give 0, few words one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    count, votes = len(words) - shingle + 1, np.zeros(64, np.int64)
    for start in range(0, count, MAX_SHINGLES):
        part = words[start : start + MAX_SHINGLES + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprint_of(text_col: str, shingle: int) -> Column:
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(bits.view(np.int64))

    return simhash(F.col(text_col)).alias("fingerprint")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS):
    """`id_col` and `fingerprint` (64 bits in a signed long) of every document."""
    return docs.select(F.col(id_col), _fingerprint_of(text_col, shingle))


def block_masks(radius: int, extra: int = EXTRA_BLOCKS) -> list[int]:
    """Bit masks of every choice of `extra` out of radius + extra blocks."""
    edges = np.linspace(0, 64, radius + extra + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, extra)]


def linked(bits: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint the position of one it is connected to, directly or through others.

    Positions that share a value form one group, so a group of any size needs one link per row.
    """
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    bits = bits[order]
    counts = np.bitwise_count(bits).astype(np.int64)
    root = np.arange(len(bits))
    for a in range(0, len(bits), tile):
        for b in range(a, len(bits), tile):
            if counts[b] - counts[min(a + tile, len(bits)) - 1] > radius:
                break
            left, right = np.nonzero(np.bitwise_count(bits[a : a + tile, None] ^ bits[None, b : b + tile]) <= radius)
            left, right = left + a, right + b
            while len(left := left[apart := root[left] != root[right]]):
                right = right[apart]
                pair = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, pair[1], pair[0])
                while (root[root] != root).any():
                    root = root[root]
    out = np.empty_like(order)
    out[order] = order[root]
    return out


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between `node`s whose `fingerprint`s differ in at most `radius` bits.

    Links connect exactly the documents that all pairs within the radius would connect.
    """
    masks = [np.uint64(m).astype(np.int64).item() for m in block_masks(radius)]
    sharded = distinct.select(
        "node", "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks)))
    ).select("node", "fingerprint", F.xxhash64("pos", "col").alias("shard"))

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            shard = table["shard"].to_numpy()
            # The last shard may go on in the next batch.
            last = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            yield from links_of(table.slice(0, last))
            held = table.slice(last)
        if held is not None:
            yield from links_of(held)

    def links_of(table: pa.Table):
        shard = table["shard"].to_numpy()
        node, bits = table["node"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        sizes = np.diff(np.append(starts, len(shard)))
        pairs = starts[sizes == 2]  # most shards; compared all at once
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= radius]
        found = [np.stack([node[pairs], node[pairs + 1]])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = node[start : start + size]
            found.append(np.stack([own, own[linked(bits[start : start + size], radius)]]))
        a, b = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Every round points each node to the smallest node its neighbours know, which halves the distances;
    rounds end when nothing changes. Only counters reach the driver.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        # Each node's larger neighbours, and the node itself, are tied to its smallest neighbour ...
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # ... and then its smaller neighbours as well.
        lower = large.where("a > b").distinct()
        smallest = lower.groupBy("a").agg(F.min("b").alias("low"))
        small = lower.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = small.where("a > b").unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
        pairs = stored(pairs, "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """`id_col`, `fingerprint` and `component_id`, the smallest id linked to each document.

    Documents link when their fingerprints differ in at most `radius` bits. Null, empty and blank texts
    share fingerprint 0. Ids are integers; rows without an id keep a null component. Repeated rows stay.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("node")).where("node is not null")
    found = components(fingerprint_links(distinct, radius))
    classes = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # Read back from files, the classes are shuffled anew, so that Spark can split a fingerprint with very many copies.
    classes = stored(classes, "fingerprint-classes")
    return marked.join(classes, "fingerprint", "left").select(
        id_col, "fingerprint", F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")
    )


def near_duplicate_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The result of near_duplicates with fingerprints as 16 hexadecimal digits."""
    return found.select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One document of each group, the one with the smallest id.

    Ids may repeat or be null. A row without an id stays only if no row of its group has one.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("id"))
    # Fingerprints stand for themselves here, since a group may have no id.
    found = components(fingerprint_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "fingerprint")).alias("first")
    groups = distinct.join(found, F.col("fingerprint") == F.col("node"), "left")
    firsts = groups.groupBy(F.coalesce("component", "fingerprint")).agg(first)
    # Within a struct, nulls equal each other.
    kept = firsts.select(F.struct("first.id", "first.fingerprint").alias("_row"))
    rows = docs.withColumn("_row", F.struct(F.col(id_col).alias("id"), _fingerprint_of(text_col, shingle)))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
