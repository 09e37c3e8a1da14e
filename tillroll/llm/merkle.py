"""Merkle manifest of a dataset: one digest stands for all documents, and short proofs tie each document to it.

A document's leaf is the digest of its column values. The leaves of a group (a language) stand in id order. Every
`fanout` neighbouring nodes become one parent: conditional aggregates spread its children over as many slot
columns, whose concatenation is hashed. That is repeated until one node is left, the group's subroot; the subroots
make the root in the same way. All slots but a node's own are its siblings. The siblings on the way to the root
are its proof: hashed together with the document as somebody received it, they give the root only if the document
is unchanged.

Values may be null. Rows without an id come first in their group, rows that share an id stand in order of their
leaves, and repeated rows are leaves of their own. An empty table has no root and no proofs. Columns of the
documents that are not named take no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ordering import numbered
from tillroll.llm.storage import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values, each as its UTF-8 length, a colon and its text; `-` stands for null."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of all trees that have more than one node left, with the children in slot columns."""
    children = [f"max(if(position % {fanout} = {i}, digest, null)) AS slot_{i}" for i in range(fanout)]
    joined = "concat_ws('', {})".format(", ".join(f"slot_{i}" for i in range(fanout)))
    return (
        nodes.where("size > 1")
        .groupBy("tree", F.expr(f"position div {fanout} AS position"))
        .agg(F.expr(f"ceil(max(size) / {fanout}) AS size"), *map(F.expr, children))
        .withColumn("digest", F.expr(f"sha2({joined}, 256)"))
    )


def levels_above(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above `nodes` (tree, position, size, digest), from the lowest up to the last tree's top."""
    levels, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = stored(parents(nodes, fanout), "merkle-level")
        levels.append(nodes)
        most = -(-most // fanout)
    return levels


def with_paths(nodes: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """Add `path` to the nodes: their siblings before and after them, level by level up to their tree's top.

    The paths are handed down from the top, so that only one row per parent carries them through a shuffle.
    """
    if not levels:
        return nodes.selectExpr("*", f"cast(array() AS {PATH}) AS path")
    above = with_paths(levels[0], levels[1:], fanout).selectExpr(
        "tree AS _tree", "position AS _parent", "path AS _path", *[f"slot_{i} AS _slot_{i}" for i in range(fanout)]
    )
    slots = {
        side: ", ".join(f"if(position % {fanout} {test} {i}, _slot_{i}, null)" for i in range(fanout))
        for side, test in (("before", ">"), ("after", "<"))
    }
    siblings = ", ".join(f"'{side}', concat_ws('', {values})" for side, values in slots.items())
    path = f"if(_parent IS NULL, cast(array() AS {PATH}), concat(array(named_struct({siblings})), _path)) AS path"
    under = F.expr(f"tree <=> _tree AND position div {fanout} = _parent")
    return nodes.join(above, under, "left").selectExpr(*nodes.columns, path)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its path give."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def prove(
    docs: DataFrame,
    received: dict[str, str] | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
    columns: tuple[str, ...] = COLUMNS,
    fanout: int = FANOUT,
) -> DataFrame:
    """Build the manifest of `docs`, and prove each document as it was received.

    `received` names, for columns that may have changed on the way, the columns that hold what arrived; without
    it the documents are proved as they are. One row per document: the id, `leaf`, `received_leaf`, `subroot`,
    `root`, `path` (arrays of siblings `before` and `after` the node, from the leaf up) and `folded_root`.
    """
    arrived = [F.col((received or {}).get(name, name)) for name in columns]
    leaves = stored(
        docs.select(
            F.col(group_col).alias("tree"),
            F.col(id_col).alias("_id"),
            leaf_digest([F.col(name) for name in columns]).alias("digest"),
            leaf_digest(arrived).alias("received_leaf"),
        ),
        "merkle-leaves",
    )
    leaves = numbered(leaves, "tree", [F.col("_id").asc_nulls_first(), F.col("digest")])
    levels = levels_above(leaves, fanout)

    tops = [level.where("size = 1").select("tree", "digest") for level in (leaves, *levels)]
    subroots = stored(reduce(DataFrame.union, tops).selectExpr("0 AS tree", "tree AS group", "digest"), "merkle-subroots")
    subroots = numbered(subroots, "tree", [F.col("group").asc_nulls_first()])
    to_root = with_paths(subroots, levels_above(subroots, fanout), fanout).select(
        "group", F.col("digest").alias("subroot"), F.col("path").alias("_upper"), fold(F.col("digest"), F.col("path")).alias("root")
    )
    return (
        with_paths(leaves, levels, fanout)
        .join(to_root, F.col("tree").eqNullSafe(F.col("group")))
        .withColumn("path", F.concat("path", "_upper"))
        .select(
            F.col("_id").alias(id_col),
            F.col("digest").alias("leaf"),
            "received_leaf",
            "subroot",
            "root",
            "path",
            fold(F.col("received_leaf"), F.col("path")).alias("folded_root"),
        )
    )


def proof_report(proofs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its digests, one digest over its proof, and whether what was received is unchanged."""
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select(
        id_col,
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
