"""Manifest digests and proofs equal a plain tree built in Python, and changed documents are found."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import DOCUMENTS, documents, made_up_texts
from tillroll.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in merkle.COLUMNS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The top of a tree over `nodes`, and each node's siblings on the way there."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for i in members[own]:
                    proofs[i] += "".join(nodes[j] for j in run if j != own)
        members = [[i for own in run for i in members[own]] for run in runs]
        nodes = [digest(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: climb([g[2] for g in sorted(groups[lang])]) for lang in order}
    root, upper = climb([tops[lang][0] for lang in order])
    return {
        (item[1] if item[0] else None, item[2]): (tops[lang][0], root, digest(tops[lang][1][i] + above))
        for lang, above in zip(order, upper)
        for i, item in enumerate(sorted(groups[lang]))
    }


@pytest.mark.parametrize("langs", [["en"], [None, "é", "z", "en"] + [f"x{i}" for i in range(8)]])
def test_equals_a_plain_tree(spark, langs):
    rows = [
        (i * 7 % 151, text, langs[i % 3 % len(langs)] if i > 20 else langs[i % len(langs)], None, i)
        for i, text in enumerate(made_up_texts(150))
    ]
    # Made-up changes on the way: every fifth text arrives in capitals.
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn(
        "arrived", F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    )
    report = merkle.proof_report(merkle.prove(docs, {"text": "arrived"})).collect()
    wanted = expected(docs.collect())
    assert len(report) == len(rows) == len(wanted)
    changed = {r["doc_id"] for r in docs.where("text <> arrived").collect()}
    for r in report:
        assert (r["subroot"], r["root"], r["proof_sha256"]) == wanted[r["doc_id"], r["leaf"]]
        assert r["verified"] == (r["doc_id"] not in changed) == (r["folded_root"] == r["root"])


def test_repeated_rows_missing_ids_and_own_columns(spark):
    docs = documents(spark, ["a", "a", None, "b", "c"], [1, 1, None, None, 1])
    docs = docs.withColumns({"tree": F.lit("x"), "size": F.lit(9), "position": F.lit("y"), "digest": F.lit(None)})
    report = merkle.proof_report(merkle.prove(docs)).collect()
    assert len(report) == 5 and all(r["verified"] for r in report)
    wanted = expected(docs.collect())
    assert all((r["subroot"], r["root"]) == wanted[r["doc_id"], r["leaf"]][:2] for r in report)


def test_one_document_and_empty_table(spark):
    (only,) = merkle.proof_report(merkle.prove(documents(spark, ["text"]))).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"]
    assert only["proof_sha256"] == digest("") and only["verified"]
    assert merkle.proof_report(merkle.prove(documents(spark, []))).count() == 0
