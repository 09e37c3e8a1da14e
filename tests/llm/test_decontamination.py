"""Benchmark windows found by hash equal those found by comparing words."""

import re

from tests.llm.rows import documents, made_up_texts
from tillroll.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id string, text string"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def brute_force(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        known = words(item_text)
        size = min(window, len(known))
        wanted = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if known else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), sorted(hit), sorted(i for i in found if i is not None)


def test_report_equals_brute_force(spark):
    texts = made_up_texts(120)
    items = [("a", texts[20]), ("b", texts[30]), ("b", texts[40]), ("short", "Data runs"), ("none", None), ("e", ""), (None, texts[50])]
    benchmark = spark.createDataFrame(items, ITEMS)
    for block_windows in (decontamination.BLOCK_WINDOWS, 100):
        found = decontamination.find_passages(documents(spark, texts), benchmark, block_windows=block_windows)
        rows = {r["doc_id"]: r["passages"] for r in found.collect()}
        for i, text in enumerate(texts):
            assert (rows[i]["n_words"], rows[i]["hit_words"], rows[i]["items"]) == brute_force(text, items)


def test_removal_of_spans_and_documents(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [f"Before it. {passage.upper()}! After, it.", "clean text", None])
    benchmark = spark.createDataFrame([("q", passage)], ITEMS)
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert cut == {0: "Before it.  ! After, it.", 1: "clean text", 2: None}
    assert {r["doc_id"] for r in decontamination.remove_documents(docs, benchmark).collect()} == {1, 2}


def test_empty_benchmark_and_clashing_columns(spark):
    docs = documents(spark, ["some text"]).selectExpr("*", "1 AS passages", "2 AS item_id", "3 AS _new", "4 AS _passages")
    empty = spark.createDataFrame([], ITEMS)
    other = spark.createDataFrame([("a", "words of another text " * 9), ("b", "and more of them " * 9)], ITEMS)
    for benchmark in (empty, other):
        for remove in (decontamination.remove_documents, decontamination.remove_spans):
            assert remove(docs, benchmark, block_windows=20).collect() == docs.collect()
            assert remove(docs.limit(0), benchmark).collect() == []
    assert decontamination.contamination_report(decontamination.find_passages(docs, empty)).first()["n_hit"] == 0
