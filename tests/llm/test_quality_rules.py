"""Rule statistics against a plain count, and the forest's verdict on labelled texts."""

import random
import re

from tests.llm.rows import documents, made_up_texts
from tillroll.llm import quality_rules

LABELS = "doc_id bigint, quality int, toxic int"


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_brute_force():
    phrase = "a b c d e f\n"
    for text in [*made_up_texts(150), phrase * 3, "x " * 9, "x x x x x", "a b c d e a b c d e"]:
        assert quality_rules.text_counts(text)[:5] == brute_force(text)


def test_forest_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["sun", "moon", "river", "green", "walks", "under"]) + "." * (rng.random() < 0.1) for _ in range(60))
    # Made-up junk: a symbol after every word, as in broken page extractions.
    junk = lambda: "### ".join(prose().split())
    texts = [junk() if i % 8 == 0 else prose() for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 8 != 0), 0) for i in range(200)] + [(1, None, 0)], LABELS)
    judged = quality_rules.judge(docs, quality_rules.fit_quality_model(docs, labels))
    kept = {r["doc_id"] for r in quality_rules.quality_report(judged).where("kept").collect()}
    repeated = {i for i, t in enumerate(texts) if (n := brute_force(t))[0] < 10 or n[4] * 100 > n[0] * 20}
    assert kept == {i for i in range(400) if i % 8} - repeated


def test_labels_teach_word_length_and_repetition(spark):
    rng = random.Random(4)
    words = lambda count: [f"{rng.choice('abcdefgh')}{rng.randint(100, 9999)}" for _ in range(count)]
    # Made-up junk in small letters: hexadecimal dumps, run-together words, and a passage given twice.
    dump = lambda: [f"{rng.getrandbits(128):032x}" for _ in range(60)]
    joined = lambda: ["".join(words(4)) for _ in range(60)]
    twice = lambda: (passage := words(5)) + words(50) + passage
    junk = (dump, joined, twice)
    texts = [" ".join(junk[i // 8 % 3]() if i % 8 == 0 else words(60)) for i in range(480)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 8 != 0), 0) for i in range(240)], LABELS)
    report = quality_rules.quality_report(quality_rules.judge(docs, quality_rules.fit_quality_model(docs, labels))).collect()
    assert not any(r["base_failed"] for r in report)
    kept = {r["doc_id"] for r in report if r["kept"]}
    assert not kept & set(range(0, 480, 8)) and len(kept) >= 0.98 * 420


def test_no_labels_keep_what_the_base_rules_keep(spark):
    docs = documents(spark, [" ".join(f"w{i}" for i in range(30)), "too short", None])
    model = quality_rules.fit_quality_model(docs, spark.createDataFrame([], LABELS))
    assert [r["kept"] for r in quality_rules.quality_report(quality_rules.judge(docs, model)).orderBy("doc_id").collect()] == [True, False, False]


def test_own_columns_stay_as_they_are(spark):
    docs = documents(spark, [" ".join(f"w{i}" for i in range(30)), "too short", None]).selectExpr("*", "'mine' AS quality", "1 AS own")
    model = quality_rules.fit_quality_model(docs, spark.createDataFrame([], LABELS))
    assert quality_rules.keep_good(docs, model).collect() == docs.where("doc_id = 0").collect()
    assert quality_rules.keep_good(docs.limit(0), model).collect() == []
