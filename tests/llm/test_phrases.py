"""Phrase counts and collocations equal a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import DOCUMENTS, documents
from tillroll.llm import phrases


def plain_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und", ""] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[i : i + size])] += 1
    return counts


def plain_collocations(counts, least, top, absorbed):
    rows = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if a < least or len(words) < 2:
            continue
        around = [n for (other, longer), n in counts.items()
                  if other == lang and n >= least and f" {phrase} " in f" {longer} " and longer != phrase]
        if around and 100 * max(around) >= absorbed * a:
            continue
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        rows.setdefault(lang, []).append((-score, -a, phrase.encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, l, r, counts[lang, ""], -score)
        for lang, found in rows.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def made_up_rows(count):
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "é", "北", "x-") for b in ("", "re", "ß", "7")]
    rows = [("en", None), ("en", ""), (None, " \t\n.,"), (None, "new york city. " * 15)]
    for _ in range(count):
        words = (rng.choice(vocabulary[: rng.choice((3, 8, 20))]) + rng.choice(("", "", "", ",", "\n")) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(("en", "de", None)), rng.choice((" ", "\t")).join(words)))
    return rows


@pytest.mark.parametrize("share, max_words", [(0.02, 3), (0.5, 4)])
def test_equals_a_plain_count(spark, share, max_words):
    rows = made_up_rows(250)
    docs = spark.createDataFrame([(i, t, lang, None, 0) for i, (lang, t) in enumerate(rows)], DOCUMENTS)
    found = phrases.frequent_phrases(docs, 10, max_words, sample_share=share).cache()
    counts = plain_counts(rows, max_words)
    wanted = {(*key, n) for key, n in counts.items() if n >= 10 or key[1] == ""}
    got = [tuple(r) for r in found.where("phrase <> '' OR n > 0").collect()]
    assert len(got) == len(set(got)) and set(got) == {w for w in wanted if w[2]}
    if max_words == 3:
        best = {tuple(r) for r in phrases.collocations(found, top=40).collect()}
        assert best == plain_collocations(counts, 10, 40, 50)


def test_a_stretch_may_end_at_any_piece(monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH", 10)
    text = b"one two three, four five six seven eight nine\nten"
    assert b"".join(phrases._stretches(text)) == text
    assert list(phrases._stretches(text)) == [b"one two three,", b" four five six seven eight nine\n", b"ten"]


def test_empty_table(spark):
    assert phrases.collocations(phrases.frequent_phrases(documents(spark, []))).count() == 0
