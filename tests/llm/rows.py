"""Small document tables that the corpus tests build, odd rows included."""

from __future__ import annotations

import random

WORDS = "the and of in that érable Straße naïve 北京 data, runs! fast. 12 don't x".split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


def made_up_texts(count: int, seed: int = 5) -> list[str | None]:
    """Random word sequences with line breaks, copies, one null, one empty, one blank and one long text."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a" * 5_000, "tab\t\ttwo  spaces   three \n \n end "]
    while len(texts) < count:
        text = "".join(rng.choice(WORDS) + rng.choice("     \n") for _ in range(rng.randint(1, 120)))
        texts += [text] * (3 if rng.random() < 0.1 else 1)
    return texts


def documents(spark, texts, ids=None):
    """A table of documents with these texts; ids count from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
