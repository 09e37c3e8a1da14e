"""Scores on labels that were held out from learning."""

import os
import random

import numpy as np
import pytest

from tests.llm.rows import documents
from tillroll.llm import quality_classifier as qc


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scored = qc.quality_scores(qc.score_quality(docs, qc.fit_quality_classifier(docs, labels)))
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95
    # Negative labels are never needed.
    alone = qc.fit_quality_classifier(docs, labels.where("quality = 1"))
    again = {r["doc_id"]: r["predicted"] for r in qc.quality_scores(qc.score_quality(docs, alone)).collect()}
    assert all(again[r["doc_id"]] == r["predicted"] for r in rows)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_prior_is_found_from_scores(prior):
    rng = np.random.default_rng(1)
    good, bad = (lambda n: rng.normal(0, 1, (n, 5))), (lambda n: rng.normal(3, 1, (n, 5)))
    mixed = rng.permutation(np.concatenate([good(int(8000 * prior)), bad(8000 - int(8000 * prior))]))
    assert abs(qc.estimate_prior(good(4000), mixed) - prior) < 0.05


def test_repeated_ids_count_once(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["sun", "moon", "river", "green", "walks", "under"]) for _ in range(60))
    # Made-up junk: marks in place of words.
    texts = [prose() if i % 3 else "#$ %% 00 " * 50 for i in range(300)]
    docs = documents(spark, texts + [texts[1]] * 10_000, [*range(300), *[1] * 10_000])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300) if i % 3] * 2, "doc_id bigint, quality int, toxic int")
    scored = qc.quality_scores(qc.score_quality(docs, qc.fit_quality_classifier(docs, labels))).distinct().collect()
    assert len(scored) == 300 and all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in scored)
    assert qc.fit_quality_classifier(docs.limit(0), labels) is None


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, [None, "", "text " * 50_000])
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    model = qc.fit_quality_classifier(docs, labels)
    assert all(0 <= r["score"] <= 1 for r in qc.score_quality(docs, model).collect())
    assert {r["score"] for r in qc.score_quality(docs, None).collect()} == {0.5}
    assert qc.fit_quality_classifier(docs, labels.limit(0)) is None
