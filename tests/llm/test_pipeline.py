"""The whole pipeline over small made-up tables: what each stage removes or changes, and what stays."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.rows import documents
from tillroll.llm import byte_bpe

PASSAGE = "which of these twelve moons turns around the planet in less than a day"


@pytest.fixture()
def folder(spark, scratch_dir):
    rng = random.Random(8)
    words = lambda count: " ".join(f"{rng.choice(['sun', 'river', 'green', 'under', 'walks'])}{rng.choice('abcdefgh')}{rng.choice('ijklmn')}" for _ in range(count))
    texts = [words(60) for _ in range(20)]
    texts[3] = texts[2]  # an exact copy
    texts[5] += f" {PASSAGE}"
    # A made-up address.
    texts[7] += " write to jane.doe@example.com today"
    texts[9], texts[10], texts[11] = None, "", "too short"
    texts[12] = "same words again and " * 40
    docs = documents(spark, texts).selectExpr("*", "'own' AS quality", "doc_id * 2 AS passages", "1 AS personal", "2 AS fingerprint")
    tables = {
        "documents": docs,
        "benchmark": spark.createDataFrame([("moons", PASSAGE)], "item_id string, text string"),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id bigint, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir, texts


def test_stages_take_effect(spark, folder):
    tables, texts = folder
    found = byte_bpe.decode(corpus_pipeline.run(spark, tables)).collect()
    kept = {r["doc_id"]: bytes(r["decoded"]).decode() for r in found}
    assert len(found) == len(kept)
    assert set(kept) == set(range(20)) - {3, 5, 9, 10, 11, 12}
    for i, text in kept.items():
        assert text == texts[i].replace("jane.doe@example.com", "[EMAIL]")
    assert all(np.frombuffer(r["token_ids"], "<u4").size for r in found)


def test_stages_keep_other_columns(spark, folder):
    tables, _ = folder
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns[-4:] == ["quality", "passages", "personal", "fingerprint"]
        assert all((r["quality"], r["passages"], r["personal"], r["fingerprint"]) == ("own", r["doc_id"] * 2, 1, 2) for r in docs.collect())


def test_no_documents(spark, folder):
    tables, _ = folder
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.collect() == []
