"""Encoding equals the tokenizer library's on whole texts, however the texts are cut."""

import numpy as np
import pytest

from tests.llm.rows import documents, made_up_texts
from tillroll.llm import byte_bpe


@pytest.mark.parametrize("chunk, overlap", [(40, 12), (1000, 100)])
def test_stitched_ids_equal_whole_text_ids(spark, chunk, overlap):
    texts = made_up_texts(150)
    docs = documents(spark, texts)
    tokens = byte_bpe.decode(byte_bpe.encode(docs, chunk_chars=chunk, overlap=overlap))
    found = {r["doc_id"]: r for r in tokens.collect()}
    encoding = byte_bpe.load_encoding(None)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()


def test_repeated_rows_and_reused_ids_stay(spark):
    long = "word " * 40
    docs = documents(spark, [long, long, long.upper(), "short", "short"], [7, 7, 7, 8, None])
    tokens = byte_bpe.encode(docs, chunk_chars=30, overlap=10)
    assert sorted(str(r["doc_id"]) for r in tokens.collect()) == ["7", "7", "7", "8", "None"]
    assert tokens.select("token_ids").distinct().count() == 3


def test_empty_table(spark):
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, []))).count() == 0
