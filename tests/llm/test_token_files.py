"""Token files give back what the tokenizer library makes of whole texts."""

import os
import zlib

import numpy as np
import pytest
import zstandard

from tests.llm.rows import documents, made_up_texts
from tillroll.llm import token_files


def test_files_equal_whole_text_encoding(spark, scratch_dir):
    texts = made_up_texts(150)
    manifest = token_files.write_token_files(documents(spark, texts), f"file://{scratch_dir}")
    rows = {r["doc_id"]: r for r in token_files.read_token_files(manifest, f"file://{scratch_dir}").collect()}
    tokenizer, start = token_files.load_tokenizer(None).tokenizer, 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(rows[i]["tokens"], "<u4").tolist() == ids
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_words_equal_the_library():
    encoder = token_files.WordTokenizer(None)
    ends = ["", " ", "'s", "'ll.", ",\n", "12!", "  x", " \n"]
    texts = [f"a{c}b1{c} {c}'s{c}. {c}{c}{ends[i % len(ends)]}" for i, c in enumerate(sorted(encoder.cache.settled))]
    texts += ["", " ", "a", " a", "'", " '", "a\x1cb\x85 c\x00", "😀 or ΟΔΟΣ.", *filter(None, made_up_texts(200))]
    wanted = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(texts)] == wanted


def test_the_library_merges_each_part_of_words_once():
    cache, merged = token_files.WordTokenizer(None).cache, []
    encode = cache.parts._encode
    cache.parts._encode = lambda words: merged.extend(words) or encode(words)
    cache.look_up(["house", "house,", "house.", "house!"])
    cache.look_up(["house...", "house,"])
    assert sorted(merged) == [" house", "!", ",", ".", "..."]


def test_reader_decompresses_one_document_and_checks_it(scratch_dir):
    writer = token_files.TokenFileWriter(f"file://{scratch_dir}", "one.zst")
    parts = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 700)]
    for doc_id, part in zip((3, None, 9), parts):
        writer.add(doc_id, part)
    writer.close()
    reader = token_files.TokenFileReader(f"file://{scratch_dir}", "one.zst")
    assert reader.tokens(2) == parts[2] and reader.tokens(1) == b""
    path = os.path.join(scratch_dir, "one.zst")
    with open(path, "rb") as file:
        raw = file.read()
        whole = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(raw)
    assert whole == b"".join(parts)
    # A deliberately damaged copy: one byte of the first frame's content is changed.
    with open(os.path.join(scratch_dir, "bad.zst"), "wb") as file:
        file.write(raw[:12] + bytes([raw[12] ^ 1]) + raw[13:])
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFileReader(f"file://{scratch_dir}", "bad.zst").tokens(0)


def test_report_on_odd_rows(spark):
    docs = documents(spark, ["b", "a", None], [2, None, 2])
    rows = token_files.token_file_report(docs).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 2, 2]
    assert rows[1]["ids_crc32"] == zlib.crc32(bytes(4))
    assert token_files.token_file_report(documents(spark, [])).count() == 0
