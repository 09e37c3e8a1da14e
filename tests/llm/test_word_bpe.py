"""Joined ids equal the tokenizer library's for whole texts, wherever the texts are cut."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, made_up_texts
from tillroll.llm import word_bpe
from tillroll.llm.arrays import packed
from tillroll.llm.word_cache import WordCache
from tillroll.llm.word_ranks import text_encoder

ALPHABETS = ["a", "ab", "the'sreTHE", "in ing'll!? ", "éàȩ́ ß", "가각각 ", "北京,。　 ", "\n \t12<|endoftext|>", "😀‍👩e'"]


@pytest.mark.parametrize("long_word", [0, 12, 200])
def test_cuts_anywhere_give_the_ids_of_the_whole_text(monkeypatch, long_word):
    monkeypatch.setattr(word_bpe, "LONG_WORD", long_word)
    codec, rng = word_bpe.load_codec(None), random.Random(3)
    for case in range(1500):
        letters = ALPHABETS[case % len(ALPHABETS)] + (rng.choice(ALPHABETS) if case % 4 == 0 else "")
        text = "".join(rng.choice(letters) for _ in range(rng.randint(2, 700)))
        cuts = [0, *sorted(rng.sample(range(1, len(text)), min(len(text) - 1, rng.randint(1, 6)))), len(text)]
        pieces = [word_bpe.encode_piece(codec, text, a, b) for a, b in zip(cuts, cuts[1:])]
        joined = word_bpe.join_all(codec, text, pieces, cuts)
        assert joined.ids.tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids, (text, cuts)


def test_texts_by_rank_equal_the_library():
    codec = word_bpe.load_codec(None)
    for letter in sorted(codec.settled):
        text = f"a{letter}b1{letter} {letter}'s"
        assert codec.encode_text(text) == codec.tokenizer.encode(text, add_special_tokens=False).ids, hex(ord(letter))
    assert not codec.settled.intersection("Σ\x00\x1c\x85😀")
    for text in ["", "ΟΔΟΣ", "a\x1cb\x85c\x00", "😀 or İI", *filter(None, made_up_texts(200))]:
        ids = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(word_bpe.text_ids(codec, text)).cast("I")) == ids


def test_other_kinds_of_tokenizers_are_left_to_the_library():
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert text_encoder(Tokenizer.from_file(byte_level)) is None


def test_words_that_leave_the_cache_are_encoded_again():
    library = word_bpe.load_codec(None).tokenizer
    cache = WordCache(library, limit=2_000)
    for text in filter(None, made_up_texts(60)):
        for word, ids in cache.look_up(text.split()).items():
            assert list(memoryview(ids).cast("I")) == library.encode(word, add_special_tokens=False).ids
        assert len(cache.young) + len(cache.old) < 400


def test_digests_hold_one_text_of_ids_at_a_time():
    ids = np.arange(10_000, 30_000, dtype="<u4")
    rows = pa.array([ids.tobytes()] * 100, pa.binary())
    text = " ".join(map(str, ids.tolist()))
    tracemalloc.start()
    try:
        found = word_bpe.digest_ids(rows).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [hashlib.sha256(text.encode()).hexdigest()] * 100
    assert peak < 30 * len(text)


def test_packed_arrays_equal_arrow_and_hold_values_once():
    for values in ([], [None], ["", None, "é", "word " * 9] * 5, ["a"] * 9):
        array = packed((None if v is None else v.encode() for v in values), pa.string())
        array.validate(full=True)
        assert array.equals(pa.array(values, pa.string()))
    tracemalloc.start()
    try:
        assert packed((bytes(100_000) for _ in range(100)), pa.binary()).nbytes > 10_000_000
        assert tracemalloc.get_traced_memory()[1] < 13_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("piece_chars", [50, 100_000])
def test_documents(spark, piece_chars):
    texts = [*made_up_texts(120), "word " * 40, "word " * 40, "<|endoftext|> stays text"]
    ids = [*range(len(texts) - 3), 7, 7, None]
    tokens = word_bpe.decode(word_bpe.encode(documents(spark, texts, ids), piece_chars=piece_chars))
    found = sorted(map(tuple, word_bpe.encoding_digests(tokens).collect()), key=str)
    library, wanted = word_bpe.load_codec(None).tokenizer, []
    for doc_id, text in zip(ids, texts):
        own = library.encode(text or "", add_special_tokens=False).ids
        texts_of = " ".join(map(str, own)), library.decode(own, skip_special_tokens=False)
        wanted.append((doc_id, len(own), *[hashlib.sha256(t.encode()).hexdigest() for t in texts_of]))
    assert found == sorted(wanted, key=str)


def test_empty_table(spark):
    assert word_bpe.encoding_digests(word_bpe.decode(word_bpe.encode(documents(spark, [])))).count() == 0
