"""Fingerprints bit by bit, and groups against the comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import xxhash

from tests.llm.rows import documents, made_up_texts
from tillroll.llm import simhash


def brute_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", words) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(ids, bits, radius):
    group = {i: i for i in ids}
    for _ in ids:
        for i, a in zip(ids, bits):
            group[i] = min(group[j] for j, b in zip(ids, bits) if (a ^ b).bit_count() <= radius)
    return group


def test_fingerprints_equal_brute_force():
    for text in made_up_texts(80):
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_every_pair_within_the_radius_shares_a_block_choice():
    rng, masks = random.Random(1), simhash.block_masks(4)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flipped & mask == 0 for mask in masks)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    bits = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(170):  # chains of fingerprints a few bits apart
        bits.append(rng.choice(bits) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 2, 3, 4, 5, 6]))))
    nodes = list(range(len(bits)))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    distinct = {b: i for i, b in reversed(list(enumerate(signed)))}
    frame = spark.createDataFrame([(i, b) for b, i in distinct.items()], "node bigint, fingerprint bigint")
    found = {r["node"]: r["component"] for r in simhash.components(simhash.fingerprint_links(frame)).collect()}
    expected = brute_groups(nodes, bits, 4)
    assert {i: found.get(distinct[signed[i]], distinct[signed[i]]) for i in nodes} == expected


def test_tiles_find_what_one_comparison_finds():
    rng = np.random.default_rng(4)
    bits = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    bits = np.concatenate([bits, bits ^ np.uint64(5), bits ^ np.uint64(0b111101)])
    groups = lambda found: Counter(frozenset(np.flatnonzero(found == f).tolist()) for f in set(found.tolist()))
    assert groups(simhash.linked(bits, 4, tile=7)) == groups(simhash.linked(bits, 4, tile=1000))


def test_documents_keep_one_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(300))
    texts = [text, None, text + " more", "", "quite another text with its own words", text]
    docs = documents(spark, texts, [9, 4, 2, 8, 5, 3])
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups == {9: 2, 2: 2, 3: 2, 4: 4, 8: 4, 5: 5}
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == {2, 4, 5}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_repeated_and_missing_ids_leave_one_of_each_group(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(300))
    rows = [
        (1, words("a")), (1, words("a")), (2, words("a")), (None, words("a")),  # one row of id 1 stays
        (1, words("b")),  # another text under the same id
        (None, words("c")), (None, words("c")), (None, words("c") + " more"),  # no id in the whole group
        (0, words("d")), (5, words("d")), (5, words("e")),  # id 5 is a copy only once
    ]
    docs = documents(spark, [text for _, text in rows], [i for i, _ in rows])
    kept = [(r["doc_id"], r["text"].split()[0][0]) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(1, "a"), (1, "b"), (None, "c"), (0, "d"), (5, "e")]
