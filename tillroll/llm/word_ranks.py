"""Encoding of whole texts for BPE with word ends, by token ranks.

Every word of the split pattern gets a space at its end, and a token that ends a word holds that space. The ranks of
such tokens are their ids, so one call encodes all words of a text without an object for each token.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import regex
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

WORD_END = "</w>"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PRE_TOKENIZERS = ["Split", "ByteLevel"]
CAPITAL_SIGMA = "Σ"  # its lower case depends on its place in the word in some libraries only


def settled_characters() -> frozenset[str]:
    """Characters that every library puts into the same class and case: those in Unicode since version 3.2."""
    every = map(chr, range(0x10000))
    kept = (c for c in every if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Co", "Cs", "Cc"))
    return frozenset(kept).union("\t\n\r") - {CAPITAL_SIGMA}


def _token_bytes(token: str, byte_of: dict[str, int]) -> bytes:
    ends = token.endswith(WORD_END) and token != WORD_END
    return bytes(byte_of[c] for c in (token.removesuffix(WORD_END) if ends else token)) + b" " * ends


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    names = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    assert names.keys() == set(pre_tokenizers.ByteLevel.alphabet())
    return names


def text_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]] | None:
    """A function from a text of settled characters to its ids, or None if the tokenizer works in another way."""
    parts = json.loads(tokenizer.to_str())
    model = parts["model"]
    normalizers = (parts["normalizer"] or {}).get("normalizers", [])
    splitters = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    merged = [model["vocab"]["".join(pair)] for pair in model.get("merges", []) if isinstance(pair, list)]
    if (
        [n["type"] for n in normalizers] != NORMALIZERS
        or [s["type"] for s in splitters] != PRE_TOKENIZERS
        or model.get("end_of_word_suffix") != WORD_END
        or not merged
        or merged != list(range(len(model["vocab"]) - len(merged), len(model["vocab"])))
    ):
        return None
    words = regex.compile(splitters[0]["pattern"]["Regex"])
    byte_of = byte_names()
    ranks = {_token_bytes(token, byte_of): i for token, i in model["vocab"].items()}
    ranked = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        found = words.findall(unicodedata.normalize("NFC", text).lower())
        return ranked.encode_ordinary(" ".join([*found, ""]))

    return encode
