"""Token ids of words for a byte-level BPE.

The tokenizers library spends most of its time on splitting words and on tracking where each character came from, not on
merging. Here words are split first, mostly by cheap string methods, and the library gets the parts that are new, many at
once and in the characters that stand for their bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tillroll.llm.word_cache import WordCache
from tillroll.llm.word_ranks import byte_names, settled_characters

MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BETWEEN = "\0"  # never in a settled text
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def split_word(word: str) -> list[str]:
    """The parts of a word of settled characters that a byte-level BPE encodes apart from each other."""
    stem = word.rstrip(MARKS)
    if stem[1:].isalpha() and (stem[0] == " " or stem[0].isalpha()):
        return [stem] if len(stem) == len(word) else [stem, word[len(stem) :]]
    return _PARTS.findall(word)


def is_plain(tokenizer: Tokenizer) -> bool:
    """Whether ids follow from the split above and the merges alone."""
    parts = json.loads(tokenizer.to_str())
    model, splitter = parts["model"], parts["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(model.get(key) for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
        and byte_names().keys() <= model["vocab"].keys()
        and parts["normalizer"] is None
        and (splitter.get("type"), splitter.get("add_prefix_space"), splitter.get("use_regex")) == ("ByteLevel", False, True)
        and all(token["special"] for token in parts["added_tokens"])
    )


class PartCache(WordCache):
    """Ids of parts that the tokenizer doesn't split further."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        merger = Tokenizer(tokenizer.model)
        merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        super().__init__(merger, limit)
        self.characters = np.zeros(256, "<u2")
        for character, byte in byte_names().items():
            self.characters[byte] = ord(character)
        self.characters[ord(BETWEEN)] = ord(" ")
        vocabulary = tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)

    def _encode(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        raw = np.frombuffer(BETWEEN.join(words).encode(), np.uint8)
        text = self.characters[raw].tobytes().decode("utf-16-le")
        found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        # A token has one character per byte, so the bytes before the end of a part tell how many tokens stand there.
        ends = np.append(np.flatnonzero(raw == ord(BETWEEN)), len(raw)) - np.arange(len(words))
        cuts = (4 * np.searchsorted(np.cumsum(self.lengths[found]), ends, side="right")).tolist()
        ids = found.tobytes()
        return ((word, ids[start:end]) for word, start, end in zip(words, [0, *cuts], cuts))


class ByteWordCache(WordCache):
    """Ids of words as a text split at its spaces gives them: each stands for itself after a space.

    The first word of a text has no space before it; it is looked up with a space at its end.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 48_000_000):
        super().__init__(tokenizer, limit)
        self.parts = PartCache(tokenizer, limit) if is_plain(tokenizer) else None
        self.settled = settled_characters()

    def _encode(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        whole = [word[:-1] if word.endswith(" ") else f" {word}" for word in words]
        if not self.parts:
            return self._by_library(words, whole)
        if not self.settled.issuperset("".join(words)):
            unsettled = [not self.settled.issuperset(word) for word in whole]
            rest = [[w for w, odd in zip(part, unsettled) if odd] for part in (words, whole)]
            words, whole = ([w for w, odd in zip(part, unsettled) if not odd] for part in (words, whole))
            return [*self._by_library(*rest), *self._by_parts(words, whole)]
        return self._by_parts(words, whole)

    def _by_library(self, words: list[str], whole: list[str]) -> Iterable[tuple[str, bytes]]:
        return zip(words, [ids for _, ids in super()._encode(whole)])

    def _by_parts(self, words: list[str], whole: list[str]) -> Iterable[tuple[str, bytes]]:
        split = [split_word(word) for word in whole]
        known = self.parts.look_up(part for parts in split for part in parts)
        return [(word, b"".join([known[part] for part in parts])) for word, parts in zip(words, split)]
