"""Token ids of words, encoded together when they are first met and remembered while they recur."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

ENCODED_TOGETHER = 2_000
ENTRY_CHARS = 64  # what an entry takes in memory besides its word, in characters


class WordCache:
    """Ids of words for a tokenizer that never looks beyond a word.

    Words live in two generations. When the younger one is full it becomes the older one, and words still in use
    move back from there, so that rare words leave and common ones stay. Both together hold about `limit`
    characters, entries included.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 48_000_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def look_up(self, words: Iterable[str]) -> dict[str, bytes]:
        """A dictionary that holds at least `words`: their ids as little-endian unsigned 32-bit integers."""
        words = set(words)
        missing = words.difference(self.young)
        if missing and self.size > self.limit // 2:
            self.old, self.young, self.size = self.young, {}, 0
            missing = words
        known = {word: self.old[word] for word in missing if word in self.old}
        new = list(missing.difference(known))
        for first in range(0, len(new), ENCODED_TOGETHER):
            known.update(self._encode(new[first : first + ENCODED_TOGETHER]))
        self.young.update(known)
        self.size += sum(map(len, known)) + ENTRY_CHARS * len(known)
        return self.young

    def _encode(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        cuts = (4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(words) + 1))).tolist()
        return ((word, ids[start:end]) for word, start, end in zip(words, cuts, cuts[1:]))
