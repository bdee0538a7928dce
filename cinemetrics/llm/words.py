"""Hashes of words for the operators that read texts in Python."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


KNOWN = WordHashes()


def word_hashes(words: list[str]) -> np.ndarray:
    """The hash of each word, as unsigned 64-bit integers."""
    return np.fromiter(map(KNOWN.__getitem__, words), np.uint64, len(words))
