"""Words and shingles of UTF-8 texts, as the corpus jobs hash them inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _STEP
    return values ^ (values >> _HALF)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; fewer words make one run, none make none."""
    width = min(width, len(hashes))
    if width == 0:
        return hashes
    runs = len(hashes) - width + 1
    total = hashes[:runs].copy()
    for i in range(1, width):
        total = total * _MIX + hashes[i : i + runs]
    return mixed(total + np.uint64(width))


def shingle_set(text: bytes | None, width: int, cache: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles."""
    return np.unique(window_hashes(cache.of(lower_words(text)), width))
