"""Word shingles of a text as 64-bit fingerprints, and their MinHash signatures."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np

SHINGLE_WORDS = 5
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word looked up so far. Keep one for a batch of texts, not longer: it holds every distinct word."""

    def __missing__(self, word: str) -> int:
        self[word] = value = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS, hashes: WordHashes | None = None) -> np.ndarray:
    """Sorted distinct shingles. A text of fewer words than a shingle is one shingle; no words, none."""
    words = WORD.findall(text or "")
    if not words:
        return np.empty(0, np.uint64)
    hashes = WordHashes() if hashes is None else hashes
    hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = rolled * _FACTOR + hashed[k: len(words) - size + 1 + k]
    return np.unique(_mix(rolled))


class MinHasher:
    """``n`` independent minima over a shingle set, as 32-bit values; two sets agree in each with
    probability equal to their Jaccard similarity."""

    def __init__(self, n: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.odd = rng.integers(0, 2**63, (n, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.add = rng.integers(0, 2**63, (n, 1), np.uint64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        least = None
        for start in range(0, len(shingles), 4096):  # bounds the memory that a very long text takes
            part = ((self.odd * shingles[start: start + 4096] + self.add) >> np.uint64(32)).min(axis=1)
            least = part if least is None else np.minimum(least, part)
        return least.astype(np.uint32)
