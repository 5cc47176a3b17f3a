"""Words of many texts at once, found and named with array operations instead of one Python string each."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CHUNK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads neighbours apart."""
    for factor in _FACTORS:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def restore(x: np.ndarray) -> np.ndarray:
    """The number that ``permute`` turned into ``x``."""
    x = x ^ (x >> np.uint64(32))
    for factor in reversed(_FACTORS):
        x = x * np.uint64(pow(factor, -1, 2**64))
        x = x ^ (x >> np.uint64(32))
    return x


_LETTERS = permute(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.multiply.accumulate(np.full(CHUNK, _STEP, np.uint64))
_INVERSE = np.multiply.accumulate(np.full(CHUNK, pow(_STEP, -1, 2**64), np.uint64))


class Words(NamedTuple):
    """The words of a stretch of text: 64-bit names that differ by language, pieces, places and the letters."""

    names: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    letters: np.ndarray

    def spelled(self, first: int, last: int) -> bytes:
        """The words from ``first`` to ``last``, with one space between them."""
        return b" ".join(self.letters[self.start[i]: self.stop[i]].tobytes() for i in range(first, last + 1))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size <= CHUNK:
        return _POWERS[:size], _INVERSE[:size]
    return tuple(np.multiply.accumulate(np.full(size, x[0], np.uint64)) for x in (_POWERS, _INVERSE))


def words_of(texts: list[bytes], langs: list[str], kinds: np.ndarray) -> Iterator[Words]:
    """The words of ``texts`` in UTF-8, A to Z in lower case, cut between pieces into stretches of about ``CHUNK`` bytes.

    ``kinds`` tells for each byte whether it belongs to a word (0), parts words (1) or parts pieces (2, at
    least the line feed)."""
    salts = {lang: permute(np.array([int.from_bytes(lang.encode()[:7], "little") + len(lang)], np.uint64))[0] for lang in set(langs)}
    salt = np.array([salts[lang] for lang in langs], np.uint64)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    breaks = np.flatnonzero(kinds[data] == 2)
    at = 0
    while at < len(data):
        following = np.searchsorted(breaks, at + CHUNK - 1, "right") - 1  # the last break that keeps to the size, else the next one
        cut = breaks[following] if following >= 0 and breaks[following] >= at else breaks[np.searchsorted(breaks, at)]
        part = LOWER[data[at: cut + 1]]
        kind = kinds[part]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, stop = edges[::2], edges[1::2]
        if len(start):
            powers, inverse = _powers(len(part))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[part] * powers)])
            text = np.searchsorted(ends, start + at, "right")
            names = permute((total[stop] - total[start]) * inverse[start] ^ salt[text])
            yield Words(names, np.cumsum(kind == 2, dtype=np.int32)[start], start, stop, text, part)
        at = cut + 1
