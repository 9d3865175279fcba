"""Hashing the words of whole texts with array operations.

Texts are taken as UTF-8 bytes; A to Z count as lower case, and words are what lies between white
space. A word's 64-bit hash depends on its bytes alone, so all tasks agree on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed at a time; longer texts are taken whole.
AT_A_TIME = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different ones stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(n, factor, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name]


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of ``text``."""
    raw = np.frombuffer(text.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_WHITE[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # A word is a polynomial of its bytes: a difference of prefix sums, shifted to the word's start.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[raw] * _power("up", _ODD, len(raw) + 1)[: len(raw)], out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * _power("down", _INVERSE, len(raw) + 1)[starts]
    return mix(shifted + (ends - starts).astype(np.uint64)), starts, ends


def groups(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """Texts in lists of about ``AT_A_TIME`` bytes, so that short ones share array operations."""
    group: list[bytes] = []
    held = 0
    for text in texts:
        group.append(text or b"")
        held += len(group[-1]) + 1
        if held >= AT_A_TIME:
            yield group
            group, held = [], 0
    if group:
        yield group


def word_hashes(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order."""
    for group in groups(texts):
        hashes, starts, _ = hash_words(b"\n".join(group))
        ends = np.cumsum([len(text) + 1 for text in group])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` words in a row, sorted; of all words if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    shingles = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        shingles = mix(shingles ^ words[k : k + n]) + np.uint64(k)
    return np.unique(shingles)
