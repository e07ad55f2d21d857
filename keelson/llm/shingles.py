"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
# A random value per byte; A-Z have those of a-z.
_BYTE_VALUES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, dtype=np.uint64)), dtype=np.uint64)


_tables = {"up": _powers(_FACTOR, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order.

    A-Z count as a-z; words end at ASCII white space. A word's hash is a
    polynomial over its bytes, taken from running sums over the whole text, so
    no word is touched on its own.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    if len(data) > len(_tables["up"]):
        _tables.update(up=_powers(_FACTOR, 2 * len(data)), down=_powers(_INVERSE, 2 * len(data)))
    white = np.concatenate(([True], _WHITE[data], [True]))
    turns = np.flatnonzero(white[1:] != white[:-1])
    start, end = turns[::2], turns[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _tables["up"][: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _tables["down"][start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of ``text``.

    A text of fewer words is one shingle as a whole; one without words, or
    null, has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    rolled = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(_FACTOR) + hashes[i : i + count]
    rolled = np.sort(mix(rolled))
    return rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]
