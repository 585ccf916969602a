"""Words of a text as 64-bit hashes, computed with numpy over the UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, or than other bytes that the caller names; A-Z are lower-cased first, other
letters stay as they are. The hash of a word depends on its bytes alone, so equal words have
equal hashes in every task.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them; kept between calls."""
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[key] = np.multiply.accumulate(table)
    return _powers[key]


def _block_words(raw: np.ndarray, stem: int, breaks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes, starts, ends (bytes, end exclusive) and stem hashes of one block."""
    space = np.concatenate(([True], breaks[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power(_BASE, len(raw))[: len(raw)], out=sums[1:])
    back = _power(pow(_BASE, -1, 1 << 64), len(raw) + 1)
    stems = np.minimum(starts + stem, ends)
    return (
        mix((sums[ends] - sums[starts]) * back[starts]), starts, ends,
        mix((sums[stems] - sums[starts]) * back[starts] + np.uint64(1)),
    )


def word_parts(text: str | None, stem: int = 4, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, ...]:
    """Hashes of a text's words, their starts and ends in its UTF-8 bytes, and hashes of
    each word's first ``stem`` bytes. ``breaks`` tells which byte values stand between words."""
    data = (text or "").encode("utf-8", "replace").lower()
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not breaks[data[end]]:  # blocks end between words
            end += 1
        h, s, e, p = _block_words(np.frombuffer(data, np.uint8, end - at, at), stem, breaks)
        parts.append((h, s + at, e + at, p))
        at = end
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def word_hashes(text: str | None, breaks: np.ndarray = SPACE) -> np.ndarray:
    return word_parts(text, breaks=breaks)[0]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, in order; empty if there are fewer."""
    if len(words) < n or not n:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words))[: len(words)], out=sums[1:])
    back = _power(pow(_BASE, -1, 1 << 64), len(words))
    return mix((sums[n:] - sums[:-n]) * back[: len(words) - n + 1])


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Distinct hashes of a text's ``n``-word shingles, ascending.

    A text with fewer words, but not none, has its whole word sequence as one shingle."""
    words = word_hashes(text)
    return np.unique(gram_hashes(words, min(n, len(words))))
