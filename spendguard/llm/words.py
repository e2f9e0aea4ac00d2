"""Words and word windows, computed with numpy inside Spark tasks.

A word is a run of characters other than the space and the five control characters tab to
carriage return. ``bytes.split()`` splits exactly there.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return text.encode("utf-8", "replace").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def power(n: int) -> np.uint64:
    """The window hash's base to the power n, modulo 2**64."""
    return np.uint64(pow(int(_BASE), n, 1 << 64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` consecutive entries; empty when there are too few.

    Built by doubling: a window's hash combines those of its two halves.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    out, have = None, 0
    level, length = hashes, 1
    while True:
        if width & length:
            # the part built so far is followed by a block of this length
            out = level if out is None else out[: len(level) - have] * power(length) + level[have:]
            have += length
        if have == width:
            return out
        level = level[: len(level) - length] * power(length) + level[length:]
        length *= 2


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every output bit depending on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``width`` words starting at one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, n), -1)
    return np.cumsum(edges[:n]) > 0


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of entries from ``starts`` up to but not including ``ends``."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(hashes), _BASE))), dtype=np.uint64)
    down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(hashes), inverse))), dtype=np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * up[:-1], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
