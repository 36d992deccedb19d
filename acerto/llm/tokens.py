"""Words, word hashes and shingle sets of UTF-8 text, vectorised with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Maps every ASCII byte that is neither a digit nor a letter to a space and A-Z to a-z.
ALNUM = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY = np.uint64(0xFF51AFD7ED558CCD)


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ALNUM).split()


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * _MULTIPLY
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64))


def _block_hashes(block: bytes) -> np.ndarray:
    b = np.frombuffer(block, np.uint8)
    inside = np.empty(len(b) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_and(b != 32, (b - np.uint8(9)) > 4, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    size = 1 << max(12, int((ends - starts).max()).bit_length())
    at = np.zeros(len(b), np.int64)
    at[starts[0] :] = np.arange(starts[0], len(b)) - np.repeat(starts, np.diff(np.append(starts, len(b))))
    values = (b.astype(np.uint64) + np.uint64(1)) * _powers(size)[np.minimum(at, size - 1)]
    values[~inside[1:-1]] = 0
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each whitespace-separated word, A-Z lower-cased.

    Long texts are taken in blocks that end between words, so memory stays
    near the size of one block.
    """
    text, found, at = text.lower(), [], 0
    while at < len(text):
        end = min(len(text), at + BLOCK)
        while end < len(text) and text[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        found.append(_block_hashes(text[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one run; a text without words has none.
    """
    h = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(h):
        return h
    width = min(words, len(h))
    runs = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mix(runs * _BASE + h[k : len(h) - width + 1 + k])
    return np.unique(runs)
