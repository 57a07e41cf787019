"""Word and n-gram hashes of whole texts, computed on numpy arrays."""

from __future__ import annotations

import functools

import numpy as np

# Bytes of a text hashed at once; bounds the working arrays, not the text.
SEGMENT_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

# ASCII letters and digits and all bytes of non-ASCII characters form words.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(SEGMENT_BYTES + 1, x, dtype=np.uint64) for x in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _segments(data: bytes, word_bytes: np.ndarray):
    """Cut at non-word bytes; a word longer than a segment is cut inside."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        if end < len(data):
            tail = word_bytes[np.frombuffer(data, np.uint8, end - start, start)]
            gaps = np.flatnonzero(~tail)
            if len(gaps):
                end = start + int(gaps[-1]) + 1
        yield np.frombuffer(data, np.uint8, end - start, start)
        start = end


def word_hashes(text: str | None, word_bytes: np.ndarray = WORD_BYTES) -> np.ndarray:
    """One 64-bit hash per word, in text order.

    Words are runs of ``word_bytes``, letters and digits unless told otherwise;
    A-Z count as a-z. Null and empty texts have no words.
    """
    return byte_word_hashes((text or "").encode("utf-8", "surrogatepass").lower(), word_bytes)


def byte_word_hashes(data: bytes, word_bytes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run of ``word_bytes``, in order; case counts."""
    up, down = _powers()
    found = []
    for part in _segments(data, word_bytes):
        inside = np.concatenate(([False], word_bytes[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def ngrams(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at each position plus ``offsets``; gaps make skip-grams."""
    count = len(words) - offsets[-1]
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    key = np.full(count, sum(k << (8 * i) for i, k in enumerate(offsets)) + 1, dtype=np.uint64)
    for k in offsets:
        key = (key * np.uint64(_BASE)) ^ words[k:k + count]
    return mix(key)
