"""Word hashes of whole texts, computed on whole Arrow batches at once.

A word is a run of ASCII letters, digits and non-ASCII characters of the
lower-cased text. Words are hashed with a polynomial over their UTF-8 bytes
(prefix sums turn it into a few array operations per batch) and then mixed, so
equal words get equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes hashed at a time: the intermediate arrays then fit in the processor's cache.
PIECE = 1 << 15
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)

IS_WORD = np.zeros(256, bool)
IS_WORD[list(range(128, 256)) + [c for c in range(128) if chr(c).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * STEP
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut points that never split a word."""
    start = 0
    while start < len(data):
        end = min(start + PIECE, len(data))
        while end < len(data) and IS_WORD[data[end - 1]]:
            run = IS_WORD[data[end:end + PIECE]]
            end += len(run) if run.all() else int(run.argmin()) + 1
        yield start, end
        start = end


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the offsets where each text starts.

    Text ``i`` has the hashes ``[offsets[i]:offsets[i + 1]]``; a null or
    wordless text has none.
    """
    raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    pieces = list(_pieces(data))
    longest = max(hi - lo for lo, hi in pieces) + 1
    up, down = powers(BASE, longest), powers(pow(BASE, -1, 1 << 64), longest)
    hashes, starts = [], []
    for lo, hi in pieces:
        part = data[lo:hi]
        edge = np.diff(np.concatenate(([False], IS_WORD[part], [False])).astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * down[begin]))
        starts.append(begin + lo)
    offsets = np.searchsorted(np.concatenate(starts or [ends]), ends)
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(([0], offsets))


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words; a shorter text has one run of all its words."""
    count = np.diff(offsets)
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    out_offsets = np.concatenate(([0], np.cumsum(runs)))
    owner = np.repeat(np.arange(len(count)), runs)
    first = offsets[:-1][owner] + np.arange(out_offsets[-1]) - out_offsets[:-1][owner]
    last = offsets[1:][owner]
    total = np.zeros(len(first), np.uint64)
    for step in range(width):
        at = first + step
        inside = at < last
        word = np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(0)) if len(hashes) else total
        total = mix(total * np.uint64(BASE) + word)
    return total, out_offsets


def text_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key per text, equal for texts with the same words in the same order."""
    count = np.diff(offsets)
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], count)
    up = powers(BASE, int(count.max(initial=0)) + 1)
    return mix(sum_by(hashes * up[place], offsets) + count.astype(np.uint64))


def sum_by(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, modulo 2**64."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return total[offsets[1:]] - total[offsets[:-1]]
