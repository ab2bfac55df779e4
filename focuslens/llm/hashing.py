"""Vectorised hashing of words and shingles straight from Arrow text buffers.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Everything works on whole buffers, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes hashed at a time; bounds the working memory whatever a text's length.
SEGMENT = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(0, 2**64, 256, np.uint64)
_PLACE = _RNG.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None and data.size else b"", np.uint8), offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the first word of each text."""
    size = SEGMENT
    power, inverse = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
    hashes, places, at, stop = [], [], int(offsets[0]), int(offsets[-1])
    breaks = offsets[1:-1]
    while at < stop:
        end = min(at + size, stop)
        part = _LOWER[data[at:end]]
        space = _SPACE[part]
        if end < stop and not space[-1]:
            # Stop at the last word's end, or take the whole of a word that is longer than a segment.
            last = np.flatnonzero(space)
            inner = breaks[(breaks > at) & (breaks < end)]
            cut = max(at + int(last[-1]) + 1 if last.size else at, int(inner[-1]) if inner.size else at)
            if cut == at:
                size *= 2
                power, inverse = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
                continue
            end = cut
            part, space = part[:end - at], space[:end - at]
        before = np.concatenate(([True], space[:-1]))
        after = np.concatenate((space[1:], [True]))
        inner = breaks[(breaks > at) & (breaks < end)] - at
        before[inner] = True
        after[inner - 1] = True
        first, last = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * power[:len(part)])))
        hashes.append(mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)))
        places.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes. A text of fewer words than a
    shingle has its whole word sequence as one; a text without words has none."""
    words, starts = word_hashes(*text_buffer(column))
    counts = np.diff(starts)
    run = len(words) - SHINGLE_WORDS + 1
    full = np.zeros(max(run, 0), np.uint64)
    for place in range(SHINGLE_WORDS if run > 0 else 0):
        full += words[place:place + run] * _PLACE[place]
    full = mix(full)
    sets = []
    for start, count in zip(starts.tolist(), counts.tolist(), strict=False):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(full[start:start + count - SHINGLE_WORDS + 1]))
        else:
            few = words[start:start + count]
            sets.append(mix((few * _PLACE[:count]).sum(keepdims=True, dtype=np.uint64) + np.uint64(count)) if count else few)
    return sets
