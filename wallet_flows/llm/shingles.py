"""Sets of word shingles as sorted 64-bit hashes, worked out for many texts at once.

Words are runs of characters other than blanks, with A to Z in lower case. A text
with fewer words than a shingle has its whole word sequence as its one shingle; a
text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed in one go; a longer text is one on its own.
STEP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(64).integers(0, 1 << 64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = np.random.default_rng(65).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), np.uint64)
_spots = np.ones(1, np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, kept for later calls."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, STEP_BYTES)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def spots_to(n: int) -> np.ndarray:
    """An odd factor for each of a word's first n or more bytes, kept for later calls.

    The factors have no pattern. With powers of a number, regular words such as abbabaab... would share a hash.
    """
    global _spots
    if len(_spots) < n:
        _spots = mix64(np.arange(1, 2 * n + 1, dtype=np.uint64)) | np.uint64(1)
    return _spots


def word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of UTF-8 bytes."""
    inside = ~_BLANK[raw]
    word = np.concatenate(([False], inside, [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    letters = raw[inside]
    spots = spots_to(int(lengths.max()))[np.arange(len(letters)) - np.repeat(firsts, lengths)]
    return starts, mix64(np.add.reduceat(_BYTE[letters] * spots, firsts))


def _steps(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        if held and size + len(raw) > STEP_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in order."""
    for _, held in _steps(texts):
        raw = np.frombuffer(b"\n".join(held), np.uint8)
        starts, hashes = word_hashes(raw)
        limits = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in held]))
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined += hashes[k : k + len(joined)] * _PLACE[k]
        joined = mix64(joined)
        start = 0
        for end in limits:
            n = end - start
            if n >= words:
                own = np.sort(joined[start : end - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif n:
                yield mix64(np.sum(hashes[start:end] * _PLACE[:n], keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            start = end
