"""Byte-level BPE: texts to token ids and back, by folding ranked merges over the bytes of distinct words.

A text is cut into words; each distinct word starts as single bytes, and its two neighbours whose union has the
lowest rank are merged, again and again, until no union is a token. A worker remembers the ids of the words it has
met, so a word that fills a third of all texts is merged once. Nothing is shuffled, and no task depends on another.

Ids are binary: little-endian unsigned 32-bit integers. Cases: a null or empty text has no tokens; names of special
tokens in a text are ordinary text; every text comes back byte for byte. The time of a long word grows with n log n of
its length, so one endless run of letters does no harm.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker remembers so many words, then starts anew; longer words are not remembered.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1 << 19, 64
# Bytes from which a word is merged by a heap.
LONG_WORD = 200


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token to rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the union with the lowest rank is always merged next, the leftmost of equal ones."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    rank = ranks.get
    none = len(ranks) + (1 << 32)
    unions = [rank(word[i : i + 2], none) for i in range(len(word) - 1)]
    while unions and (lowest := min(unions)) < none:
        i = unions.index(lowest)
        parts[i] += parts.pop(i + 1)
        del unions[i]
        if i < len(unions):
            unions[i] = rank(parts[i] + parts[i + 1], none)
        if i:
            unions[i - 1] = rank(parts[i - 1] + parts[i], none)
    return [ranks[part] for part in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """merge() by a heap, so that the time stays near the word's length."""
    size = len(word)
    # A part is known by where it starts; after[start] is where the next one does, before[start] where the last one did.
    after, before = list(range(1, size + 2)), list(range(-1, size))
    unions = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(unions)
    while unions:
        _, start, end = heappop(unions)
        middle = after[start]
        if middle < 0 or middle >= size or after[middle] != end:
            continue  # one of its parts has grown or gone since
        after[start], after[middle] = end, -1
        if end < size:
            before[end] = start
        for left, right in ((start, end), (before[start], start)):
            if left >= 0 and right < size and (wider := word[left : after[right]]) in ranks:
                heappush(unions, (ranks[wider], left, after[right]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


class _Words(dict):
    """Word to ids in binary, filled as words are met."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge(word.encode(), self.ranks), "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _words(ranks_path: str) -> _Words:
    return _Words(read_ranks(ranks_path))


@lru_cache(maxsize=2)
def _tokens(ranks_path: str) -> list[bytes]:
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode(text: Column, ranks_path: str) -> Column:
    """The ids of a text."""
    pattern = regex.compile(WORD_PATTERN)

    def ids_of(texts: pa.Array) -> pa.Array:
        ids = _words(ranks_path).__getitem__
        return pa.array([b"".join(map(ids, pattern.findall(t.as_py() or ""))) for t in texts], pa.binary())

    return F.arrow_udf(ids_of, "binary")(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that ids stand for: the tokens' own, one after another."""

    def bytes_of(rows: pa.Array) -> pa.Array:
        token = _tokens(ranks_path).__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(r.as_py(), "<u4").tolist())) for r in rows], pa.binary())

    return F.arrow_udf(bytes_of, "binary")(ids)
