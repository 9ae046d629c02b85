"""Packs tokenized documents into fixed-length training sequences, similar documents side by side.

Each document becomes a vector of hashed byte-pair frequencies, projected to four
dimensions; its place on a Hilbert curve through them is the sort key. Spark
range-partitions the texts by that key, and each partition is tokenized and cut
along the curve into sequences of exactly ``length`` tokens. What is left at the end
of a partition is cut into shorter sequences whose lengths are powers of two, which
need no padding either.

A document's tokens are cut wherever a sequence is full; every token lies in exactly
one piece. A partition's sequences depend only on its sorted rows, so a task that
runs again gives the same ones.

Cases: a null or empty text is its end token alone. Copies are neighbours; ties on the
curve go by id, so a large group of copies spreads over partitions. A null id
stays null. An empty table gives no pieces. Other columns are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 2048
END_ID = 1
HASHED = 1024
DIMENSIONS, BITS = 4, 15
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that one Arrow batch of results may stand for, in tokens.
BATCH_TOKENS = 1 << 20

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of points (n x d integers below 2**bits)."""
    x = points.astype(np.int64).T.copy()
    d = len(x)
    # Undo the rotations and reflections of each level, from the coarsest to the finest.
    for level in range(bits - 1, 0, -1):
        q = np.int64(1) << level
        low = q - 1
        for i in range(d):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, d):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        q = np.int64(1) << level
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(d):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    """Orthonormal directions, the same in every process."""
    return np.linalg.qr(np.random.default_rng(20).standard_normal((HASHED, DIMENSIONS)))[0]


def text_keys(texts: pa.Array) -> pa.Array:
    """The Hilbert key of each text; null and empty texts have key 0."""
    vectors = np.zeros((len(texts), HASHED), np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.as_buffer() or b"", np.uint8).astype(np.int32) if text.is_valid else ()
        if len(raw) > 1:
            pairs = np.bincount((raw[:-1] * 167 + raw[1:]) & (HASHED - 1), minlength=HASHED)
            vectors[i] = np.sqrt(pairs / (len(raw) - 1))
    # Unit vectors have coordinates from -1 to 1.
    points = ((vectors @ _projection() + 1) * (1 << (BITS - 1))).clip(0, (1 << BITS) - 1)
    keys = hilbert_key(points)
    keys[~vectors.any(axis=1)] = 0
    return pa.array(keys, pa.int64())


def curve_key(text: Column) -> Column:
    return F.arrow_udf(text_keys, "long")(text)


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_path: str):
    """Byte-level BPE from a file of ranks; special tokens' names in a text are ordinary text."""
    import tiktoken

    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Sequences:
    """Cuts a stream of documents into sequences; rows are those of PIECES."""

    def __init__(self, first_id: int, length: int):
        self.next_id, self.length = first_id, length
        self.open: list[tuple] = []  # pieces of the sequence not yet full
        self.fill = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.length - self.fill]
            self.open.append((doc_id, start, part, len(ids)))
            start, self.fill = start + len(part), self.fill + len(part)
            if self.fill == self.length:
                self._close(self.length)

    def _close(self, size: int) -> None:
        """Emit one sequence of the first size open tokens; the rest stays open."""
        offset, rest = 0, []
        for doc_id, start, part, total in self.open:
            here = part[: size - offset]
            if len(here):
                self.rows.append((doc_id, start, len(here), here.tobytes(), total, self.next_id, offset))
                offset += len(here)
            if len(here) < len(part):
                rest.append((doc_id, start + len(here), part[len(here) :], total))
        self.open, self.fill, self.next_id = rest, self.fill - size, self.next_id + 1

    def finish(self) -> None:
        while self.fill:
            self._close(1 << (self.fill.bit_length() - 1))

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack(
    docs: DataFrame,
    ranks_path: str,
    length: int = LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    first_by: list[Column] | None = None,
) -> DataFrame:
    """Pieces of documents in sequences: the columns of PIECES, ``ids`` as little-endian unsigned 32-bit integers.

    Sequences never mix partitions, so ``sequence_id`` is unique but has gaps. ``first_by`` are
    columns that order the documents before the curve does.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_tokenizer(ranks_path)
        out = _Sequences(TaskContext.get().partitionId() << 33, length)
        last, ids, waiting = None, np.array([end_id], "<u4"), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if text != last:  # copies follow one another
                    last = text
                    ids = np.append(encoding.encode_to_numpy(text, disallowed_special=()), end_id).astype("<u4")
                out.add(doc_id, ids)
                waiting += len(ids)
                if waiting > BATCH_TOKENS:
                    yield out.take()
                    waiting = 0
        out.finish()
        yield out.take()

    first = [c.alias(f"_first{i}") for i, c in enumerate(first_by or [])]
    keyed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), curve_key(F.col(text_col)).alias("_key"), *first
    )
    order = [f"_first{i}" for i in range(len(first))] + ["_key", "doc_id"]
    return (
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(cut, PIECES)
    )
