"""Token ids of a corpus in binary record files, with an index for reading them in any order.

A folder of records holds ``data``, files of framed records in the order of the
document ids, and ``index``, a Parquet table with each record's file, offset and
size. A record is

    length of the payload        8 bytes
    masked CRC-32 of the length  4 bytes
    payload                      1 byte with the bytes per id, 1 byte that is 1 if there is a document id,
                                 8 bytes with that id, then the token ids
    masked CRC-32 of the payload 4 bytes
    newline                      1 byte

with all numbers little-endian. Spark's own writer commits the files, so a failed or
repeated task leaves no partial or double records, on any file system Spark knows.

Cases: a null or empty text is its end token alone. Null document ids come first.
Rows with the same id keep all their records, in the order of their texts' hashes. An
empty table gives a folder without records. Other columns are not read.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 2
# Characters of text per data file: about 8 MB of records, which one task reads whole.
SHARD_CHARS = 10_000_000
# Bytes of records sent to Spark at once.
BATCH_BYTES = 8 << 20

RECORDS = "shard int, record long, doc_id long, start long, n_tokens long, offset long, size long, ids binary"


class DamagedRecord(ValueError):
    """A record whose checksum or length does not hold."""


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data holding checksums stays a good one."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record, without the closing newline."""
    payload = struct.pack("<BBq", ids.dtype.itemsize, doc_id is not None, doc_id or 0) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_record(data, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and size of the record at an offset of a file's bytes."""
    length = bytes(data[offset : offset + 8])
    if len(length) < 8 or struct.unpack_from("<I", data, offset + 8)[0] != masked_crc(length):
        raise DamagedRecord(f"damaged length at byte {offset}")
    n = struct.unpack("<Q", length)[0]
    payload = data[offset + 12 : offset + 12 + n]
    if len(payload) < n or struct.unpack_from("<I", data, offset + 12 + n)[0] != masked_crc(payload):
        raise DamagedRecord(f"damaged payload at byte {offset}")
    width, known, doc_id = struct.unpack_from("<BBq", payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=10), n + 17


class WordTokenizer:
    """A lower-casing tokenizer that drops white space.

    Texts of Latin letters, digits and ASCII signs are split here by the tokenizer's own pattern and
    merged by its vocabulary in ``tiktoken``, which gives the same ids faster; all other texts go
    through the whole tokenizer.
    """

    USUAL = re.compile(r"[\t-\r -~ß-öø-ÿ]*")
    SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
    WORD_END = "</w>"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # The vocabulary spells a printable byte as its Latin-1 character and the others as U+0100 onwards.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [k for k in range(256) if k not in plain]
        byte_of = {chr(k): k for k in plain} | {chr(256 + n): k for n, k in enumerate(others)}
        # No word holds a space, so one marks its end.
        ranks = {}
        for token, number in self.tokenizer.get_vocab(False).items():
            word = token.removesuffix(self.WORD_END)
            ranks[bytes(byte_of[c] for c in word) + (b" " if word != token else b"")] = number
        self.merge = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        lower = text.lower()
        if not self.USUAL.fullmatch(lower):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)
        words = " ".join([*self.SPLIT.findall(lower), ""])
        return self.merge.encode_to_numpy(words, disallowed_special=()).astype(self.kind)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_chars: int = SHARD_CHARS,
) -> None:
    """Tokenize docs and write them, in ascending order of their ids, to a new folder."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], tokenizer.kind)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                out = [
                    frame(i, np.concatenate([tokenizer.encode(text or ""), end]))
                    for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    order = ["id", F.xxhash64("text")]
    (
        docs.repartitionByRange(max(1, -(-chars // shard_chars)), *order)
        .sortWithinPartitions(*order)
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\n")
        .option("compression", "none")
        .text(f"{path}/data")
    )
    read_records(docs.sparkSession, path).drop("ids").write.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder, checked: its place, the tokens before it in its file (``start``) and its ids."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int32(), *[pa.int64()] * 6, pa.binary()]
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer() or b"")
                offset = start = record = held = 0
                rows: list[tuple] = []
                while offset < len(data):
                    doc_id, ids, size = read_record(data, offset)
                    rows.append((shard, record, doc_id, start, len(ids), offset, size, ids.astype("<u4").tobytes()))
                    record, start, offset, held = record + 1, start + len(ids), offset + size, held + 4 * len(ids)
                    if held > BATCH_BYTES or offset >= len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data")
    shard = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return files.select(shard.alias("shard"), "content").mapInArrow(parse, RECORDS)


def with_corpus_start(records: DataFrame, index: DataFrame) -> DataFrame:
    """records with ``start`` counted over the whole corpus instead of their file."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("_tokens"))  # a row per file
    before = F.sum("_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))
    return records.join(bases, "shard").withColumn("start", F.col("start") + F.col("_before")).drop("_before")
