"""Finds passages that repeat across documents, and cuts all but their first occurrence.

Texts are cut into chunks where the content says so: after a character whose gear hash, a rolling hash of the
last GEAR_CHARS characters, is the smallest of NEAR_CHARS neighbouring ones. An insertion therefore moves only
the cuts around it. From every cut, whole chunks are taken until they hold enough characters, and
the digest of this run is traced to the first document that has it. Runs that lie in the same order and at the same
distances in both documents join into one passage, which is then extended to its exact ends by comparing both
texts. A passage is thus one unbroken piece of the document that it is traced to.

Every passage of ``least_chars`` characters or more is found, whatever surrounds it: it holds at least one run,
since the first cut, the last chunk and the hash's own reach take up less than the rest. Shorter passages
are reported where a run fits into them.

A run's documents are reduced to the first one in partial aggregates before any
shuffle, and the join back may be split where a passage is in very many documents.

Cases: null and empty texts, and those shorter than a run, have none. Copies of a document are
repeated passages from end to end, apart from the copy with the smallest id. A passage that only several
earlier documents have between them gives a row for each, which may overlap. Of texts that repeat themselves without a
break, such as one word over and over, what goes beyond the earlier document's run is no part of the passage. Rows that share
an id are one document; only what all their texts have in common extends a passage. Rows with a null id are not searched.
An empty table has no passages. Columns of other names are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.llm.columns import cut_spans, free_name
from wallet_flows.llm.shingles import mix64, powers_to
from wallet_flows.storage import materialize

# Passages of so many characters are always found.
LEAST_CHARS = 200
# Neighbouring places of which one is a cut, and characters that the gear hash depends on.
NEAR_CHARS = 42
GEAR_CHARS = 16
# Characters compared at each side of a passage before whole texts are: more than a passage can go on beyond its runs.
REACH = 3 * NEAR_CHARS

_CODE = mix64(np.arange(1, 0x110001, dtype=np.uint64))
_GEAR = (_CODE >> np.uint64(48)).astype(np.uint16)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over every window of some width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def gear_hashes(chars: np.ndarray) -> np.ndarray:
    """The gear hash at every character: twice the one before plus the character's own number, in 16 bits."""
    hashes, done = _GEAR[chars], 1
    while done < GEAR_CHARS:
        hashes[done:] += hashes[:-done] << np.uint16(done)
        done *= 2
    return hashes


def cuts(chars: np.ndarray) -> np.ndarray:
    """Where a text, given as code points, is cut into chunks, its start included."""
    hashes, width = gear_hashes(chars), min(NEAR_CHARS, len(chars))
    lowest = np.pad(_slide(hashes, width, np.minimum), width - 1)
    return np.concatenate(([0], np.flatnonzero(_slide(lowest, width, np.maximum) == hashes) + 1))


def chunk_runs(chars: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and digest of the shortest run of whole chunks from each cut that has at least length characters.

    A text of at least that length in which no run ends is a run itself.
    """
    if len(chars) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = cuts(chars)
    if places[-1] < length:
        places = np.array([0, len(chars)])
    last = np.searchsorted(places, places + length)
    starts, ends = places[last < len(places)], places[last[last < len(places)]]
    up, down = powers_to(len(chars) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODE[chars] * up[: len(chars)], dtype=np.uint64)))
    digests = mix64((sums[ends] - sums[starts]) * down[starts])
    # A run that overlaps an equal one is in text that repeats itself. It is told apart by its
    # place in that text, so that its runs keep their order, and one in NEAR_CHARS characters is enough.
    order = np.argsort(digests, kind="stable")
    at, own = starts[order], digests[order]
    new = np.concatenate(([True], (own[1:] != own[:-1]) | (np.diff(at) > length)))
    if new.all():
        return starts, digests
    place = at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    keep = new | (place // NEAR_CHARS != np.concatenate(([0], place[:-1])) // NEAR_CHARS)
    return at[keep], np.where(place > 0, mix64(own + place.astype(np.uint64) * _ODD), own)[keep]


RUNS = "digest long, doc_id long, start int"


def _runs_of(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(held: list[tuple]) -> pa.RecordBatch:
        kinds = {"digest": pa.int64(), "doc_id": pa.int64(), "start": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), k) for c, k in zip(zip(*held), kinds.values())], list(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                chars = np.frombuffer((text.as_py() or "").encode("utf-32-le"), np.uint32)
                starts, digests = chunk_runs(chars, length)
                if len(starts):
                    held.append((digests.view(np.int64), np.full(len(starts), doc_id), starts))
                    size += len(chars)
                if size > 8 << 20:
                    yield rows(held)
                    held, size = [], 0
            if held:
                yield rows(held)

    return run


def common_start(a: str, b: str) -> int:
    """How many characters two strings have in common from their start."""
    most, low, step = min(len(a), len(b)), 0, 16
    while low < most and a[low : min(low + step, most)] == b[low : min(low + step, most)]:
        low, step = low + step, step * 2
    low = min(low, most)
    while step:
        if low + step <= most and a[low : low + step] == b[low : low + step]:
            low += step
        step //= 2
    return low


def _common_starts(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([common_start(*pair) for pair in zip(a.to_pylist(), b.to_pylist())], pa.int32())


def _joined(spans: DataFrame) -> DataFrame:
    """spans (doc_id, first_doc_id, shift, start, end, more) with those that touch, at the same shift, made one."""
    same = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (
        spans.withColumn("apart", apart.cast("int"))
        .withColumn("part", F.sum("apart").over(same))
        .groupBy("doc_id", "first_doc_id", "shift", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("more").alias("more"))
        .drop("part")
    )


def _extended(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """spans moved out by up to REACH characters a side, as far as both documents agree; ``more`` if that may not be all."""
    spans = spans.withColumns({"first_start": F.col("start") - F.col("shift"), "first_end": F.col("end") - F.col("shift")})
    places = spans.select("doc_id", "start", "end").union(spans.select("first_doc_id", "first_start", "first_end")).distinct()
    reach = F.least("start", F.lit(REACH))
    around = (
        texts.join(places, "doc_id")
        .select(
            "doc_id", "start", "end",
            F.reverse(F.substring("text", F.col("start") - reach + 1, reach)).alias("before"),
            F.substring("text", F.col("end") + 1, F.lit(REACH)).alias("after"),
        )
        .groupBy("doc_id", "start", "end")
        # Rows that share an id may have different texts; then the passage stays as it is.
        .agg(*[F.when(F.min(c) == F.max(c), F.min(c)).otherwise("").alias(c) for c in ("before", "after")])
    )
    around = materialize(around)
    shared = F.arrow_udf(_common_starts, "int")
    first = around.toDF("first_doc_id", "first_start", "first_end", "first_before", "first_after")
    compared = (
        spans.join(around, ["doc_id", "start", "end"])
        .join(first, ["first_doc_id", "first_start", "first_end"])
        .withColumns({"left": shared("before", "first_before"), "right": shared("after", "first_after")})
    )
    return compared.select(
        "doc_id",
        "first_doc_id",
        "shift",
        (F.col("start") - F.col("left")).alias("start"),
        (F.col("end") + F.col("right")).alias("end"),
        ((F.col("left") == REACH) | (F.col("right") == REACH)).alias("more"),
    )


SPANS = "array<struct<start:int,end:int,shift:int>>"


def _to_full_length(texts: pa.Array, firsts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's spans moved out as far as it agrees with the earlier text; spans within a longer one are left out."""
    out = []
    for text, first, own in zip(texts, firsts, spans):
        text, first, found = text.as_py() or "", first.as_py() or "", []
        reached = 0
        for span in own.as_py():
            start, end, shift = span["start"], span["end"], span["shift"]
            if end <= reached:
                continue
            end += common_start(text[end:], first[end - shift :])
            start -= common_start(text[:start][::-1], first[: start - shift][::-1])
            found.append({"start": start, "end": end, "shift": shift})
            reached = max(reached, end)
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("shift", pa.int32())])))


def _fully_extended(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """spans that go on beyond REACH, compared over both whole texts: one row for each pair of documents.

    Such a passage is one that the first holders of its runs have only parts of.
    """
    pairs = materialize(spans.groupBy("doc_id", "first_doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "shift"))).alias("spans")))
    first = texts.toDF("first_doc_id", "first_text")
    grow = F.arrow_udf(_to_full_length, SPANS)
    return (
        pairs.join(texts, "doc_id")
        .join(first, "first_doc_id")
        .select("doc_id", "first_doc_id", F.explode(grow("text", "first_text", "spans")).alias("span"))
        .select("doc_id", "first_doc_id", "span.*")
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per passage that an earlier document has too: (doc_id, start, end, first_doc_id), in characters.

    ``first_doc_id`` is an earlier document that has the whole passage in one piece.
    """
    run_chars = least_chars - 2 * NEAR_CHARS - GEAR_CHARS
    if run_chars < NEAR_CHARS:
        raise ValueError(f"least_chars must be at least {3 * NEAR_CHARS + GEAR_CHARS}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    runs = texts.mapInArrow(_runs_of(run_chars), RUNS)
    firsts = (
        runs.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.min_by("start", "doc_id").alias("first_start"))
        .filter("first_doc_id < last")
        .drop("last")
    )
    repeats = runs.join(firsts, "digest").filter("doc_id > first_doc_id")
    # What a run has beyond run_chars is found again by comparing the texts.
    spans = repeats.select(
        "doc_id", "first_doc_id", (F.col("start") - F.col("first_start")).alias("shift"), "start",
        (F.col("start") + run_chars).alias("end"), F.lit(False).alias("more"),
    )
    near = materialize(_extended(texts, materialize(_joined(spans))))
    found = near.filter("not more").drop("more").unionByName(_fully_extended(texts, near.filter("more")))
    # A passage within another one of its document says nothing new.
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        found.withColumn("reached", F.max("end").over(before))
        .filter("reached is null or end > reached")
        .select("doc_id", "start", "end", "first_doc_id")
    )


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with the passages cut from their texts; other columns stay as they are."""
    key, found = free_name(docs, "_doc"), free_name(docs, "_spans")
    spans = passages.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(found))
    joined = docs.join(spans, F.col(id_col) == F.col(key), "left")
    text = F.col(text_col)
    return joined.withColumn(text_col, F.when(F.col(found).isNull(), text).otherwise(cut_spans(text, F.col(found)))).drop(key, found)
