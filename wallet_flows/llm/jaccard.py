"""Links documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Two linked documents of n shingles or more share at least T = ceil(n * threshold) of
them, so this is a search for documents that occur in T of a document's inverted
lists. Spark builds the lists in hash partitions, in three steps:

1. Lists of one document are dropped. A document with fewer than T shingles left
   has no partner; in ordinary text that removes almost all of them.
2. The others keep their shortest lists, one more than they can miss, since a partner
   occurs in at least one of those. Documents that meet there form blocks.
3. Within a block each document is searched for by DivideSkip: its short lists are
   merged and counted, and only documents found often enough there are looked up in
   the long lists by binary search, until the required overlap is reached or out of reach.

The result is exact; hashes of 53 bits or more stand for shingles and 64-bit digests for
equal sets. Documents with equal sets are one node throughout, however many there are.
In a block, documents linked to its best-connected member need no search of their own,
so a large group of near copies costs one comparison each. No task holds more than a
bounded number of shingles of a block: larger blocks are searched in pairs of chunks.

Cases: a text with fewer words than a shingle has its word sequence as its one shingle; null,
empty and blank texts have none and are linked with nothing. Null ids never name a component.
Rows that repeat an id count as one document's copies. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.graph import connected_components
from wallet_flows.llm.shingles import mix64, shingle_sets
from wallet_flows.storage import materialize

WORDS = 5
MIN_PERCENT = 80
# Shingles per hash partition and per chunk of a block.
PART_SHINGLES = 2_000_000
CHUNK_SHINGLES = 2_000_000
# Documents whose shingles are dealt out together.
SLICE_DOCS = 4_096


def digest(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingles."""
    joined = np.bitwise_xor.reduce(mix64(shingles), keepdims=True)
    return int(mix64(joined + np.uint64(len(shingles))).view(np.int64)[0])


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                names.append(digest(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["key", "n", "node"]
            )

    return run


def _dealt(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each part's items."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), order[cuts[p] : cuts[p + 1]]


POSTINGS = "part int, nodes binary, sizes binary, owners binary, low binary, high binary"


def _postings(words: int, parts: int):
    """Rows of POSTINGS: the documents' shingles dealt out by hash, packed per part."""

    def deal(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.uint32)
        all_hashes = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
        part = ((all_hashes >> np.uint64(48)) * np.uint64(parts)) >> np.uint64(16)
        names = np.array(nodes, np.int64)
        rows = []
        for p, at in _dealt(part, parts):
            own, local = np.unique(owners[at], return_inverse=True)
            low = all_hashes[at]
            rows.append(
                (p, names[own].tobytes(), sizes[own].tobytes(), local.astype(np.uint16).tobytes(),
                 low.astype(np.uint32).tobytes(), (low >> np.uint64(32)).astype(np.uint16).tobytes())
            )
        kinds = [pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in POSTINGS.split(", ")]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        total = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                if len(shingles):
                    held[digest(shingles)] = shingles
                    total += len(shingles)
                if len(held) >= SLICE_DOCS or total >= PART_SHINGLES:
                    yield deal(list(held), list(held.values()))
                    held, total = {}, 0
        if held:
            yield deal(list(held), list(held.values()))

    return run


SHARED = "part int, nodes binary, sizes binary, counts binary, hashes binary, lengths binary"


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return starts, np.diff(np.append(starts, len(values)))


def _arrays(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in table[name]]


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0)


def _shared_lists(parts: int):
    """Of one part's inverted lists, those of two or more documents, dealt out by document."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        names, sizes, owners = _arrays(table, "nodes", np.int64), _arrays(table, "sizes", np.uint32), _arrays(table, "owners", np.uint16)
        hashes = _joined(_arrays(table, "low", np.uint32)).astype(np.uint64)
        hashes |= _joined(_arrays(table, "high", np.uint16)).astype(np.uint64) << np.uint64(32)
        order = np.argsort(hashes)
        starts, counts = _runs(hashes[order])
        order = order[np.repeat(counts > 1, counts)]
        hashes = hashes[order]
        nodes = _joined([n[o] for n, o in zip(names, owners)])[order]
        sizes = _joined([s[o] for s, o in zip(sizes, owners)])[order]
        # The same set may have come from several slices.
        order = np.lexsort((nodes, hashes))
        hashes, nodes, sizes = hashes[order], nodes[order], sizes[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (nodes[1:] != nodes[:-1])))[: len(hashes)]
        hashes, nodes, sizes = hashes[new], nodes[new], sizes[new]
        _, counts = _runs(hashes)
        lengths = np.repeat(counts, counts)
        keep = lengths > 1
        hashes, nodes, sizes, lengths = hashes[keep], nodes[keep], sizes[keep], lengths[keep]
        hashes |= np.uint64(key[0].as_py() & 0xFFFF) << np.uint64(48)
        order = np.argsort(nodes, kind="stable")
        hashes, nodes, sizes, lengths = hashes[order], nodes[order], sizes[order], lengths[order]
        rows = []
        for p, at in _dealt(nodes.view(np.uint64) % np.uint64(parts), parts):
            starts, counts = _runs(nodes[at])
            rows.append(
                (p, nodes[at][starts].tobytes(), sizes[at][starts].tobytes(), counts.astype(np.uint32).tobytes(),
                 hashes[at].tobytes(), lengths[at].astype(np.uint32).tobytes())
            )
        kinds = [pa.int32(), *[pa.binary()] * 5]
        columns = list(zip(*rows)) or [()] * 6
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in SHARED.split(", ")])

    return run


CANDIDATES = "node long, n long, shared binary, short array<long>, reach double"


def _candidates(percent: int):
    """Documents with enough shared shingles, with their sorted shared shingles and shortest lists."""

    def run(table: pa.Table) -> pa.Table:
        counts = _joined(_arrays(table, "counts", np.uint32))
        nodes = np.repeat(_joined(_arrays(table, "nodes", np.int64)), counts)
        sizes = np.repeat(_joined(_arrays(table, "sizes", np.uint32)), counts)
        hashes, lengths = _joined(_arrays(table, "hashes", np.uint64)), _joined(_arrays(table, "lengths", np.uint32))
        order = np.argsort(nodes, kind="stable")
        starts, counts = _runs(nodes[order])
        rows = []
        for start, count in zip(starts, counts):
            at = order[start : start + count]
            n = int(sizes[at[0]])
            spare = count - -(-n * percent // 100)
            if spare >= 0:
                rarest = np.lexsort((hashes[at], lengths[at]))[: spare + 1]
                short = hashes[at][rarest].view(np.int64)
                rows.append((int(nodes[at[0]]), n, np.sort(hashes[at]).tobytes(), short, float(lengths[at].sum()) / n))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.float64()]
        columns = list(zip(*rows)) or [()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in CANDIDATES.split(", ")])

    return run


def alike(common, n, m, percent: int):
    """Whether sets of n and m shingles with common ones in both reach the similarity."""
    return 100 * common >= percent * (n + m - common)


def _linked_to(percent: int):
    def run(n: pa.Array, shared: pa.Array, m: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, x, b, y in zip(n.to_pylist(), shared, m.to_pylist(), other):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            out.append(alike(len(np.intersect1d(x, y, assume_unique=True)), a, b, percent))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(run, "boolean")


def divide_skip(query: np.ndarray, n: int, lists: dict[int, np.ndarray], sizes: np.ndarray, percent: int, wanted) -> np.ndarray:
    """Documents (numbers into sizes) that reach the similarity with a query of n shingles.

    lists holds each shingle's sorted documents. Only documents for which wanted(documents)
    is true are looked up in the long lists.
    """
    least = -(-n * percent // 100)
    found = sorted((lists[h] for h in query.tolist() if h in lists), key=len)
    n_long = min(len(found), least - 1)
    short, long = found[: len(found) - n_long], found[len(found) - n_long :]
    if not short:
        return np.zeros(0, np.int64)
    docs, counts = np.unique(np.concatenate(short), return_counts=True)
    keep = (counts >= least - n_long) & wanted(docs)
    docs, counts = docs[keep], counts[keep]
    m = sizes[docs]
    needed = np.maximum(-(-(percent * (n + m)) // (100 + percent)), 1)
    for k, own in enumerate(long):
        keep = counts + (len(long) - k) >= needed
        docs, counts, needed = docs[keep], counts[keep], needed[keep]
        if not len(docs):
            break
        at = np.searchsorted(own, docs)
        counts = counts + (own[np.minimum(at, len(own) - 1)] == docs)
    return docs[alike(counts, n, sizes[docs], percent)]


def _search(percent: int):
    """Links found in one task between the open documents and all documents of its chunks; links already implied are left out."""

    def run(table: pa.Table) -> pa.Table:
        nodes, sizes = table["node"].to_numpy(), table["n"].to_numpy()
        is_query, is_indexed = table["is_query"].to_numpy(), table["is_indexed"].to_numpy()
        settled = ~table["open"].to_numpy()
        sets = _arrays(table, "shared", np.uint64)
        group = np.arange(len(nodes))
        if settled.any():
            group[settled] = np.flatnonzero(settled)[0]
        indexed = np.flatnonzero(is_indexed)
        owners = np.repeat(indexed, [len(sets[i]) for i in indexed])
        hashes = _joined([sets[i] for i in indexed])
        order = np.argsort(hashes, kind="stable")
        starts, counts = _runs(hashes[order])
        lists = {int(hashes[order[s]]): owners[order[s : s + c]] for s, c in zip(starts, counts)}
        links = []
        for q in np.flatnonzero(is_query):
            if (group[indexed] == group[q]).all():
                continue
            for other in divide_skip(sets[q], int(sizes[q]), lists, sizes, percent, lambda docs: group[docs] != group[q]):
                if group[other] != group[q]:
                    links.append((nodes[q], nodes[other]))
                    group[group == group[other]] = group[q]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links(docs: DataFrame, text_col: str, words: int, percent: int, n_shingles: int) -> DataFrame:
    """Enough links (a, b) between different sets to connect everything that is linked."""
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_shingles // PART_SHINGLES))
    candidates = materialize(
        docs.select(text_col)
        .mapInArrow(_postings(words, parts), POSTINGS)
        .groupBy("part")
        .applyInArrow(_shared_lists(parts), SHARED)
        .groupBy("part")
        .applyInArrow(_candidates(percent), CANDIDATES)
    )
    # A document and the smallest one of each of its short lists are in the same block.
    short = candidates.select("node", F.explode("short").alias("hash"))
    first = short.groupBy("hash").agg(F.min("node").alias("first"), F.count("*").alias("k")).filter("k > 1")
    blocks = connected_components(short.join(first, "hash").select(F.col("first").alias("a"), F.col("node").alias("b")))
    members = materialize(
        candidates.drop("short").join(blocks.withColumnRenamed("component", "block"), "node")
    )
    leaders = members.groupBy("block").agg(F.max_by(F.struct("node", "n", "shared"), F.struct("reach", "node")).alias("leader"))
    judged = materialize(
        members.join(leaders, "block").select(
            "block", "node", "n", "shared", F.col("leader.node").alias("leader"),
            (~_linked_to(percent)("n", "shared", "leader.n", "leader.shared")).alias("open"),
        )
    )
    near = judged.filter(~F.col("open") & (F.col("node") != F.col("leader"))).select(F.col("leader").alias("a"), F.col("node").alias("b"))
    # The open documents of a block are searched for among all of its documents, chunk by chunk.
    volumes = judged.groupBy("block").agg(
        F.ceil(F.sum("n") / CHUNK_SHINGLES).alias("chunks"),
        F.ceil(F.sum(F.when(F.col("open"), F.col("n"))) / CHUNK_SHINGLES).alias("open_chunks"),
    )
    busy = judged.join(volumes.filter("open_chunks > 0"), "block")
    chunk = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    row = ["block", "node", "n", "shared", "open"]
    queries = busy.filter("open").select(*row, chunk(F.col("open_chunks")).alias("i"), every(F.col("chunks")).alias("j"), F.lit(True).alias("is_query"))
    indexed = busy.select(*row, every(F.col("open_chunks")).alias("i"), chunk(F.col("chunks")).alias("j"), F.lit(False).alias("is_query"))
    tasks = queries.withColumn("is_indexed", F.lit(False)).unionByName(indexed.withColumn("is_indexed", F.lit(True)))
    return near.union(tasks.groupBy("block", "i", "j").applyInArrow(_search(percent), "a long, b long"))


def _groups(docs: DataFrame, key: Column, text_col: str, words: int, percent: int) -> DataFrame:
    """(key, n, first) per document: ``first`` is the smallest key that links lead to, or null if the text has no words."""
    keyed = docs.select(key.alias("key"), text_col)
    sets = materialize(keyed.mapInArrow(_summaries(words), f"key {keyed.schema['key'].dataType.simpleString()}, n long, node long"))
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = connected_components(_links(docs, text_col, words, percent, total))
    firsts = sets.filter("node is not null").groupBy("node").agg(F.min("key").alias("least"))
    joined = firsts.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("least").alias("first"))
    named = joined.join(smallest, "component").select("node", "first")
    return sets.join(named, "node", "left").select("key", "n", "first")


def similar_groups(
    docs: DataFrame,
    words: int = WORDS,
    min_percent: int = MIN_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    return _groups(docs, F.col(id_col).cast("long"), text_col, words, min_percent).select(
        F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("first", "key").alias("component_id")
    )


def one_per_group(
    docs: DataFrame,
    words: int = WORDS,
    min_percent: int = MIN_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """docs with one document of each group: that with the smallest id, or one without an id if no other is there.

    Groups are of texts, so different texts under one id, or without an id, all stay. Of texts without
    words, only rows that repeat both id and text go.
    """
    row_id = F.col(id_col).cast("long")
    key = F.struct(row_id.isNull().alias("no_id"), F.coalesce(row_id, F.lit(0)).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = _groups(docs, key, text_col, words, min_percent)
    first = groups.filter(F.coalesce("first", "key") == F.col("key")).select(F.col("key").alias("_first")).distinct()
    kept = docs.select(F.struct("*").alias("row"), key.alias("key")).join(first, F.col("key") == F.col("_first"), "left_semi")
    return kept.groupBy("key").agg(F.first("row").alias("row")).select("row.*")
