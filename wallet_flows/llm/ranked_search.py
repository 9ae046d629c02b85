"""Ranks all documents for each of a set of items by the terms that they share, through a tree of term vectors.

A document is reduced to the items' terms: which of them it has and how often. A task keeps blocks of these vectors in
a tree in which documents share a path as long as they share their terms, the most frequent terms first. Every node
knows how often each term occurs at most below it, and the least length factor there; this bounds the score of every
document below. For each item the tree is searched depth first, the most promising branch first, and a branch is left
as soon as it cannot reach the item's k-th best document so far. The tasks' best documents are then ranked together.

Score: a term weighs floor(1000 * ln((2N + 2) / (2 df + 1))), of N documents with terms and df that hold it. A document's
length factor m is 10 + 90 n N div L, of its n terms and L in all. Each of the item's terms, tf times in the document, adds
its weight times (10^9 tf div (1000 tf + 8 m)). All but the logarithm is in 64-bit integers.

Cases: terms are runs of letters and digits, and of all characters beyond ASCII; only A-Z are lower-cased. Texts that are
null or have no terms are never found and do not count. Only scores above 0 are ranked; equal scores go by ascending id, null
ids last. Repeated documents and repeated items each count for themselves. Other columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.storage import materialize

# Items that are searched in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 500
# Documents whose vectors make one tree, and documents in a leaf of it.
TREE_DOCS, LEAF_DOCS = 8192, 64
NO_ID = np.iinfo(np.int64).max

# Lower-cases A-Z and puts a blank in place of every other ASCII character that is not a digit or a letter.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class _Tree:
    """The vectors of some documents. Entries are (document, term, times), terms numbered from the most frequent."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, times: np.ndarray, ids: np.ndarray, m: np.ndarray, n_terms: int):
        order = np.lexsort((term, doc))
        doc, term, times = doc[order], term[order], times[order]
        cuts = np.searchsorted(doc, np.arange(len(ids) + 1))
        as_bytes = term.astype(">u4").tobytes()
        paths = [as_bytes[4 * a : 4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        # Sorted paths lie in the order of the tree's leaves.
        sorted_docs = sorted(range(len(ids)), key=paths.__getitem__)
        self.paths = [paths[i] for i in sorted_docs]
        self.ids, self.m = ids[sorted_docs], m[sorted_docs]
        sizes = np.diff(cuts)[sorted_docs]
        self.cuts = np.concatenate([[0], np.cumsum(sizes)])
        entry = np.repeat(cuts[:-1][sorted_docs] - self.cuts[:-1], sizes) + np.arange(len(term))
        self.term, times = term[entry], times[entry]
        self.gain = 10**9 * times // (1000 * times + 8 * np.repeat(self.m, sizes))
        self._grow()
        self._bound(times, n_terms)

    def _grow(self) -> None:
        """Nodes as spans of the sorted documents; a node's children come after it."""
        self.spans, self.children = [(0, len(self.paths))], [[]]
        grown = [(0, 0)]
        while grown:
            node, at = grown.pop()
            low, high = self.spans[node]
            if high - low <= LEAF_DOCS:
                continue
            paths = self.paths[low:high]
            if paths[0] == paths[-1]:
                starts = list(range(low, high, LEAF_DOCS))
            else:
                while paths[0][at : at + 4] == paths[-1][at : at + 4]:
                    at += 4  # a stretch of the path that all share
                steps = [path[at : at + 4] for path in paths]
                branches = [0, *(i for i in range(1, len(steps)) if steps[i] != steps[i - 1]), len(steps)]
                starts = [low]
                for begin, end in zip(branches[1:], branches[2:]):
                    # Small branches side by side share a leaf.
                    if low + end - starts[-1] > LEAF_DOCS:
                        starts.append(low + begin)
            for span in zip(starts, [*starts[1:], high]):
                self.children[node].append(len(self.spans))
                grown.append((len(self.spans), at))
                self.spans.append(span)
                self.children.append([])

    def _bound(self, times: np.ndarray, n_terms: int) -> None:
        """What each term adds to a score at most, in the documents below each node."""
        most = np.zeros((len(self.spans), n_terms), np.int64)
        least_m = np.empty(len(self.spans), np.int64)
        for node in reversed(range(len(self.spans))):
            (low, high), below = self.spans[node], self.children[node]
            if below:
                most[node], least_m[node] = most[below].max(axis=0), least_m[below].min()
            else:
                entries = slice(self.cuts[low], self.cuts[high])
                np.maximum.at(most[node], self.term[entries], times[entries])
                least_m[node] = self.m[low:high].min()
        self.most_gain = 10**9 * most // (1000 * most + 8 * least_m[:, None])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Puts what ranks among the k best into best, a heap of scores and negative ids."""
        bounds = (self.most_gain[:, terms] @ weights).tolist()
        weight = np.zeros(self.most_gain.shape[1], np.int64)
        weight[terms] = weights
        least = best[0][0] if len(best) == k else 1
        ahead = [0]
        while ahead:
            node = ahead.pop()
            if bounds[node] < least:
                continue
            if self.children[node]:
                ahead.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            low, high = self.spans[node]
            a, b = self.cuts[low], self.cuts[high]
            scores = np.add.reduceat(weight[self.term[a:b]] * self.gain[a:b], self.cuts[low:high] - a)
            for i in np.flatnonzero(scores >= least).tolist():
                found = (int(scores[i]), -int(self.ids[low + i]))
                if len(best) < k:
                    heappush(best, found)
                else:
                    heappushpop(best, found)
            least = best[0][0] if len(best) == k else 1


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number, and which of the numbered terms it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(times, lists)],
                ["id", "n", "terms", "times"],
            )

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>").filter("n > 0")


def _rank_group(docs: DataFrame, items: list[tuple[object, str | None]], k: int) -> DataFrame:
    """The best documents of some items: item (its place in the list), doc_id and score."""
    item_terms = [sorted(set(terms_of(text))) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*item_terms)))}
    # Written once: the counts and the search read it.
    vectors = materialize(_vectors(docs, numbers))
    n_docs, n_all = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    place = np.empty(len(numbers), np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(numbers))
    wanted = []
    for terms in item_terms:
        number = np.array([numbers[t] for t in terms], np.int64)
        wanted.append((place[number], weights[number]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in wanted]
        for batch in batches:
            for start in range(0, len(batch), TREE_DOCS):
                part = batch.slice(start, TREE_DOCS)
                terms = part.column("terms")
                doc = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                tree = _Tree(
                    doc, place[terms.flatten().to_numpy()], part.column("times").flatten().to_numpy().astype(np.int64),
                    part.column("id").fill_null(NO_ID).to_numpy(), part.column("m").to_numpy(), len(place),
                )
                for (term, weight), heap in zip(wanted, best):
                    if len(term):
                        tree.search(term, weight, heap, k)
        rows = [(i, None if id_ == -NO_ID else -id_, score) for i, heap in enumerate(best) for score, id_ in heap]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = [pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["item", "doc_id", "score"])

    factor = F.expr(f"10 + (90 * n * {n_docs}L) div {n_all or 1}L").alias("m")
    return vectors.filter(F.size("terms") > 0).select("id", factor, "terms", "times").mapInArrow(
        search, "item int, doc_id long, score long"
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Each item's k best documents: item_id, rank from 1, doc_id and score."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    schema = items.select("item_id").schema.add("item", "integer")
    groups = -(-items.count() // ITEMS_AT_ONCE) or 1
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for group in range(groups):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        ranked = _rank_group(docs, some, k).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(row["item_id"], i) for i, row in enumerate(some)], schema)
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
