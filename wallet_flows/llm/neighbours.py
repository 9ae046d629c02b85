"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into its leaf. A query
walks the tree best bin first: a priority queue holds the branches not yet taken, the
nearest centre comes next, and leaves are visited until a number that is widened until
sample queries reach the wanted recall. A walk whose leaves hold too few vectors for an answer goes on. Spark then brings each query to its leaves and scores
it there in double precision.

Of equal vectors only the few smallest ids can be among the nearest, so the others
leave the index first, and equal queries are searched once: a vector that fills a third
of the table costs no more than another. Large leaves are searched in blocks.

Cases: vectors that are null, zero, or hold null or non-finite components take no part, nor
do those of another dimension than most. Ties go to the smaller id. A query never finds its own id.
An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.llm.columns import sample_rows
from wallet_flows.storage import materialize

# Vectors on which the tree is fitted, and those of them that serve as sample queries.
SAMPLE, SAMPLE_QUERIES = 20_000, 200
BRANCHES, LEAF_SAMPLE = 8, 64
RECALL = 0.97
BLOCK_VECTORS = 5_000


class Tree:
    """Centres of the nodes, their children, and the leaves' numbers."""

    def __init__(self, vectors: np.ndarray, branches: int = BRANCHES, leaf_size: int = LEAF_SAMPLE):
        self.centres: list[np.ndarray] = [vectors.mean(axis=0)]
        self.children: list[np.ndarray] = [np.zeros(0, int)]
        self.visits = 1
        self.held: dict[int, int] = {}  # indexed vectors by leaf
        rng, waiting = np.random.default_rng(8), [(0, vectors)]
        while waiting:
            node, own = waiting.pop()
            if len(own) <= leaf_size:
                continue
            centres = own[rng.choice(len(own), branches, replace=False)]
            for _ in range(10):
                nearest = (own @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                centres = np.array([own[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
            nearest = (own @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            groups = [k for k in range(branches) if (nearest == k).any()]
            if len(groups) < 2:
                continue  # equal vectors
            self.children[node] = np.arange(len(self.centres), len(self.centres) + len(groups))
            for k in groups:
                waiting.append((len(self.centres), own[nearest == k]))
                self.centres.append(centres[k])
                self.children.append(np.zeros(0, int))
        self.table = np.array(self.centres)

    def leaves(self, vector: np.ndarray, least: int = 0) -> list[int]:
        """The first leaves of a best-bin-first walk, and more until they hold at least so many vectors."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < self.visits or held < least):
            _, node = heapq.heappop(queue)
            own = self.children[node]
            if not len(own):
                found.append(node)
                held += self.held.get(node, 0)
                continue
            for child, distance in zip(own.tolist(), ((self.table[own] - vector) ** 2).sum(axis=1).tolist()):
                heapq.heappush(queue, (distance, child))
        return found

    def leaf(self, vector: np.ndarray) -> int:
        """The leaf that a vector belongs to."""
        node = 0
        while len(self.children[node]):
            own = self.children[node]
            node = int(own[((self.table[own] - vector) ** 2).sum(axis=1).argmin()])
        return node

    def calibrate(self, vectors: np.ndarray, k: int, recall: float) -> None:
        """Widen the visits until sample queries find the wanted share of their nearest sample vectors."""
        home = np.array([self.leaf(v) for v in vectors])
        queries = vectors[:SAMPLE_QUERIES]
        nearest = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, : k + 1]
        n_leaves = sum(not len(c) for c in self.children)
        while self.visits < n_leaves:
            hits = sum(np.isin(home[near], self.leaves(q)).sum() for q, near in zip(queries, nearest))
            if hits >= recall * nearest.size:
                return
            self.visits += max(1, self.visits // 4)


def _units(vectors: pa.Array) -> np.ndarray:
    table = np.array(vectors.to_pylist(), float).reshape(len(vectors), -1)
    return table / np.sqrt((table**2).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can be compared, in double precision."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0))


def nearest(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The k nearest vectors found for each query: (query_id, rank, id, score). is_query is a condition on the column ``id``."""
    rows = materialize(usable(vectors, id_col, vector_col).distinct())
    # A query may find itself, so one more than k is looked for.
    copies = Window.partitionBy("vector").orderBy("id")
    index = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    sample = sample_rows(index, SAMPLE, "id").select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    units = _units(sample)
    tree = Tree(units)
    tree.calibrate(units, k, recall)

    leaf = F.arrow_udf(lambda v: pa.array([tree.leaf(x) for x in _units(v)], pa.int32()), "int")
    placed = materialize(index.withColumn("leaf", leaf("vector")))
    # A row per leaf. Without the hint Spark broadcasts the queries instead, with a copy of the vector for each leaf that they visit.
    sizes = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")))
    tree.held = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}
    leaves = F.arrow_udf(lambda v: pa.array([tree.leaves(x, k + 1) for x in _units(v)], pa.list_(pa.int32())), "array<int>")
    queries = rows.filter(is_query)
    searches = materialize(queries.groupBy("vector").agg(F.min("id").alias("search"), F.collect_list("id").alias("ids")))
    sent = searches.select("search", "vector", F.explode(leaves("vector")).alias("leaf")).join(sizes, "leaf")
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    stored = placed.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, table = held["id"].to_numpy(), np.array(held["vector"].to_pylist(), float)
        found: list[tuple[int, int, float]] = []
        if len(ids):
            norms = np.sqrt((table**2).sum(axis=1))
            for search, vector in zip(asked["search"].to_pylist(), asked["vector"].to_pylist()):
                vector = np.array(vector)
                # Row by row, so that equal vectors have equal scores.
                scores = (table * vector).sum(axis=1) / (norms * np.sqrt((vector**2).sum()))
                best = np.lexsort((ids, -scores))[: k + 1]
                found += [(search, int(ids[i]), float(scores[i])) for i in best]
        a, b, c = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64())], ["search", "id", "score"])

    keys = ["leaf", "block"]
    scored = sent.select(*keys, "search", "vector").groupBy(*keys).cogroup(stored.select(*keys, "id", "vector").groupBy(*keys)).applyInArrow(score, "search long, id long, score double")
    order = [F.desc("score"), "id"]
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order))).filter(F.col("rank") <= k + 1)
    lists = best.groupBy("search").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    # Each query takes the list of its vector, without itself.
    own = searches.select("search", F.explode("ids").alias("query_id")).join(lists.hint("merge"), "search")
    near = own.select("query_id", F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k).alias("near"))
    return near.select("query_id", F.posexplode("near").alias("at", "x")).select("query_id", (F.col("at") + 1).alias("rank"), "x.id", "x.score")
