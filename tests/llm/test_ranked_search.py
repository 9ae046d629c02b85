"""Ranked search against a plain scoring of every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from wallet_flows.llm import ranked_search
from wallet_flows.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_all = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_all
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, i is None, i))
        rows += [(item, r, i, -score) for r, (score, _, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def made_up(seed, n):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "漢字", "Aa", "a-b", "9"]
    return [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=pick.randrange(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("items_at_once", [500, 5])
def test_ranks_as_a_plain_scoring_does(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    texts = made_up(1, 150) + ["the same copy w1"] * 30 + [None, "", " .,; ", "w1 " * 3000]
    docs = list(enumerate(texts)) + [(None, "w2 w3 w3"), (7, "w2 w3 w3")]
    items = list(enumerate(made_up(2, 8) + [None, "", "unknown", "copy"]))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, terms int").repartition(3)
    found = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 5))


def test_small_leaves_and_trees_rank_alike(monkeypatch):
    """Searches one block of vectors directly with many small leaves."""
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 2)
    pick = np.random.default_rng(4)
    doc = np.repeat(np.arange(300), 6)
    term = np.concatenate([np.sort(pick.choice(12, 6, replace=False)) for _ in range(300)])
    times, m = pick.integers(1, 5, len(doc)), pick.integers(10, 200, 300)
    tree = ranked_search._Tree(doc, term, times, np.arange(300), m, 12)
    terms_, weights = np.array([0, 3, 11]), np.array([5, 70, 900])
    best = []
    tree.search(terms_, weights, best, 10)
    weight = np.zeros(12, np.int64)
    weight[terms_] = weights
    scores = np.bincount(doc, weight[term] * (10**9 * times // (1000 * times + 8 * m[doc]))).astype(int)
    assert sorted(best, reverse=True) == sorted(zip(scores.tolist(), (-np.arange(300)).tolist()), reverse=True)[:10]


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs, items).collect() == []
    assert rank_documents(items.toDF("doc_id", "text"), items.limit(0)).collect() == []
