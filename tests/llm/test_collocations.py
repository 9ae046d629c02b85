"""Phrase mining against plain counting, on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from wallet_flows.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(docs, least, top):
    counts, total = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        scored = []
        wanted = {p for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p in wanted:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], f[p])
        for p in wanted:
            if 100 * around[p] < 80 * f[p]:
                score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def made_up(n):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["É", "x-y", "\x00", "A"]
    rows = []
    for _ in range(n):
        text = []
        for _ in range(pick.randrange(30)):
            text.append(pick.choices(["new york city", "of the", *words], weights=[9, 9] + [60 / (i + 1) for i in range(len(words))])[0])
            text.append(pick.choice([" ", " ", " ", "\t", ". ", ",", "\n"]))
        rows.append((pick.choice(["en", "en", "de", None]), "".join(text)))
    return rows


# A small sample misses frequent phrases, so that further passes are needed.
@pytest.mark.parametrize("sampled, at_once", [(10_000, 1 << 20), (1, 50), (30, 50)])
def test_equals_plain_counting(spark, monkeypatch, sampled, at_once):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", at_once)
    docs = made_up(400) + [("en", None), ("en", ""), ("fr", " . "), ("en", "again and again " * 200)] + [("de", "a copy of it")] * 40
    frame = spark.createDataFrame([(a, b, 1) for a, b in docs], "lang string, text string, words int").repartition(3)
    found = collocations.collocations(frame, least=8, top=60, sampled_docs=sampled)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain(docs, 8, 60)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
