"""Ranked search against a full computation of all scores, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from bibliostat.llm import search as searching
from bibliostat.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS, ITEMS = "doc_id long, text string, score string, rank int", "item_id string, text string, doc_id int"


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def made_tables(seed: int = 5, n: int = 1500):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdÉß", k=pick.randint(1, 5))) for _ in range(300)]
    rare_last = [1 / (i + 1) for i in range(300)]
    text = lambda k: pick.choice([" ", "\n", "_", "."]).join(pick.choices(vocabulary, rare_last, k=k))
    docs = [(i, text(int(pick.paretovariate(0.9) * 5) % 3000), "x", 1) for i in range(n)]
    docs += [(n + i, docs[3][1], "x", 1) for i in range(80)] + [(5000, None, "x", 1), (5001, " ", "x", 1), (None, text(9), "x", 1)]
    docs += [(5002, "a " * 70_000, "x", 1)]
    items = [(f"i{i}", text(pick.randint(1, 30)), 0) for i in range(40)]
    return docs, items + [("i0", "zebra a", 0), ("none", None, 0), ("blank", "?!", 0), ("unknown", "zebra", 0), (None, "b c", 0)]


def brute_force(docs, items, top):
    counts = {d: Counter(terms(t)) for d, t, *_ in docs if d is not None and terms(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    asked = defaultdict(set)
    for item, text, _ in items:
        asked[item] |= set(terms(text))
    found = []
    for item, wanted in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in wanted}
        scores = {d: sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * n // total))) for t, w in weights.items())
                  for d, c in counts.items()}
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("shard_docs, block, top", [(16_384, 256, 50), (200, 16, 5), (7, 4, 50)])
def test_equals_full_scoring(spark, monkeypatch, shard_docs, block, top):
    monkeypatch.setattr(searching, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(searching, "BLOCK", block)
    docs, items = made_tables()
    found = search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), top)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, top)


def test_blocks_are_left_out_by_their_maxima(monkeypatch):
    """A task that knows good documents unpacks few postings of the frequent terms."""
    docs, _ = made_tables()
    texts = [t for _, t, *_ in docs]
    numbers = {t.encode(): i for i, t in enumerate(sorted({t for x in texts for t in terms(x)}), 1)}
    row = searching._index_shard(list(range(len(texts))), texts, numbers)
    weights = searching.np.arange(len(numbers) + 1)[::-1] % 97 + 1
    shard = searching.Shard(row, lambda lengths: 50 + lengths, weights)
    unpacked = []
    scores = searching.Shard.scores
    monkeypatch.setattr(searching.Shard, "scores", lambda self, term, blocks: unpacked.append(len(blocks)) or scores(self, term, blocks))
    query, nothing = list(range(1, 40)), searching.np.zeros(0, dtype=int)
    best = searching.search_shard(shard, query, (nothing, nothing), 5)
    cold = sum(unpacked)
    unpacked.clear()
    better = (searching.np.full(5, best[0][0] + 1), best[1] + 10_000)
    assert searching.search_shard(shard, query, better, 5)[1].min() >= 10_000
    assert sum(unpacked) < cold


def test_batches_of_queries(spark, monkeypatch):
    docs, items = made_tables(n=100)
    monkeypatch.setattr(searching, "BATCH", 20)
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 3)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 3)


def test_empty_tables(spark):
    docs, items = made_tables(n=10)
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert search(no_docs, spark.createDataFrame(items, ITEMS)).collect() == []
    assert search(spark.createDataFrame(docs, DOCS), no_items).collect() == []
    assert search(spark.createDataFrame(docs, DOCS), spark.createDataFrame([("x", "!", 0)], ITEMS)).collect() == []
