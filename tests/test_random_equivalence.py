"""Seeded random tables: the optimised plans equal plain-Python brute force.

All names, DOIs and tokens are generated for the test.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from bibliostat.operators import pairs, references
from bibliostat.operators.pairs import overlap_pairs

GIVEN = ["Ada", "Bo", "", " ", None, "Ann", "Anna"]
FAMILY = ["Moss", "Reed", "", None, "aLee", "Lee", "unknown"]
NAMES = [None, "", " Reef Group ", "Reef Group"]
CITED = ["r1", "R1", " r1", "r2", "r3", "r4", "", " ", None, "doi:r5"]


def _fallback(a) -> str:
    if a is None:
        return "unknown"
    joined = ((a["given"] or "") + (a["family"] or "")).strip(" ")
    if joined:
        return joined
    name = (a["name"] or "").strip(" ")
    return name or "unknown"


def _brute_triples(rows) -> set:
    out = set()
    for r in rows:
        keys = {_fallback(a) for a in (r["author"] or [])} - {"unknown"}
        cited = {x["doi"] for x in (r["reference"] or []) if x and x["doi"] is not None and x["doi"].strip(" ")}
        out |= {(k, r["doi"], c) for k in keys for c in cited}
    return out


def _brute_pairs(memberships, t):
    sets = defaultdict(set)
    for s, tok in memberships:
        sets[s].add(tok)
    out = {}
    for a, b in combinations(sorted(sets), 2):
        n = len(sets[a] & sets[b])
        if n >= t:
            out[(a, b)] = n
    return out


@pytest.mark.parametrize("seed,t", [(0, 1), (1, 2), (2, 3), (3, 5), (4, 5), (5, 3)])
def test_overlap_pairs_equal_brute_force(spark, seed, t):
    rng = random.Random(seed)
    hot = [f"h{i}" for i in range(3)]
    memberships = []
    for s in range(60):
        size = rng.randint(0, 12)
        toks = {rng.choice(hot) for _ in range(3) if rng.random() < 0.8}
        toks |= {f"t{rng.randint(0, 40)}" for _ in range(size)}
        memberships += [(f"s{s:02d}", tok) for tok in toks]
    memberships += memberships[:10]
    df = spark.createDataFrame(memberships, "set_id string, token string")
    got = {(r.set_a, r.set_b): r.overlap for r in overlap_pairs(df, t).collect()}
    assert got == _brute_pairs(memberships, t)


@pytest.mark.parametrize("t", [1, 3])
def test_overlap_pairs_are_counted_where_they_are_found(spark, monkeypatch, t):
    """Many small blocks give the same pairs, and no pair of sets is joined or counted after a shuffle."""
    monkeypatch.setattr(pairs, "TOKENS_PER_BLOCK", 60)
    monkeypatch.setattr(pairs, "PAIRS_PER_BATCH", 7)
    rng = random.Random(t)
    memberships = [(s, tok) for s in range(50) for tok in {min(int(rng.expovariate(0.2)), 30) for _ in range(rng.randint(0, 12))}]
    found = overlap_pairs(spark.createDataFrame(memberships, "set_id long, token long"), t)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    rows = found.collect()
    want = _brute_pairs(memberships, t)
    assert len(rows) == len(want) > 50 and {(r.set_a, r.set_b): r.overlap for r in rows} == want
