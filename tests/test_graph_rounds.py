"""Rank along citations: rounds get smaller, and end by themselves when no path is left."""

from __future__ import annotations

import numpy as np
import pytest

from bibliostat.operators.graph import pagerank


def solved(n: int, edges: list[tuple[int, int]]) -> np.ndarray:
    out = np.bincount([a for a, _ in edges], minlength=n)
    step = np.zeros((n, n))
    for a, b in edges:
        step[b, a] = 1 / out[a]
    step[:, out == 0] = 1 / n
    return np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))


def ranks(spark, n, edges, **options):
    nodes = spark.range(n)
    return {r["id"]: r["rank"] for r in pagerank(nodes, spark.createDataFrame(edges, "src long, dst long"), **options).collect()}


def test_a_chain_ends_when_nothing_is_left_to_pass_on(spark):
    edges = [(0, 1), (1, 2), (2, 3), (0, 3), (4, 3)]
    # No tolerance at all, so only an end of all paths can stop the rounds.
    got = ranks(spark, 7, edges, rel_tol=1e-300, max_iter=8)
    assert [got[i] for i in range(7)] == pytest.approx(solved(7, edges), rel=1e-12)


def test_circles_and_no_edges(spark):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (4, 0), (3, 5)]
    got = ranks(spark, 6, edges)
    assert [got[i] for i in range(6)] == pytest.approx(solved(6, edges), rel=1e-6)
    assert ranks(spark, 4, []) == dict.fromkeys(range(4), 0.25)
    with pytest.raises(RuntimeError):
        ranks(spark, 6, edges, max_iter=3)
