"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

Both algorithms loop on the driver over Spark jobs; the driver only reads a few
numbers to see whether they have converged, never the graph. Lineage is cut every few
rounds with ``DataFrame.checkpoint()`` into the session's checkpoint folder,
so a lost executor recomputes at most a few rounds and plans stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..checkpoints import ensure_checkpoint_dir

CHECKPOINT_EVERY = 5


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             rel_tol: float = 1e-8, max_iter: int = 1000) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (distinct, both
    nodes). The rank solves ``r = (1-d)/N + d*(sum r(u)/o(u) + S/N)``, S being the
    rank held by nodes without out-edges. The teleport and S give every node the same, so the
    ranks are in proportion to ``x = 1 + d*sum x(u)/o(u)``, and add up to 1.

    Every node starts with 1 and passes it on; each round then passes on only what
    the last one brought. A node reached by no path of that length drops out together with its
    edges, so rounds get smaller. They end when nothing is left to pass on, or when
    no node gets more than ``rel_tol`` of what it has. Returns ``id`` and ``rank``. Raises
    ``RuntimeError`` if ``max_iter`` rounds don't reach the tolerance.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank")).limit(0)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("o"))
    links = edges.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("o")).alias("w")).checkpoint(eager=True)
    brought = links.groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("x"))
    held: list[DataFrame] = []
    for i in range(1, max_iter + 1):
        cut = i % CHECKPOINT_EVERY == 1
        brought = brought.checkpoint(eager=True) if cut else brought.cache()
        most = brought.agg(F.max("x")).first()[0] or 0.0
        held.append(brought)
        done = most < rel_tol
        if cut or done:
            gained = reduce(DataFrame.unionByName, held).groupBy("id").agg(F.sum("x").alias("x")).checkpoint(eager=True)
            share = brought.join(gained.withColumnRenamed("x", "all"), "id").agg(F.max(F.col("x") / (1 + F.col("all")))).first()[0]
            for rows in held:
                rows.unpersist()
            held = [gained]
            if done or share < rel_tol:
                total = n + (gained.agg(F.sum("x")).first()[0] or 0.0)
                return nodes.join(gained, "id", "left").select("id", ((1 + F.coalesce("x", F.lit(0.0))) / total).alias("rank"))
        if cut:
            links = links.join(brought.select(F.col("id").alias("src")), "src", "left_semi").checkpoint(eager=True)
        brought = links.join(brought.select(F.col("id").alias("src"), "x"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("x") * F.col("w")).alias("x"))
    raise RuntimeError(f"PageRank has not converged to {rel_tol} in {max_iter} rounds")


def _edge_digest(edges: DataFrame) -> tuple:
    """Number of edges and two order-free sums over them: equal for equal edge sets."""
    h = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.bitwiseAND(F.lit((1 << 31) - 1))),
                           F.sum(F.shiftrightunsigned(h, 33))).first())


def link_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``id``, ``component``.

    ``edges`` has long columns ``src`` and ``dst``; direction, repeats, loops and
    nulls don't matter. Two kinds of step alternate until the edges stay the same:
    every node passes its larger neighbours on to the smallest node it knows, then
    its smaller ones. Paths shrink by a factor each time, so a chain of n nodes
    takes about log n rounds, and there is no round limit. The number of edges
    never grows. A node with very many neighbours is only aggregated and joined,
    never gathered. Nodes without an edge to another node are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    big, small = F.greatest("src", "dst"), F.least("src", "dst")
    links = edges.where(F.col("src") != F.col("dst")).select(big.alias("src"), small.alias("dst")).distinct()
    links = links.checkpoint(eager=True)
    digest = _edge_digest(links)
    while digest[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
        large = both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        passed = large.join(least, "src")
        links = (
            passed.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .unionByName(passed.select("src", F.col("m").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
        )
        before, digest = digest, _edge_digest(links)
        if before == digest:
            break
    roots = links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)


def connected_components(vertices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Components of people linked through shared groups (here: works).

    ``vertices`` has a non-negative long ``id``; ``memberships`` has ``id`` and
    ``group`` (a person authoring a DOI). Rather than materialising every pair of
    co-authors, each group's members are linked to its smallest member. Each
    component is labelled by its smallest id. Returns ``id``, ``component``.
    """
    m = memberships.select("id", "group").distinct()
    first = m.groupBy("group").agg(F.min("id").alias("dst"))
    linked = link_components(m.join(first, "group").select(F.col("id").alias("src"), "dst"))
    return vertices.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
