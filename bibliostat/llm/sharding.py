"""Resharding with the fewest bytes moved, by minimum-cost flow.

The rows lie in old shards of known sizes; the new shards have capacities. The
flow decides how many bytes go from each old shard to each new one: staying
costs nothing, a move costs its bytes. Only sizes by shard reach the driver.
Groups of equal texts then fill the flows one after the other, largest first,
so that cuts between flows fall on small groups.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from .common import stored
from .numbering import ROWS_PER_BUCKET, buckets_for, running_total

OLD_SHARDS = 6
NEW_SHARDS = 8


def least_moves(sizes: list[int], capacities: list[int]) -> list[list[int]]:
    """Bytes from each old shard to each new one: all of every size, within the capacities,
    at the least total moved between shards of different number.

    Successive shortest paths: each step sends as much as fits along the cheapest
    route of the residual network. Raises ``ValueError`` if the capacities are too small.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards cannot hold all bytes")
    n, m = len(sizes), len(capacities)
    flow = [[0] * m for _ in range(n)]
    supply, room = list(sizes), list(capacities)
    while any(supply):
        cost = [0 if s else None for s in supply] + [None] * m
        came, queue = [None] * (n + m), deque(i for i in range(n) if supply[i])
        while queue:
            u = queue.popleft()
            steps = ([(n + j, int(u != j)) for j in range(m)] if u < n else
                     [(i, -int(i != u - n)) for i in range(n) if flow[i][u - n]])
            for v, c in steps:
                if cost[v] is None or cost[u] + c < cost[v]:
                    cost[v], came[v] = cost[u] + c, u
                    queue.append(v)
        end = min((n + j for j in range(m) if room[j]), key=lambda v: cost[v])
        path, v = [], end
        while came[v] is not None:
            path.append((came[v], v))
            v = came[v]
        most = min([supply[v], room[end - n], *(flow[b][a - n] for a, b in path if a >= n)])
        for a, b in path:
            if a < n:
                flow[a][b - n] += most
            else:
                flow[b][a - n] -= most
        supply[v] -= most
        room[end - n] -= most
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def hashed_shard(text: Column, shards: int = OLD_SHARDS) -> Column:
    """The usual first placement: by a hash of the text, so equal texts lie together."""
    return F.pmod(F.xxhash64(text), F.lit(shards)).cast("int")


def stored_place() -> Column:
    """Where a row stands in the Parquet files of one write, for a table read straight from them.

    File names begin with the number of the task that wrote them, which gets
    longer from 100,000 on, so shorter names come first.
    """
    name = F.col("_metadata.file_name")
    return F.struct(F.struct(F.length(name).alias("length"), name.alias("name")).alias("file"), F.col("_metadata.row_index").alias("row"))


def reshard(docs: DataFrame, old_shard: Column, shards: int = NEW_SHARDS, id_col: str = "doc_id",
            text_col: str = "text", capacities: list[int] | None = None, place: Column | None = None) -> DataFrame:
    """``docs`` with a struct column ``placed``: ``size`` (UTF-8 bytes of the text and one
    more), ``old_shard``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ from the capacities (equal ones by default) by about one
    text. Rows of equal text in one old shard stay together unless the group
    outgrows the flow it starts in; then its rows are spread over the flows by a
    hash of the id. Null texts have size 1 and form one group; a null old shard
    counts as 0. Equal rows get different slots. A column ``placed`` is replaced.

    Slots follow ``place``, a struct of ``file`` and ``row`` (a number in the file) that
    tells all rows apart (see ``stored_place``); without it, a hash of id and text.
    """
    names = [c for c in docs.columns if c != "placed"]
    text = F.col(text_col)
    size = (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), size.alias("size"),
                       F.coalesce(old_shard, F.lit(0)).cast("int").alias("old"),
                       F.coalesce(F.md5(text), F.lit("")).alias("same"), F.xxhash64(F.col(id_col), text).alias("at"),
                       *([] if place is None else [place.alias("place")]))
    groups = stored(rows.groupBy("old", "same").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")), "shard-groups")
    sizes = {r["old"]: (r["bytes"], r["n"]) for r in
             groups.groupBy("old").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).collect()}
    old = [sizes.get(i, (0, 0))[0] for i in range(max(sizes, default=0) + 1)]
    flow = least_moves(old, capacities or even_capacities(sum(old), shards))

    # Each old shard's bytes in a row: first what stays, then what goes to each other shard.
    cuts = []
    for i, out in enumerate(flow):
        at = 0
        for j in sorted(range(len(out)), key=lambda j: (j != i, j)):
            if out[j]:
                cuts.append((i, at, at + out[j], j))
                at += out[j]
    spans = F.array(*(F.struct(F.lit(i).alias("old"), F.lit(a).cast("long").alias("from"), F.lit(b).cast("long").alias("to"),
                               F.lit(j).alias("shard")) for i, a, b, j in cuts or [(0, 0, 1, 0)]))
    span_at = lambda at: F.get(F.filter(spans, lambda s: (s["old"] == F.col("old")) & (s["from"] <= at) & (at < s["to"])), F.lit(0))

    buckets = buckets_for(sum(n for _, n in sizes.values()))
    largest_first = F.floor(F.log2("bytes")).cast("long") * -buckets + F.pmod(F.xxhash64("same"), F.lit(buckets))
    begun = running_total(groups, "old", largest_first, ["same"], F.col("bytes"), "begin").withColumn("span", span_at(F.col("begin")))
    fits = (F.col("begin") + F.col("bytes") <= F.col("span.to")) | (F.col("n") == 1) | (
        F.col("bytes") * 1000 < F.col("span.to") - F.col("span.from"))
    targets = begun.select("old", "same", "begin", "bytes", F.when(fits, F.col("span.shard")).alias("whole"))
    share = F.pmod("at", F.lit(1 << 20)) / float(1 << 20)
    spread = F.col("begin") + F.floor(share * F.col("bytes"))
    placed = rows.join(targets, ["old", "same"]).withColumn("shard", F.coalesce("whole", span_at(spread)["shard"]))
    bucket, order = (F.pmod("at", F.lit(buckets)), "at") if place is None else (
        F.struct("place.file", F.floor(F.col("place.row") / ROWS_PER_BUCKET).alias("part")), "place")
    slotted = running_total(placed, "shard", bucket, [order], F.lit(1), "slot")
    return slotted.select(*(F.col(f"row.`{c}`").alias(c) for c in names), F.struct(
        "size", F.col("old").alias("old_shard"), "shard", "slot").alias("placed"))


def rewrite_affected(placed: DataFrame) -> tuple[str, list[int]]:
    """Writes anew the shards that gain or lose rows, one folder each, below a fresh folder.

    Returns that folder and the numbers of the shards written. A shard whose
    rows all stay, and which loses none, is left as it is.
    """
    moves = placed.where("placed.shard <> placed.old_shard").select(
        F.explode(F.array("placed.shard", "placed.old_shard")).alias("shard")).distinct()
    kept = {r[0] for r in placed.select("placed.shard").distinct().collect()}
    affected = sorted(kept & {r["shard"] for r in moves.collect()})
    path = f"{new_run_dir(placed.sparkSession, 'shards')}/rows"
    (placed.where(F.col("placed.shard").isin(affected)).withColumn("shard", F.col("placed.shard")).drop("placed")
     .write.partitionBy("shard").parquet(path))
    return path, affected
