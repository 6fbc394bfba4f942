"""The tree of all conversation beginnings, summed by cutting depths in halves.

Conversations that begin alike share those turns, in a cache or in training. A
node stands for one beginning of some length; its parent is one turn shorter.

The tree is laid out by halving. A tree of height 2h is cut at depth h: the cut
beginnings are named, the tree above the cut and the smaller trees below it are
cut again in the same way, all of them at once. A node at depth d thereby is the
top of a lower tree exactly once, where h is the largest power of two that
divides d, and the upper tree has h nodes above it. Totals are grafted upwards
cut by cut, from the lowest trees on: each finished lower tree adds its total to
the nodes between it and the top of its upper tree. A tree of depth D takes
log2(D) steps, however long the longest conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored

#: Bytes in the name of a beginning, the first ones of its SHA-256.
NAME = 16
ROOT = bytes(NAME)
NO_NAMES = sha256(b"").hexdigest()
#: Ids that differ only in this many low bits are joined into one text before they are hashed.
ID_BITS = 12
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _turn_names(role: str, text: str) -> Column:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    whole = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    return F.unhex(F.substring(whole, 1, 2 * NAME))


def _name_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names each turn's beginning, and all nodes of the upper tree above it (``uppers``).

    Rows come by conversation in order of depth, so only one conversation's names are held.
    """
    path = [ROOT]
    for batch in batches:
        names, uppers = [], []
        for depth, turn in zip(batch["depth"], batch["turn"]):
            del path[depth:]
            path.append(sha256(path[-1] + turn).digest()[:NAME])
            names.append(path[-1])
            uppers.append(b"".join(path[depth - (depth & -depth):depth]))
        yield batch.drop(columns="turn").assign(name=names, uppers=uppers)


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined texts, which come in order; holds one hash state."""
    name, state = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["name"], batch["ids"]):
            if node == name:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((name, state.hexdigest()))
            name, state = node, sha256(ids.encode())
        yield pd.DataFrame(done, columns=["name", "ends_sha256"])
    if state:
        yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """Hash of the ascending ids of the conversations that end at each node."""
    texts = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = ends.groupBy("name", F.shiftright("conv_id", ID_BITS).alias("part")).agg(F.array_join(texts, ",").alias("ids"))
    return parts.repartition("name").sortWithinPartitions("name", "part").mapInPandas(
        _hash_ids, "name binary, ends_sha256 string")


def _graft(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """What lower trees add to each node above them: stored rows, one table for each height of cut."""
    grafts, height = [], 1
    top_of = F.col("depth").bitwiseAND(-F.col("depth"))
    while height <= depth:
        tops = nodes.where(top_of == height)
        if grafts:
            below = reduce(DataFrame.unionByName, grafts).where(top_of == height).groupBy("name").agg(
                F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
            tops = tops.join(below, "name", "left").withColumns({
                "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))})
        steps = tops.select("uppers", "depth", "n_leaves", "saved_tokens", F.explode(F.sequence(F.lit(1), F.lit(height))).alias("up"))
        grafts.append(stored(steps.select(
            F.substring("uppers", F.lit(1) + NAME * (height - F.col("up")), F.lit(NAME)).alias("name"),
            (F.col("depth") - F.col("up")).alias("depth"), (F.col("up") == 1).cast("long").alias("n_children"),
            "n_leaves", "saved_tokens"), "grafted-totals"))
        height *= 2
    return grafts


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number
    of turns, ``parent_conv_id`` the parent's ``conv_id`` (null for the root, the
    empty beginning). ``n_convs`` conversations begin so. ``n_leaves`` counts the
    childless nodes of the subtree, its top included. ``saved_tokens`` sums over the
    subtree the UTF-8 bytes of each node's last text, times the conversations
    beyond the first that share it. ``ends_sha256`` is the SHA-256 of the ascending,
    comma-joined ids of the conversations that end here.

    Turns go by ``turn``, nulls first, and equal ones in a fixed order of their
    content. A null role or text is empty; an equal turn that comes twice counts
    twice. ``conversations`` may list more ids: those without turns begin and
    end at the root. Rows without ``conv_id`` belong to no conversation and are
    left out. Other columns are not read. Without conversations there are no nodes.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "name")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", _turn_names("role", "text").alias("name"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    rows = rows.select("conv_id", F.col("name").alias("turn"), "n_bytes", F.row_number().over(in_order).alias("depth"),
                       F.lead("n_bytes").over(in_order).isNull().alias("ends"))
    begun = stored(rows.mapInPandas(
        _name_beginnings, "conv_id long, n_bytes long, depth int, ends boolean, name binary, uppers binary"), "beginnings")

    first = begun.where("depth = 1").select("conv_id", F.lit(0).alias("ends"))
    ended = begun.where("ends").select("name", "conv_id")
    if conversations is not None:
        silent = stored(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(
            first, "conv_id", "left_anti"), "silent-conversations")
        first = first.unionByName(silent.withColumn("ends", F.lit(1)))
        ended = ended.unionByName(silent.select(F.lit(ROOT).alias("name"), "conv_id"))
    counts = [F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(F.col("ends").cast("long")).alias("n_ends")]
    root = first.agg(*counts).where("n_convs > 0").select(
        F.lit(ROOT).alias("name"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_bytes"), F.lit(b"").alias("uppers"),
        "n_convs", "conv_id", "n_ends")
    nodes = stored(begun.groupBy("name", "depth", "n_bytes", "uppers").agg(*counts).unionByName(root).select(
        "name", "depth", "uppers", "conv_id", "n_convs", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), "trie-nodes")

    own = nodes.select("name", F.lit(0).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    grafts = [g.drop("depth") for g in _graft(nodes, nodes.agg(F.max("depth")).first()[0] or 0)]
    totals = reduce(DataFrame.unionByName, grafts, own).groupBy("name").agg(*(F.sum(c).alias(c) for c in TOTALS))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.select("name", "conv_id", "depth", "n_convs", F.substring("uppers", -NAME, NAME).alias("parent"))
    return (
        whole.join(totals, "name").join(_hashed_ends(ended), "name", "left")
        .join(parents, "parent", "left")
        .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", *TOTALS,
                F.coalesce("ends_sha256", F.lit(NO_NAMES)).alias("ends_sha256"))
    )
