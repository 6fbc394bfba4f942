"""Exact set-overlap pairs: which sets share at least ``t`` tokens.

Used for bibliographic coupling (works sharing cited DOIs) and co-citation
(cited DOIs sharing citing works). A self-join on the token makes a row for
every token that two sets share, and a heavily cited DOI is shared by a fifth of
all works: the rows to shuffle and count grow much faster than the sets.

So the sets are dealt into blocks, and each pair of blocks is compared in one task,
which counts the common tokens of its sets in memory. What is shuffled is every
set once for each block, never a pair of sets, and only pairs that share
enough tokens leave the task. Blocks have a bounded number of tokens, so larger
tables make more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..checkpoints import ensure_checkpoint_dir

#: A block has about this many tokens at most, all its sets together.
TOKENS_PER_BLOCK = 1_000_000
#: Smaller tables get up to ``SPREAD`` blocks too, to keep all cores busy, but none below this size.
TOKENS_WORTH_A_TASK = 50_000
SPREAD = 16
#: Pairs that a task hands on together.
PAIRS_PER_BATCH = 100_000


def _blocks(tokens: int) -> int:
    return max(-(-tokens // TOKENS_PER_BLOCK), min(SPREAD, 1 + tokens // TOKENS_WORTH_A_TASK))


def _joined(parts: list[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the sets, where each one's tokens end, and all tokens in a row."""
    lists = [tokens for part in parts for tokens in part["tokens"]]
    names = np.concatenate([part["set_id"].to_numpy(dtype=object) for part in parts])
    return names, np.cumsum([len(tokens) for tokens in lists]), np.concatenate(lists)


def _common_tokens(mine: list[pd.DataFrame], others: list[pd.DataFrame] | None, t: int) -> Iterator[pd.DataFrame]:
    """Pairs of a set of ``mine`` and one of ``others`` (None: a later one of ``mine``) with ``t`` common tokens or more."""
    names, ends, tokens = _joined(mine)
    other_names, other_ends, other_tokens = (names, ends, tokens) if others is None else _joined(others)
    order = np.argsort(other_tokens, kind="stable")
    holders = np.repeat(np.arange(len(other_names)), np.diff(other_ends, prepend=0))[order]
    other_tokens = other_tokens[order]
    first, last = np.searchsorted(other_tokens, tokens), np.searchsorted(other_tokens, tokens, side="right")
    found, size, start = [], 0, 0
    for i, end in enumerate(ends):
        counts = np.bincount(np.concatenate([holders[a:b] for a, b in zip(first[start:end], last[start:end])]))
        start = end
        if others is None:
            counts[:i + 1] = 0
        partners = np.flatnonzero(counts >= t)
        if len(partners):
            found.append((i, partners, counts[partners]))
            size += len(partners)
        if found and (size >= PAIRS_PER_BATCH or end == ends[-1]):
            yield pd.DataFrame({
                "set_a": np.repeat(names[[i for i, _, _ in found]], [len(p) for _, p, _ in found]),
                "set_b": other_names[np.concatenate([p for _, p, _ in found])],
                "overlap": np.concatenate([n for _, _, n in found])})
            found, size = [], 0


def overlap_pairs(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Pairs ``(set_a < set_b)`` whose token sets share at least ``min_overlap`` tokens.

    ``memberships`` has columns ``set_id`` and ``token`` (both non-null;
    duplicates are removed here). Returns ``set_a``, ``set_b``, ``overlap``.
    """
    t = min_overlap
    if t < 1:
        raise ValueError("min_overlap must be at least 1")
    ensure_checkpoint_dir(memberships.sparkSession)
    distinct = memberships.select("set_id", "token").distinct()
    # Tokens of one set only are never shared. The others get numbers, stored so that they stay.
    shared = distinct.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "token", F.monotonically_increasing_id().alias("number")).checkpoint(eager=True)
    sets = distinct.join(shared, "token").groupBy("set_id").agg(F.collect_list("number").alias("tokens")).where(
        F.size("tokens") >= t).checkpoint(eager=True)
    blocks = _blocks(sets.agg(F.sum(F.size("tokens"))).first()[0] or 0)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, high = [], []
        for batch in batches:
            low.append(batch[batch["block"] == batch["low"]])
            high.append(batch[batch["block"] != batch["low"]])
        mine, others = ([part for part in parts if len(part)] for parts in (low, high))
        if mine and (others or batch["low"].iloc[0] == batch["high"].iloc[0]):
            yield from _common_tokens(mine, others or None, t)

    block = F.pmod(F.xxhash64("set_id"), F.lit(blocks)).cast("int")
    dealt = sets.select("set_id", "tokens", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    tasks = dealt.select("set_id", "tokens", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    name = sets.schema["set_id"].dataType
    pairs = tasks.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high").applyInPandas(
        compare, T.StructType().add("set_a", name).add("set_b", name).add("overlap", "long"))
    return pairs.select(F.least("set_a", "set_b").alias("set_a"), F.greatest("set_a", "set_b").alias("set_b"), "overlap")
