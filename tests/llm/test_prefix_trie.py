"""The tree of conversation beginnings against brute force on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from bibliostat.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name int"
EMPTY = hashlib.sha256(b"").hexdigest()


def made_turns() -> list[tuple]:
    """Invented chat turns: a few texts in random order, so that many beginnings agree."""
    pick, rows = random.Random(3), []
    texts = ["Hello", "hello", "Grüße, 日本", "", None, "a b"]
    for conv in range(60):
        length = 45 if conv == 7 else pick.randint(1, 9)
        rows += [(conv, turn, pick.choice(["user", "user", None]), texts[min(5, int(pick.expovariate(1.2)))], "x", 1) for turn in range(length)]
    rows += [(100, turn, "user", "Hello", "x", 1) for turn in (None, 1, 2)]
    rows += [(5000 + conv, 0, "user", "Hello", "x", 1) for conv in range(200)]
    return rows + [(None, 1, "user", "no conversation", "x", 1)]


def brute_force(rows: list[tuple], silent: set[int] = frozenset()) -> list[tuple]:
    turns = {conv: [] for conv in silent}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    whole = {conv: tuple(t[1:] for t in sorted(found)) for conv, found in turns.items()}
    members, children, leaves, saved = (defaultdict(kind) for kind in (list, int, int, int))
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node, convs: hashlib.sha256(",".join(map(str, sorted(c for c in convs if whole[c] == node))).encode()).hexdigest()
    return [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
             digest(node, convs)) for node, convs in members.items()]


def in_order(rows) -> list[str]:
    return sorted(map(str, map(tuple, rows)))


def test_equals_brute_force(spark):
    rows = made_turns()
    assert in_order(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()) == in_order(brute_force(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    rows = made_turns()
    ids = spark.createDataFrame([(c,) for c in (-4, 0, 1, 9000, 9001, None)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert in_order(found) == in_order(brute_force(rows, {-4, 9000, 9001}))


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).collect() == []
    alone = prefix_trie(nothing, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert in_order(alone) == in_order([(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())])


def test_role_and_text_are_kept_apart(spark):
    rows = [(1, 0, "ab", "c", "x", 1), (2, 0, "a", "bc", "x", 1)]
    assert len(prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()) == 3
