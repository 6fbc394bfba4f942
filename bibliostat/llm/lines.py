"""Near-repeated lines, found by an exact set-similarity join.

A line is the set of its words, ordered from rare to common. Two sets with a Jaccard
similarity of t must share a word among the first few of each (the prefix), have
similar sizes, and leave enough room after the shared word's positions. What
passes these filters is compared in full. Sets too small to resemble any but an
equal one are found by their hash alone. A line with an earlier match is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import broadcast_if_small, stored
from .hashing import U, Words, in_portions, mix
from .passages import text_key

SIMILARITY = 0.8
#: Word counts are kept in so many cells, whatever the size of the corpus.
CELLS = 1 << 20


def _cell(words: np.ndarray) -> np.ndarray:
    return (words >> U(44)).astype(np.int64)


def word_ranks(docs: DataFrame) -> np.ndarray:
    """Each cell's rank by how often its words occur in the ``text`` column, rarest first: a
    table of fixed size, so it may be gathered and sent to all tasks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in in_portions(texts):
                total += np.bincount(_cell(Words(texts[a:b]).hash), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    counts = docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # two flat columns, never a Python object for each row
    cells = np.zeros(CELLS, dtype=np.int64)
    cells[table["cell"].to_numpy()] = table["n"].to_numpy()
    ranks = np.empty(CELLS, dtype=np.int64)
    ranks[np.argsort(cells, kind="stable")] = np.arange(CELLS)
    return ranks


def line_sets(texts: list[str], ranks: np.ndarray | None = None) -> pd.DataFrame:
    """One row per line that has words: ``text`` and ``line`` number, ``hash``
    of the word set, its size ``n``, the set itself (``words``), rarest first, and a
    ``sketch``: 64 bits of which every word flips one."""
    found = Words(texts)
    words, text, line = found.hash, found.text, found.lines()
    rank = _cell(words) if ranks is None else ranks[_cell(words)]
    fresh_line = np.ones(len(words), dtype=np.int64)
    fresh_line[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    order = np.lexsort((words, np.cumsum(fresh_line) * CELLS + rank))
    words, text, line = words[order], text[order], line[order]
    new_line = np.ones(len(words), dtype=bool)
    new_line[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    fresh = new_line.copy()
    fresh[1:] |= words[1:] != words[:-1]
    words, text, line, new_line = words[fresh], text[fresh], line[fresh], new_line[fresh]
    starts = np.flatnonzero(new_line)
    sizes = np.diff(np.append(starts, len(words)))
    sums = np.add.reduceat(mix(words), starts) if len(starts) else words
    flips = U(1) << (words >> U(20) & U(63))
    sketch = np.bitwise_xor.reduceat(flips, starts) if len(starts) else flips
    signed = words.view(np.int64)
    return pd.DataFrame({
        "text": text[starts], "line": line[starts], "hash": mix(sums).view(np.int64), "n": sizes,
        "sketch": sketch.view(np.int64),
        "words": [signed[a:a + n] for a, n in zip(starts, sizes)]})


def prefix_length(n, similarity: float = SIMILARITY):
    """How many of a set's rarest words a similar set must share one of; 0 if only an equal set is
    similar, as one word more or less already makes too large a difference."""
    return np.where(n >= similarity * (n + 1) - 1e-9, n - np.ceil(n * similarity - 1e-9).astype(np.int64) + 1, 0)


LINE = "key long, id {id}, line int, hash long, n int, sketch long, prefix array<long>"


def _lines(docs: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in in_portions(texts):
                rows = line_sets(texts[a:b], shared.value)
                first = prefix_length(rows["n"].to_numpy(), similarity)
                part = batch.iloc[a:b].iloc[rows["text"].to_numpy()]
                yield pd.DataFrame({"key": part["key"].to_numpy(), "id": part["id"].array, "line": rows["line"], "hash": rows["hash"],
                                    "n": rows["n"], "sketch": rows["sketch"], "prefix": [w[:p] for w, p in zip(rows["words"], first)]})

    return docs.mapInPandas(read, LINE.format(id=docs.schema["id"].dataType.simpleString()))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _wanted_sets(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Sorted word sets of the wanted lines of each text, in the order asked for."""
    wanted = []
    for t, numbers in zip(text, lines):
        split = t.split("\n")
        wanted += [split[i] for i in numbers]
    sets = [np.sort(w) for a, b in in_portions(wanted) for w in line_sets(wanted[a:b])["words"]]
    ends = np.cumsum([len(numbers) for numbers in lines])
    return pd.Series([sets[end - len(numbers):end] for end, numbers in zip(ends, lines)], dtype="object")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``late``, ``early``: numbers of line sets) that are similar."""
    ids = pairs.select(F.explode(F.array("late", "early")).alias("number")).distinct()
    wanted = stored(sets.select("number", "key", "line").join(ids, "number").groupBy("key").agg(
        F.collect_list(F.struct("line", "number")).alias("lines")), "wanted-lines")
    texts = docs.select("key", "text").join(broadcast_if_small(wanted, 20_000), "key").dropDuplicates(["key"])
    words = stored(texts.select(F.explode(F.arrays_zip("lines.number", _wanted_sets("text", "lines.line").alias("words"))).alias("x")).select(
        F.col("x.number").alias("number"), F.col("x.words").alias("words")), "wanted-sets")
    both = pairs.join(words.select(F.col("number").alias("late"), F.col("words").alias("a")), "late").join(
        words.select(F.col("number").alias("early"), F.col("words").alias("b")), "early")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9).select("late", "early")


def _close(a: str, b: str, similarity: float) -> Column:
    """Whether two sets that share a word in their prefixes can be similar, by their sizes, the word's
    places in them, and their sketches: each word that only one set has flips one bit at most."""
    n, i, m, j = F.col(f"{a}n"), F.col(f"{a}i"), F.col(f"{b}n"), F.col(f"{b}i")
    needed = F.ceil(similarity / (1 + similarity) * (n + m) - 1e-9)
    return (n >= similarity * m - 1e-9) & (m >= similarity * n - 1e-9) & (F.least(i, j) + F.least(n - i, m - j) >= needed) & (
        F.bit_count(F.col(f"{a}sketch").bitwiseXOR(F.col(f"{b}sketch"))) <= n + m - 2 * needed)


def remove_similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without lines that resemble an earlier one, and a struct column ``lines``:
    ``n_lines`` and ``n_removed``.

    Lines are compared as sets of words without case (A-Z) and punctuation;
    earlier means a smaller id (null first), then an earlier line. A line goes
    when any earlier line, removed or not, has a Jaccard similarity of at least
    ``similarity``. Lines without words stay. Null texts stay null; rows equal in id and text count as one. A column ``lines`` is replaced.
    """
    names = [c for c in docs.columns if c != "lines"]
    key = text_key(id_col, text_col)
    texts = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    place = F.struct("id", "key", "line")
    lines = stored(_lines(texts, word_ranks(texts), similarity), "lines")
    # Sets are numbered by their first places, so a smaller number means an earlier line.
    firsts = lines.groupBy("hash").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("k"), *(F.first(c).alias(c) for c in ("n", "sketch", "prefix")))
    sets = stored(firsts.orderBy("place").select(
        F.monotonically_increasing_id().alias("number"), "hash", "k", "place.key", "place.line", "n", "sketch", "prefix"), "line-sets")

    # Most members of a group of variants resemble its earliest line, and need no other comparison. They share
    # several rare words, so the first half of the prefix finds them.
    entry = ("number", "n", "i", "sketch")
    rarest = sets.select("number", "n", "sketch", F.posexplode(F.slice("prefix", 1, F.ceil(F.size("prefix") / 2).cast("int"))).alias("i", "word"))
    centres = rarest.groupBy("word").agg(F.min(F.struct(*entry)).alias("c"), F.count(F.lit(1)).alias("k")).where("k > 1")
    first = stored(rarest.join(centres.select("word", "c"), "word").where((F.col("number") != F.col("c.number")) & _close("", "c.", similarity))
                   .select(F.col("number").alias("late"), F.col("c.number").alias("early")).distinct(), "first-line-pairs")
    matched = stored(_similar(first, sets, texts, similarity).select(F.col("late").alias("number")).distinct(), "matched-lines")

    words = lambda rows: rows.select("number", "n", "sketch", F.posexplode("prefix").alias("i", "word"))
    open_ = words(sets.join(broadcast_if_small(matched), "number", "left_anti"))
    earlier = words(sets).select("word", *(F.col(c).alias(f"e_{c}") for c in entry))
    rest = open_.join(earlier, "word").where((F.col("e_number") < F.col("number")) & _close("", "e_", similarity))
    pairs = stored(rest.select(F.col("number").alias("late"), F.col("e_number").alias("early")).distinct()
                   .join(first, ["late", "early"], "left_anti"), "other-line-pairs")
    more = _similar(pairs, sets, texts, similarity).select(F.col("late").alias("number"))
    resembling = matched.unionByName(more).distinct().withColumn("similar", F.lit(True))

    # Of a set that resembles no earlier one, the first line stays and equal sets go.
    repeated = stored(sets.select("number", "hash", "k", "key", "line").join(resembling, "number", "left").where(
        (F.col("k") > 1) | F.col("similar")).select("hash", F.col("key").alias("first_key"), F.col("line").alias("first_line"), "similar"), "repeated-sets")
    gone = lines.select("hash", "key", "line").join(broadcast_if_small(repeated), "hash").where(
        F.col("similar").isNotNull() | (F.col("key") != F.col("first_key")) | (F.col("line") != F.col("first_line")))
    per_text = stored(gone.groupBy("key").agg(F.collect_set("line").alias("gone")), "removed-lines")
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), key.alias("key")).join(
        broadcast_if_small(per_text, 20_000), "key", "left")
    split = joined.select("row", "gone", F.split(F.col(f"row.`{text_col}`"), "\n").alias("all"))
    kept = F.when(F.col("gone").isNull(), F.col(f"row.`{text_col}`")).otherwise(
        F.array_join(F.filter("all", lambda _, i: ~F.array_contains("gone", i)), "\n"))
    return split.select(*((kept if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in names), F.struct(
        F.coalesce(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed")).alias("lines"))
