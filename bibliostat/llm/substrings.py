"""Exact removal of long repeated byte strings by distributed suffix arrays.

Every string of ``LENGTH`` bytes has an *anchor*: the short piece in it with the smallest
hash. Equal strings have equal anchors, so only texts that share an anchor can share a
string. The strings of one anchor start at consecutive bytes and together make up its *surrounding*.

Surroundings that occur twice as a whole are repeated throughout. Of the others, one copy
each goes to the shard of its anchor. A shard sorts all suffixes of its surroundings by
repeated refinement of ranks (Larsson and Sadakane) and finds the common prefixes of
neighbours in Kasai's order; a prefix of ``LENGTH`` bytes is a repeated string. The
surroundings of a very frequent anchor are spread over several shards. Their strings
are merged across shards afterwards, by binary search in sorted lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import broadcast_if_small, stored
from .hashing import U, in_portions, mix, range_hashes, running_sums
from .passages import text_key

LENGTH = 200
PIECE = 64
REACH = LENGTH - PIECE
#: Surroundings that one shard sorts, about 300 bytes each. The arrays for sorting are many times as large.
SHARD_SLICES = 5_000
PLACE_BITS = 24


def anchors(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of all strings that lie within one text, and where the first and the
    last string of each start.

    ``data`` holds the texts' bytes; text i goes from ``begins[i]`` to ``begins[i + 1] - 1``.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, dtype=U), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sums = running_sums(data)
    at = np.arange(len(data) - PIECE + 1)
    hashes = range_hashes(sums, at, at + PIECE)
    width = REACH + 1
    # The smallest hash in each window; the place in the low bits settles ties to the left.
    ranked = np.full(-(-len(at) // width) * width, ~U(0))
    ranked[:len(at)] = (hashes >> U(PLACE_BITS) << U(PLACE_BITS)) | (at.astype(U) & U((1 << PLACE_BITS) - 1))
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[REACH:REACH + n])
    start = np.arange(n)
    place = start + ((least - start.astype(U)) & U((1 << PLACE_BITS) - 1)).astype(np.int64)
    whole = np.zeros(n + LENGTH + 1, dtype=np.int32)
    first, end = begins[:-1], begins[1:] - 1
    fits = end - first >= LENGTH
    np.add.at(whole, first[fits], 1)
    np.add.at(whole, end[fits] - LENGTH + 1, -1)
    start = start[np.cumsum(whole)[:n] > 0]
    place = place[start]
    new = np.diff(place, prepend=-1) != 0
    last = np.append(new[1:], True)[:len(new)]
    return hashes[place[new]], start[new], start[last]


def surroundings(texts: list[str]) -> pd.DataFrame:
    """One row per anchor: ``text`` number, the surrounding's first byte in the text (``at``) and
    ``size``, ``anchor``, and a hash of the surrounding (``around``)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    begins = np.cumsum([0] + [len(r) + 1 for r in raw])
    hashes, first, last = anchors(data, begins)
    text = np.searchsorted(begins, first, side="right") - 1
    size = last + LENGTH - first
    around = mix(range_hashes(running_sums(data), first, first + size) + size.astype(U))
    return pd.DataFrame({"text": text, "at": first - begins[text], "size": size,
                         "anchor": hashes.view(np.int64), "around": around.view(np.int64)})


def suffix_ranks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, equal ones by place, and the rank of each.

    ``ends[i]`` is where the piece of text that byte i belongs to ends; a suffix ends there too.
    Ranks start from the first bytes and are refined by the ranks further on, in
    twice the distance each time. Suffixes whose rank is unique are left alone.
    Whole suffixes are compared, since the neighbours of a suffix say something
    about those of the next one only in their full order.
    """
    n = len(data)
    longest = int((ends - np.arange(n)).max(initial=0))
    rank = np.append(data.astype(np.int64) + 1, 0)
    order, step = np.argsort(rank[:n], kind="stable"), 1
    _, rank[:n] = np.unique(rank[:n], return_inverse=True)
    counts = np.bincount(rank[:n])
    rank[:n] = (np.cumsum(counts) - counts)[rank[:n]] + 1
    open_ = np.arange(n)  # places in the order whose suffixes are not told apart yet
    while step < longest and len(open_):
        suffix = order[open_]
        ahead = suffix + step
        further = np.where(ahead < ends[suffix], rank[np.minimum(ahead, n)], 0)
        key = rank[suffix] * (n + 2) + further
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[open_] = suffix
        first = np.ones(len(key), dtype=bool)
        first[1:] = key[1:] != key[:-1]
        rank[suffix] = open_[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))] + 1
        alone = first & np.append(first[1:], True)
        open_, step = open_[~alone], 2 * step
    return order, rank[:n]


def repeated_starts(slices: list[bytes]) -> np.ndarray:
    """For each byte of the joined slices, whether a string of ``LENGTH`` bytes starts there that
    starts elsewhere in them too.

    All slices are gone through side by side. From one byte to the next the common prefix
    with the neighbour in suffix order shrinks by one at most, so it is only extended.
    """
    data = np.frombuffer(b"".join(slices), dtype=np.uint8)
    sizes = np.array([len(s) for s in slices])
    begins = np.cumsum(sizes) - sizes
    ends = np.repeat(begins + sizes, sizes)
    order, _ = suffix_ranks(data, ends)
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    repeated = np.zeros(len(data), dtype=bool)
    common = np.zeros(len(slices), dtype=np.int64)
    for step in range(int(sizes.max(initial=LENGTH)) - LENGTH + 1):
        live = np.flatnonzero(sizes - step >= LENGTH)
        here = begins[live] + step
        other = before[here]
        h = np.where(other >= 0, np.maximum(common[live] - 1, 0), 0)
        going = np.flatnonzero((other >= 0) & (ends[np.maximum(other, 0)] - other >= LENGTH))
        while len(going):
            going = going[h[going] < LENGTH]
            a, b = here[going] + h[going], other[going] + h[going]
            going = going[data[a] == data[b]]
            h[going] += 1
        common[live] = h
        same = h >= LENGTH
        repeated[here[same]] = repeated[other[same]] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


FOUND = "anchor long, around long, low int, high int, string long"


def _sort_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated strings of one shard, as ranges of bytes in the surrounding (``low``, ``high``). Of anchors
    in several shards also one place of every string, with the string's hash in ``string``."""
    slices = list(rows["slice"])
    flags = repeated_starts(slices)
    found, begin, spread = [], 0, {}
    for anchor, around, shards, piece in zip(rows["anchor"], rows["around"], rows["shards"], slices):
        mine = flags[begin:begin + len(piece)]
        begin += len(piece)
        found += [(anchor, around, a, b - 1 + LENGTH, None) for a, b in zip(*_runs(mine))]
        if shards > 1:
            at = np.arange(max(0, len(piece) - LENGTH + 1))
            names = range_hashes(running_sums(np.frombuffer(piece, dtype=np.uint8)), at, at + LENGTH).view(np.int64)
            spread |= {name: (anchor, around, a, a + LENGTH, name) for a, name in zip(at, names)}
    return pd.DataFrame(found + list(spread.values()), columns=["anchor", "around", "low", "high", "string"]).astype({"string": "Int64"})


def _merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Of strings from several shards, those that another shard has too."""
    names = rows["string"].to_numpy(dtype=np.int64)
    ordered = np.sort(names)
    often = np.searchsorted(ordered, names, side="right") - np.searchsorted(ordered, names, side="left") > 1
    return rows.loc[often, ["anchor", "around", "low", "high"]]


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _slices(text: pd.Series, places: pd.Series) -> pd.Series:
    """The wanted pieces of each text: first byte (``at``) and ``size``."""
    found = []
    for t, wanted in zip(text, places):
        raw = t.encode("utf-8", "replace")
        found.append([raw[w["at"]:w["at"] + w["size"]] for w in wanted])
    return pd.Series(found)


REST = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()),
                     T.StructField("kept", T.BinaryType())])


def remaining(text: str | None, spans) -> tuple[int, int, int, str, bytes]:
    """Bytes of the text, bytes inside ``spans`` (``low``, ``high``), their maximal runs, and what is left."""
    raw = (text or "").encode("utf-8", "replace")
    steps = np.zeros(len(raw) + 1, dtype=np.int64)
    for span in spans if spans is not None else ():
        steps[span["low"]] += 1
        steps[span["high"]] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes() if gone.any() else raw
    return len(raw), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest(), kept


@F.pandas_udf(REST)
def _remaining(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([remaining(t, s) for t, s in zip(text, spans)], columns=REST.names)


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in in_portions(texts):
                rows = surroundings(texts[a:b])
                yield rows.assign(key=batch["key"].to_numpy()[a:b][rows.pop("text")])[["key", "at", "size", "anchor", "around"]]

    return docs.mapInPandas(read, "key long, at int, size int, anchor long, around long")


def merged_spans(gone: DataFrame) -> DataFrame:
    """For each ``key`` its ``spans`` (``low``, ``high``) in order, those that overlap or touch made one.

    With all starts and all ends in order, a gap lies before a start that comes after as many ends as there were starts.
    """
    ends = gone.groupBy("key").agg(F.sort_array(F.collect_list("low")).alias("lows"), F.sort_array(F.collect_list("high")).alias("highs"))
    return ends.select("key", F.arrays_zip(
        F.filter("lows", lambda low, i: (i == 0) | (low > F.get("highs", i - 1))).alias("low"),
        F.filter("highs", lambda high, i: (i == F.size("lows") - 1) | (F.get("lows", i + 1) > high)).alias("high")).alias("spans"))


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``rest``: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept`` (the remaining bytes, which may cut characters).

    A byte goes when a string of ``LENGTH`` bytes that covers it starts anywhere
    else, in the same text or another. All occurrences go, and overlaps count.
    Null texts are empty; shorter texts stay whole. Rows equal in id and text
    are separate texts that repeat each other. A column ``rest`` is replaced.
    """
    names = [c for c in docs.columns if c != "rest"]
    key = text_key(id_col, text_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    # Most anchors occur once. Only the places of the others can hold repeated strings.
    every = stored(_anchor_rows(texts), "anchors")
    repeated = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    places = stored(every.join(repeated, "anchor", "left_semi"), "repeated-anchors")
    rows = F.struct("key", "at")
    around = places.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(rows).alias("first"), F.first("size").alias("size"))
    kinds = around.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    shared = stored(around.join(kinds, "anchor").select("anchor", "around", "n", "first", "size", "kinds"), "shared-anchors")

    # One copy of each different surrounding goes to the shard of its anchor.
    varied = shared.where("kinds > 1").withColumn("shards", F.ceil(F.col("kinds") / SHARD_SLICES).cast("int"))
    shards = max(1, -(-varied.count() // SHARD_SLICES) * 2)
    wanted = stored(varied.select("first.key", F.struct("first.at", "size", "anchor", "around", "shards").alias("w"))
                    .groupBy("key").agg(F.collect_list("w").alias("w")), "wanted-surroundings")
    once = texts.join(broadcast_if_small(wanted, 100_000), "key").dropDuplicates(["key"])
    slices = once.select(F.explode(F.arrays_zip("w", _slices("text", "w").alias("slice"))).alias("x")).select(
        "x.w.anchor", "x.w.around", "x.w.shards", "x.slice")
    shard = F.pmod(F.xxhash64("anchor", F.pmod("around", F.col("shards"))), F.lit(shards))
    found = stored(slices.groupBy(shard.alias("shard")).applyInPandas(_sort_shard, FOUND), "sorted-shards")
    spread = found.where("string IS NOT NULL")
    ranges = max(1, -(-spread.count() // 1_000_000))
    merged = spread.groupBy(F.pmod("string", F.lit(ranges)).alias("range")).applyInPandas(
        _merge_shards, "anchor long, around long, low int, high int")
    copied = shared.where("n > 1").select("anchor", "around", F.lit(0).alias("low"), F.col("size").alias("high"))
    strings = found.where("string IS NULL").drop("string").unionByName(merged).unionByName(copied)
    spans = stored(strings.groupBy("anchor", "around").agg(F.collect_set(F.struct("low", "high")).alias("spans")), "repeated-strings")

    gone = places.join(broadcast_if_small(spans), ["anchor", "around"]).select("key", "at", F.explode("spans").alias("s"))
    covered = merged_spans(gone.select("key", (F.col("at") + F.col("s.low")).alias("low"), (F.col("at") + F.col("s.high")).alias("high")))
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), key.alias("key"), F.col(text_col).alias("text")).join(
        broadcast_if_small(stored(covered, "removed-strings"), 20_000), "key", "left")
    return joined.select("row", _remaining("text", "spans").alias("rest")).select(
        *(F.col(f"row.`{c}`").alias(c) for c in names), "rest")
