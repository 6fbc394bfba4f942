"""Near-duplicate texts by dart-throwing weighted MinHash, banding and exact verification.

A text is a bag of word runs. Each run owns one unit of area per occurrence.
Hashed darts fall on every unit at random moments, the same for the same unit in
any text. Every dart belongs to one signature coordinate, and a coordinate keeps
its earliest dart that lands in the text's area. Two texts agree in a coordinate
with the probability of their weighted Jaccard similarity. Throwing takes time
in proportion to the runs, not to runs times coordinates.

Texts that agree in all coordinates of a band are compared exactly, first with
one text of the band, then across the groups that this leaves apart. A sketch that
differs in at most as many bits as two bags differ in runs rules out most pairs there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import link_components
from .common import broadcast_if_small, stored
from .hashing import BASE, U, Words, in_portions, mix, run_hashes

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 6
SKETCH_BITS = 512
PLACE = U(0xA0761D6478BD642F)
#: A dart's name holds its moment in the upper bits and its coordinate in these.
LOW_BITS = U((1 << 11) - 1)
ROW_FACTORS = mix(np.arange(1, 65, dtype=U)) | U(1)


def shingles(words: np.ndarray, length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of the words, sorted by hash, and how often each occurs."""
    return np.unique(run_hashes(words, length), return_counts=True)


def each_text(texts: pd.Series, use) -> pd.Series:
    """``use`` applied to the word hashes of every text; null has no words."""
    texts = [t or "" for t in texts]
    return pd.Series([use(words) for a, b in in_portions(texts) for words in Words(texts[a:b]).by_text()], dtype="object")


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> U(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates, each the name of the earliest dart in the weighted elements.

    Weights are positive; an element of weight 2.5 owns two whole units and half a one.
    """
    units = np.ceil(weights).astype(np.int64)
    element = np.repeat(elements, units)
    number = np.arange(len(element)) - np.repeat(np.cumsum(units) - units, units)
    width = np.minimum(np.repeat(weights, units) - number, 1.0)
    whole = bool((width == 1).all())
    unit = mix(element + number.astype(U) * U(BASE))
    until = size * (np.log(size) + 2) / weights.sum()
    while True:
        names, moments = [], []
        left, at, thrown, step = np.arange(len(unit)), np.zeros(len(unit)), 0, int(until) + 1
        while len(left):  # the next few darts of every unit that has not reached the end
            darts = np.arange(thrown + 1, thrown + step + 1, dtype=U) * U(BASE)
            name = mix(unit[left, None] + darts)
            moment = at[:, None] - np.cumsum(np.log(_uniform(name)), axis=1)
            soon = moment <= until
            if not whole:
                soon &= _uniform(mix(name ^ PLACE)) <= width[left, None]
            names.append(name[soon])
            moments.append(moment[soon])
            more = moment[:, -1] <= until
            left, at, thrown = left[more], moment[more, -1], thrown + step
            step = int(until) + 4
        name, moment = np.concatenate(names), np.concatenate(moments)
        name = name[np.argsort(-moment)]
        signature, filled = np.zeros(size, dtype=U), np.zeros(size, dtype=bool)
        coordinate = (name & LOW_BITS) % U(size)
        signature[coordinate], filled[coordinate] = name, True  # the earliest is written last
        if filled.all():
            return signature
        until *= 2


def band_keys(words: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One number for each band of a text's signature; none for a text without words."""
    elements, counts = shingles(words)
    if not len(elements):
        return np.zeros(0, dtype=np.int64)
    parts = dart_signature(elements, counts.astype(np.float64), bands * rows).reshape(bands, rows)
    keys = (parts * ROW_FACTORS[:rows]).sum(axis=1) + np.arange(bands, dtype=U)
    return mix(keys).view(np.int64)


def bag_sketch(words: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits as long numbers: every occurrence of a run flips one of them."""
    elements, counts = shingles(words)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    flips = mix(np.repeat(elements, counts) + number.astype(U) * U(BASE)) % U(SKETCH_BITS)
    return np.packbits(np.bincount(flips.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


@F.pandas_udf(T.StructType().add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType())).add("runs", T.LongType()))
def _signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = each_text(texts, lambda words: (band_keys(words), bag_sketch(words), max(len(words) - RUN_WORDS + 1, min(len(words), 1))))
        yield pd.DataFrame(found.tolist(), columns=["bands", "sketch", "runs"])


def _may_be_similar(similarity: float) -> Column:
    """Whether the bags of ``mine`` and ``theirs`` (structs of ``sketch`` and ``runs``) can be similar: false
    only if they differ in more runs than similar bags of their sizes do."""
    runs, others = F.col("mine.runs"), F.col("theirs.runs")
    bits = sum((F.bit_count(F.col("mine.sketch")[i].bitwiseXOR(F.col("theirs.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return F.greatest(F.abs(runs - others), bits) <= (runs + others) * ((1 - similarity) / (1 + similarity)) + 1e-9


@F.pandas_udf(T.BinaryType())
def _bags(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield each_text(texts, lambda words: np.concatenate([x.astype(U) for x in shingles(words)]).tobytes())


def bag_similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags as ``shingles`` gives them."""
    (x, n), (y, m) = (np.frombuffer(s, dtype=U).reshape(2, -1) for s in (a, b))
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    shared = int(np.minimum(n[at], m)[x[at] == y].sum())
    return shared / (int(n.sum()) + int(m.sum()) - shared)


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(list(map(bag_similarity, a, b)), dtype="float64")


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``src``, ``dst``) whose texts in ``docs`` (``id``, ``text``) are similar."""
    ids = stored(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "candidate-ids")
    bags = stored(docs.join(broadcast_if_small(ids), "id", "left_semi").select("id", _bags("text").alias("bag")), "candidate-bags")
    joined = pairs.join(bags.select(F.col("id").alias("src"), F.col("bag").alias("a")), "src").join(
        bags.select(F.col("id").alias("dst"), F.col("bag").alias("b")), "dst")
    return joined.where(_similarity("a", "b") >= similarity).select("src", "dst")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts: the id, ``class_id`` (smallest id of the class) and ``kept``
    (whether the row is that one).

    Texts are linked when the bags of their runs of five words have a weighted
    Jaccard similarity of at least ``similarity``; classes are what links
    connect. Case and punctuation don't count. Texts without words are alone in
    their class. Ids are integers. Rows that share an id are one document and
    come out once; a row without an id comes out with a null class and is kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id IS NOT NULL")
    signed = stored(known.select("id", F.md5("text").alias("same"), _signature("text").alias("s")).select("id", "same", "s.*"), "signatures")
    worded = signed.where(F.size("bands") > 0)
    firsts = stored(worded.groupBy("same").agg(
        F.min("id").alias("first"), *(F.first(c).alias(c) for c in ("bands", "sketch", "runs"))), "distinct-texts")
    copies = worded.join(firsts.select("same", "first"), "same").select(F.col("id").alias("src"), F.col("first").alias("dst"))

    banded = firsts.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(banded.join(centres.select("band", "centre"), "band"), "shared-bands")
    tested = stored(shared.where("id <> centre").select(F.col("id").alias("src"), F.col("centre").alias("dst")).distinct(), "centre-pairs")
    links = stored(similar_pairs(tested, known, similarity), "centre-links")

    # Texts that share a band but are not connected yet: compare those outside the centre's group with all others.
    groups = stored(link_components(links), "centre-groups")
    grouped = shared.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    grouped = grouped.join(firsts.select(F.col("first").alias("id"), F.struct("sketch", "runs").alias("mine")), "id")
    outside = grouped.join(groups.select(F.col("id").alias("centre"), F.col("component").alias("main")), "centre", "left").where(
        F.col("group") != F.coalesce("main", "centre")).select("band", F.col("id").alias("other"), F.col("group").alias("apart"), F.col("mine").alias("theirs"))
    across = grouped.join(outside, "band").where((F.col("group") != F.col("apart")) & _may_be_similar(similarity)).select(
        F.greatest("id", "other").alias("src"), F.least("id", "other").alias("dst")).distinct()
    untested = stored(across.join(tested, ["src", "dst"], "left_anti"), "other-pairs")
    more = similar_pairs(untested, known, similarity)

    classes = link_components(copies.unionByName(links).unionByName(more))
    ids = signed.select("id").distinct()
    found = ids.join(classes, "id", "left").select("id", F.coalesce("component", "id").alias("class_id"))
    return found.unionByName(rows.where("id IS NULL").select("id", F.col("id").alias("class_id"))).select(
        F.col("id").alias(id_col), "class_id", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))
