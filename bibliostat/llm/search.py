"""Ranked search for many queries at once over all documents, by Block-Max MaxScore.

Documents are indexed in shards. A shard holds, for each term that a query asks
for, the documents with the term in blocks of neighbouring documents: one byte for
the place in the block and as few bytes as fit for the count. Beside each block
stand the counts and lengths that can give its highest score, whatever the
corpus statistics turn out to be, so the index is written in one pass.

A query adds up the lists of a shard from the highest bound to the lowest. As soon
as the bounds of the remaining lists together can't reach the k-th best score,
documents found only there are out; those found before are looked up in the
remaining lists, and only in blocks whose maximum can still lift them. Each task
keeps its best documents from shard to shard, and the tasks' lists are merged.

The score is a variant of BM25 in whole numbers, so it is the same on every machine.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored
from .hashing import in_portions

TOP = 50
#: Documents in a block; a place in it fits a byte.
BLOCK = 256
SHARD_DOCS = 16_384
SHARD_CHARS = 1 << 26
#: Queries that are searched together; more take several passes over the documents.
BATCH = 10_000
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
INDEX = ("n_docs long, n_terms long, ids array<long>, lengths array<long>, terms array<int>, term_docs array<long>, term_blocks array<long>, "
         "blocks array<int>, block_ends array<long>, places binary, counts binary, width int, "
         "peak_ends array<long>, peak_counts array<long>, peak_lengths array<long>")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _index_shard(ids: list[int], texts: list[str | None], numbers: dict[bytes, int]) -> dict:
    """One row of the index; ``numbers`` gives the number (from 1) of each wanted term."""
    lengths, found = np.zeros(len(ids), dtype=np.int64), []
    for doc, text in enumerate(texts):
        terms = terms_of(text)
        lengths[doc] = len(terms)
        known = np.fromiter(map(numbers.get, terms, repeat(0)), dtype=np.int64, count=len(terms))
        found.append(known[known > 0] * len(ids) + doc)
    postings, counts = np.unique(np.concatenate(found), return_counts=True)
    term, doc = np.divmod(postings, len(ids))
    in_block = term * (len(ids) // BLOCK + 1) + doc // BLOCK
    block_at = np.flatnonzero(np.diff(in_block, prepend=-1))
    block_no = np.repeat(np.arange(len(block_at)), np.diff(block_at, append=len(doc)))
    term_at = np.flatnonzero(np.diff(term[block_at], prepend=-1))

    # A score grows with the count and falls with the length: by falling count,
    # only documents shorter than all before them in the block can score highest.
    order = np.lexsort((lengths[doc], -counts, block_no))
    beyond = lengths.max(initial=0) + 1
    shortest = np.minimum.accumulate(lengths[doc][order] - block_no * beyond)
    peak = order[np.diff(shortest, prepend=beyond) < 0]
    width = int(counts.max(initial=1)).bit_length() + 7 >> 3
    return {
        "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum()), "ids": ids, "lengths": lengths,
        "terms": term[block_at][term_at], "term_docs": np.add.reduceat(np.ones_like(doc), block_at[term_at]) if len(doc) else doc,
        "term_blocks": np.append(term_at[1:], len(block_at)) if len(doc) else doc,
        "blocks": doc[block_at] // BLOCK, "block_ends": np.append(block_at[1:], len(doc)) if len(doc) else doc,
        "places": (doc % BLOCK).astype(np.uint8).tobytes(),
        "counts": counts.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), "width": width,
        "peak_ends": np.cumsum(np.bincount(block_no[peak], minlength=len(block_at))),
        "peak_counts": counts[peak], "peak_lengths": lengths[doc[peak]],
    }


def build_index(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """The stored index of the wanted terms, one row for each shard of documents."""
    schema = pa.schema([(f.name, {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
                                  "array<bigint>": pa.list_(pa.int64())}[f.dataType.simpleString()])
                        for f in docs.sparkSession.createDataFrame([], INDEX).schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, chars = [], [], 0
        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_index_shard(ids, texts, numbers)], schema)

        for batch in batches:
            new_ids, new_texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in in_portions(new_texts):
                ids += new_ids[a:b]
                texts += new_texts[a:b]
                chars += sum(map(len, new_texts[a:b]))
                if len(ids) >= SHARD_DOCS or chars >= SHARD_CHARS:
                    yield shard()
                    ids, texts, chars = [], [], 0
        if ids:
            yield shard()

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(id_col).isNotNull())
    return stored(rows.mapInArrow(read, INDEX), "search-index")


class Shard:
    """One row of the index, with this corpus's highest scores of its blocks and terms."""

    def __init__(self, row: dict, mean: Callable[[np.ndarray], np.ndarray], weights: np.ndarray):
        array = lambda name: np.asarray(row[name], dtype=np.int64)
        self.ids, self.blocks, self.ends, self.term_ends = array("ids"), array("blocks"), array("block_ends"), array("term_blocks")
        self.norms, terms = mean(array("lengths")), array("terms")
        self.places = np.frombuffer(row["places"], dtype=np.uint8)
        self.counts, self.width = np.frombuffer(row["counts"], dtype=np.uint8).reshape(-1, row["width"]), row["width"]
        self.at = {t: i for i, t in enumerate(terms.tolist())}
        self.weights = weights[terms]
        by_block = np.repeat(np.arange(len(terms)), np.diff(self.term_ends, prepend=0))
        peaks = _share(array("peak_counts"), mean(array("peak_lengths")))
        self.block_best = np.maximum.reduceat(peaks, np.append(0, array("peak_ends")[:-1])) * self.weights[by_block] if len(peaks) else peaks
        self.term_best = np.maximum.reduceat(self.block_best, np.append(0, self.term_ends[:-1])) if len(peaks) else peaks

    def span(self, term: int) -> slice:
        return slice(self.term_ends[term - 1] if term else 0, self.term_ends[term])

    def scores(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a term in the given ones of its blocks, which are unpacked here."""
        first = np.where(blocks > 0, self.ends[blocks - 1], 0)
        sizes = self.ends[blocks] - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        doc = np.repeat(self.blocks[blocks] * BLOCK, sizes) + self.places[at]
        counts = np.zeros((len(at), 8), dtype=np.uint8)
        counts[:, :self.width] = self.counts[at]
        return doc, self.weights[term] * _share(counts.view("<i8")[:, 0], self.norms[doc])


def _share(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores; equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def search_shard(shard: Shard, query: list[int], best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores, ids) after this shard's documents have competed."""
    terms = sorted((shard.at[t] for t in query if t in shard.at), key=lambda t: -shard.term_best[t])
    rest = np.append(np.cumsum(shard.term_best[terms][::-1])[::-1], 0)
    least = int(best[0][-1]) if len(best[0]) == top else 1
    if rest[0] < least:
        return best
    scores, essential = np.zeros(len(shard.ids), dtype=np.int64), 0
    while essential < len(terms) and rest[essential] >= least:
        term = terms[essential]
        span = shard.span(term)
        doc, added = shard.scores(term, np.arange(span.start, span.stop))
        scores[doc] += added
        essential += 1
        if len(shard.ids) > top:  # scores only grow, so the k-th best so far must be reached in the end
            least = max(least, int(np.partition(scores, -top)[-top]))

    # What the remaining lists can still add, by block of documents.
    room = np.zeros(len(shard.ids) // BLOCK + 1, dtype=np.int64)
    for term in terms[essential:]:
        room[shard.blocks[shard.span(term)]] += shard.block_best[shard.span(term)]
    doc = np.flatnonzero(scores)
    for term in terms[essential:]:
        doc = doc[scores[doc] + room[doc // BLOCK] >= least]
        span = shard.span(term)
        alive = np.zeros(len(room), dtype=bool)
        alive[doc // BLOCK] = True
        found, added = shard.scores(term, span.start + np.flatnonzero(alive[shard.blocks[span]]))
        scores[found] += np.where(scores[found] > 0, added, 0)
        room[shard.blocks[span]] -= shard.block_best[span]
    doc = doc[scores[doc] >= least]
    return _best(np.append(best[0], scores[doc]), np.append(best[1], shard.ids[doc]), top)


def _search_batch(docs: DataFrame, queries: dict, id_col: str, text_col: str, top: int) -> DataFrame:
    """Best documents of each task for each query (a list of its terms by key): ``query`` (its place), ``doc_id``, ``score``."""
    numbers = {t: i for i, t in enumerate(sorted({t for terms in queries.values() for t in terms}), 1)}
    wanted = [sorted({numbers[t] for t in terms}) for terms in queries.values()]
    index = build_index(docs, numbers, id_col, text_col)
    n, total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n, total = n or 0, total or 0
    weights = np.zeros(len(numbers) + 1, dtype=np.int64)
    pairs = index.select(F.explode(F.arrays_zip("terms", "term_docs")).alias("t")).groupBy("t.terms").agg(F.sum("t.term_docs"))
    for term, df in pairs.collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))

    def norms(lengths: np.ndarray) -> np.ndarray:
        if 50 * n * int(lengths.max(initial=0)) >= 1 << 63:
            lengths = lengths.astype(object)
        return 50 + (50 * n * lengths // max(total, 1)).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(wanted)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard({name: column[i].values if isinstance(column[i], pa.ListScalar) else column[i].as_py()
                               for name, column in zip(batch.schema.names, batch.columns)}, norms, weights)
                best = [search_shard(shard, query, b, top) for query, b in zip(wanted, best)]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])),
            pa.array(np.concatenate([nothing, *(b[1] for b in best)])), pa.array(np.concatenate([nothing, *(b[0] for b in best)])),
        ], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           key_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score for each query: the query's key, ``rank`` (from 1), ``doc_id``, ``score``.

    Every whole text is searched. Rows of ``queries`` with one key (null is a key
    too) are one query, and a term counts once in it. Documents without any of the
    terms are not returned, so a query may have fewer rows or none. Equal scores
    go by ascending id. A null text has no terms; documents without an id are left
    out. Equal documents are ranked side by side. Other columns are not read.
    """
    asked = queries.select(F.col(key_col).alias("key"), F.col(query_col).alias("text"))
    batches = -(-asked.count() // BATCH)
    found = []
    for number in range(batches):
        terms = defaultdict(set)
        for key, text in asked.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == number).toLocalIterator():
            terms[key].update(terms_of(text))
        keys = docs.sparkSession.createDataFrame(list(enumerate(terms)), f"query int, key {asked.schema['key'].dataType.simpleString()}")
        found.append(_search_batch(docs, terms, id_col, text_col, top).join(F.broadcast(keys), "query"))
    if not found:
        return asked.select(F.col("key").alias(key_col), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    best = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("key").alias(key_col), "rank", "doc_id", "score")
