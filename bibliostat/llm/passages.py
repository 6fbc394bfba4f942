"""Repeated passages, found as spans of consecutive sentences that occur elsewhere.

At every sentence a span starts, and at every sentence one ends: the shortest run of
sentences from there, or up to there, that has enough words. A long sentence is a span by
itself. Equal spans get equal hashes wherever they stand, and together they cover every
sentence of a shared passage that has enough words. Of each repeated span the
first occurrence stays, and the sentences of all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import broadcast_if_small, stored
from .hashing import Words, in_portions, range_hashes, running_sums

SPAN_WORDS = 20


IS_MARK = np.isin(np.arange(256), list(b".!?"))
IS_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))


def sentence_starts(words: Words) -> np.ndarray:
    """Numbers of the words that begin a sentence: the first of each text, and those after a
    line feed or after a full stop, question or exclamation mark with white space behind it."""
    data = words.data
    breaks = data == 10
    breaks[:-1] |= IS_MARK[data[:-1]] & IS_SPACE[data[1:]]
    passed = np.searchsorted(np.flatnonzero(breaks), words.start)
    first = np.ones(len(passed), dtype=bool)
    first[1:] = (passed[1:] != passed[:-1]) | (words.text[1:] != words.text[:-1])
    return np.flatnonzero(first)


def sentence_spans(texts: list[str]) -> pd.DataFrame:
    """One row per span: ``text`` number, ``at`` (its first sentence in the text), ``length`` in sentences, ``hash``."""
    words = Words(texts)
    starts = sentence_starts(words)
    text = words.text[starts]
    numbers = np.arange(len(starts))
    bounds = np.append(starts, len(words.hash))
    first_of_text = np.searchsorted(text, text)
    last = np.searchsorted(bounds, starts + SPAN_WORDS)
    onward = last <= np.searchsorted(text, text, side="right")
    first = np.searchsorted(bounds, bounds[1:] - SPAN_WORDS, side="right") - 1
    back = first >= first_of_text
    back[back] = last[first[back]] != numbers[back] + 1  # else the same span starts there
    begin, end = np.append(numbers[onward], first[back]), np.append(last[onward], numbers[back] + 1)
    hashes = range_hashes(running_sums(words.hash), bounds[begin], bounds[end])
    return pd.DataFrame({"text": text[begin], "at": begin - first_of_text[begin], "length": end - begin,
                         "hash": hashes.view(np.int64)})


def _spans(docs: DataFrame) -> DataFrame:
    """Spans of all texts: ``docs`` has ``key``, ``id`` and ``text``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in in_portions(texts):
                spans = sentence_spans(texts[a:b])
                part = batch.iloc[a:b].iloc[spans.pop("text").to_numpy()]
                yield spans.assign(key=part["key"].to_numpy(), id=part["id"].array)[["key", "id", "at", "length", "hash"]]

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("key", "id", "text").mapInPandas(read, f"key long, id {kind}, at int, length int, hash long")


CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_sentences", T.LongType()),
                    T.StructField("n_removed", T.LongType())])


def cut_sentences(text: str | None, spans) -> tuple[str | None, int, int]:
    """The text without the sentences of ``spans`` (``at``, ``length``), each with what follows it
    up to the next one; the number of sentences, and of those removed."""
    words = Words([text or ""])
    starts = words.start[sentence_starts(words)]
    gone = np.zeros(len(starts), dtype=bool)
    for span in spans if spans is not None else ():
        gone[span["at"]:span["at"] + span["length"]] = True
    if not gone.any():
        return text, len(starts), 0
    raw, bounds = text.encode("utf-8", "replace"), [*starts, len(words.data) - 1]
    kept = [raw[:bounds[0]], *(raw[a:b] for a, b, g in zip(bounds, bounds[1:], gone) if not g)]
    return b"".join(kept).decode("utf-8"), len(starts), int(gone.sum())


@F.pandas_udf(CUT)
def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cut_sentences(t, s) for t, s in zip(text, spans)], columns=["text", "n_sentences", "n_removed"])


def text_key(id_col: str, text_col: str) -> Column:
    """Names a row by id and text; only rows equal in both share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and a struct column ``passages``:
    ``n_sentences`` and ``n_removed``.

    The first occurrence is the one with the smallest id (null first), then the
    earliest in the text. Case and punctuation don't count in comparing. Null
    texts stay null, texts without a repeated span stay as they are, and rows
    equal in id and text count as one. A column ``passages`` is replaced.
    """
    names = [c for c in docs.columns if c != "passages"]
    key = text_key(id_col, text_col)
    spans = stored(_spans(docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "sentence-spans")
    place = F.struct("id", "key", "at")
    repeated = stored(spans.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first <> last").select("hash", "first"), "repeated-spans")
    later = spans.join(broadcast_if_small(repeated), "hash").where(~place.eqNullSafe(F.col("first")))
    per_text = stored(later.groupBy("key").agg(F.collect_set(F.struct("at", "length")).alias("spans")), "removed-spans")
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), key.alias("key")).join(
        broadcast_if_small(per_text, 20_000), "key", "left")
    cut = joined.select("row", _cut(F.col(f"row.`{text_col}`"), F.col("spans")).alias("cut"))
    return cut.select(*(F.col("cut.text" if c == text_col else f"row.`{c}`").alias(c) for c in names),
                      F.struct("cut.n_sentences", "cut.n_removed").alias("passages"))
