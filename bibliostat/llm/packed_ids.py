"""Token ids of a corpus as one stream of fixed-width numbers, stored in blocks.

An id takes as many bits as the largest one of the vocabulary needs. The stream
holds all documents by ascending id, each closed by an end token. It is stored as
a table of blocks: Parquet brings the commit of finished tasks, any file system that
Spark can reach, and statistics that lead a reader to the blocks it wants. Since
the width is fixed, numpy unpacks a whole block at once, and the place of any
token follows from its number.

Below the folder given, ``blocks`` holds ``file`` (number of the writing task), ``first``
(place of the block's first token in that file's part of the stream), ``n_ids``,
``width``, ``data`` and ``docs``: the documents with tokens in the block, each with its
``start`` in the file's part and all its ``n_tokens``. ``files`` holds the place of each part.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from .hashing import in_portions
from .tokens import byte_letters

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
#: Words that a Python worker remembers; all are dropped beyond it. Longer ones than ``LONG_WORD`` bytes are not kept.
REMEMBERED_WORDS = 1_800_000
LONG_WORD = 100
#: Widths for which numpy has a type.
WHOLE_BYTES = (8, 16, 32)
BYTE_LETTERS = dict(enumerate(byte_letters()))
#: Letters up to U+00FF, which lower-case one by one, and common marks after them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#*$%&]*)")
BLOCKS = "file int, first long, n_ids int, width int, data binary, docs array<struct<doc_id:{id}, start:long, n_tokens:long>>"


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each id, one after the other, low bits first."""
    if width in WHOLE_BYTES:
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(data: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` up to ``stop``; others are not touched."""
    if width in WHOLE_BYTES:
        return np.frombuffer(data, dtype=f"<u{width // 8}")[start:stop].astype("<u4")
    at = np.arange(start, stop, dtype=np.int64) * width
    raw = np.frombuffer(data + bytes(8), dtype=np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(raw, 8)[at >> 3].copy().view("<u8")[:, 0]
    return (words >> (at & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")


class Encoder(dict):
    """Ids of texts as the tokenizers library gives them, without begin and end tokens.

    Where the vocabulary ignores white space, a text's ids are those of its words in a
    row, and each word is encoded once and remembered. Of plain words, the letters and
    the marks after them are remembered apart, and the library's model merges the
    letters. Otherwise whole texts are encoded.
    """

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.width = max(self.library.get_vocab(with_added_tokens=True).values()).bit_length()
        together, alone, padded = (self._ids(t) for t in (["a b", "a\r\n\tb"], ["a", "b"], [" a", "b\n"]))
        self.by_word = together == [b"".join(alone)] * 2 and alone == padded
        self.plain = self.by_word and self._ids(["Être?!", "ab"]) == [self._merge("être") + self._ids(["?!"])[0], self._merge("ab")]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def _merge(self, letters: str) -> bytes:
        in_bytes = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(in_bytes)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        found = PLAIN_WORD.fullmatch(text) if self.plain else None
        if not found:
            ids = array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        elif found[2] or not text.islower():
            ids = self[found[1].lower().encode()] + (self[found[2].encode()] if found[2] else b"")
        else:
            ids = self._merge(text)
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        known = (b"".join(map(self.__getitem__, t.split())) for t in texts) if self.by_word else (
            self._ids([t.decode() for t in texts]))
        return [np.frombuffer(ids, dtype="<u4") for ids in known]


@lru_cache(maxsize=2)
def encoder(path: str | None) -> Encoder:
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def write_token_ids(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                    vocabulary_path: str | None = None, end_id: int = END_ID) -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, into the new folder ``path``.

    ``vocabulary_path`` is opened on the executors; by default it is the word
    vocabulary in the folder that ``TOKENIZER_DIR`` names there. Documents go by
    ascending id, nulls first, and equal ids by text. A null or empty text is the
    end token alone. Equal rows are written each. Other columns are not read.
    """
    schema = f"{BLOCKS.format(id=docs.schema[id_col].dataType.simpleString())}"
    arrow_id = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    doc_type = pa.struct([("doc_id", arrow_id), ("start", pa.int64()), ("n_tokens", pa.int64())])
    types = pa.schema([("file", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("width", pa.int32()),
                       ("data", pa.binary()), ("docs", pa.list_(doc_type))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary_path)
        width = max(words.width, end_id.bit_length())
        file, first, stream, inside = TaskContext.get().partitionId(), 0, np.zeros(0, dtype="<u4"), []

        def blocks(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal first, stream, inside
            while len(stream) >= least:
                ids, stream = stream[:BLOCK_IDS], stream[BLOCK_IDS:]
                end = first + len(ids)
                held = [d for d in inside if d["start"] < end]
                yield pa.RecordBatch.from_pylist([{"file": file, "first": first, "n_ids": len(ids), "width": width,
                                                   "data": pack(ids, width), "docs": held}], types)
                inside = [d for d in held[-1:] if d["start"] + d["n_tokens"] > end] + inside[len(held):]
                first = end

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()]
            for a, b in in_portions(texts):
                parts, at = [stream], first + len(stream)
                for name, ids in zip(names[a:b], words.encode(texts[a:b])):
                    parts += [ids, np.array([end_id], dtype="<u4")]
                    inside.append({"doc_id": name, "start": at, "n_tokens": len(ids) + 1})
                    at += len(ids) + 1
                stream = np.concatenate(parts)
                yield from blocks(BLOCK_IDS)
        yield from blocks(1)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("text", F.col("text").cast("binary"))
    in_order.mapInArrow(write, schema).write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), "size").write.parquet(f"{path}/files")


def read_token_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` up to ``stop`` of the whole stream, from just the blocks that hold them."""
    blocks, files = (spark.read.parquet(f"{path}/{name}") for name in ("blocks", "files"))
    found = []
    for part in files.where((F.col("before") < stop) & (F.col("before") + F.col("size") > start)).orderBy("file").collect():
        low, high = start - part["before"], stop - part["before"]
        wanted = blocks.where((F.col("file") == part["file"]) & (F.col("first") < high) & (F.col("first") > low - BLOCK_IDS))
        for b in wanted.select("first", "n_ids", "width", "data").orderBy("first").toLocalIterator():
            found.append(unpack(b["data"], b["width"], max(0, low - b["first"]), max(0, min(b["n_ids"], high - b["first"]))))
    return np.concatenate([np.zeros(0, dtype="<u4"), *found])


@F.pandas_udf(T.LongType())
def _joined_crc32(pieces: pd.Series) -> pd.Series:
    """The checksum of pieces in a row (``at``, ``size`` in bytes, ``crc``), from their own checksums."""
    def joined(parts) -> int:
        whole = 0
        for part in sorted(parts, key=lambda p: p["at"]):
            zeros = bytes(part["size"])
            whole = crc32(zeros, whole) ^ crc32(zeros) ^ part["crc"]
        return whole

    return pieces.map(joined)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a stored stream: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` with the end
    token, and ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers, unpacked from the blocks."""
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                file, first, n_ids, width, data, docs = (column[b] for column in batch.columns)
                docs, ids = docs.values, unpack(data.as_py(), width.as_py(), 0, n_ids.as_py())
                starts, sizes = (docs.field(name).to_numpy() for name in ("start", "n_tokens"))
                low = np.maximum(starts - first.as_py(), 0)
                high = np.minimum(starts + sizes - first.as_py(), len(ids))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(docs), file.as_py(), dtype=np.int32)), docs.field("doc_id"), pa.array(starts), pa.array(sizes),
                    pa.array(low + first.as_py()), pa.array(4 * (high - low)),
                    pa.array([crc32(ids[i:j]) for i, j in zip(low, high)], type=pa.int64()),
                ], ["file", "doc_id", "start", "n_tokens", "at", "size", "crc"])

    pieces = blocks.select("file", "first", "n_ids", "width", "data", "docs").mapInArrow(
        check, f"file int, doc_id {id_type}, start long, n_tokens long, at long, size long, crc long")
    complete = F.col("size") == 4 * F.col("n_tokens")
    cut = pieces.where(~complete).groupBy("file", "doc_id", "start", "n_tokens").agg(
        F.collect_list(F.struct("at", "size", "crc")).alias("pieces"))
    whole = pieces.where(complete).select("file", "doc_id", "start", "n_tokens", F.col("crc").alias("ids_crc32"))
    found = whole.unionByName(cut.select("file", "doc_id", "start", "n_tokens", _joined_crc32("pieces").alias("ids_crc32")))
    return found.join(spark.read.parquet(f"{path}/files"), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
