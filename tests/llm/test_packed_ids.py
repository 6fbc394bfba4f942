"""Stored token ids: an exact round trip through files, against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bibliostat.llm import packed_ids

SCHEMA = "doc_id long, text string, start string, file int"


def made_texts() -> list[str | None]:
    """Invented texts, with odd white space, special strings and one long word."""
    pick = random.Random(11)
    parts = ["it's", "Don't", "été", "été", "́x", "ΣΑΣ", "日本語", "<|endoftext|>", "a<|startoftext|>b", "!?", "12345", "x" * 300,
             "\x1c", "!\x1c!", "\x85", "　", " y", "😀", "ﬁ", "İ", "_a_", "word", "Word"]
    text = lambda n: "".join(pick.choice(parts) + pick.choice([" ", "  ", "\n", "\t", "", "\r\n", "\x0b"]) for _ in range(n))
    return [text(pick.randint(1, 40)) for _ in range(150)] + [None, "", " ", text(40_000), "same", "same"]


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 25, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype("<u4")
    data = packed_ids.pack(ids, width)
    assert len(data) == -(-1001 * width // 8)
    assert (packed_ids.unpack(data, width, 0, 1001) == ids).all()
    assert (packed_ids.unpack(data, width, 333, 500) == ids[333:500]).all()
    assert len(packed_ids.unpack(data, width, 5, 5)) == 0


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_stream_equals_the_library(spark, scratch_dir, monkeypatch, vocabulary):
    monkeypatch.setattr(packed_ids, "BLOCK_IDS", 4096)
    file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = made_texts()
    rows = [(3 * i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    path = os.path.join(scratch_dir, "ids")
    packed_ids.write_token_ids(spark.createDataFrame(rows, SCHEMA).repartition(5), path, vocabulary_path=file)

    ids = [np.array(e.ids + [2], dtype="<u4") for e in Tokenizer.from_file(file).encode_batch(
        ["no id"] + [t or "" for t in texts], add_special_tokens=False)]
    starts = np.cumsum([0] + [len(i) for i in ids])
    names = [None] + [r[0] for r in rows[:-1]]
    want = [(name, int(at), len(i), zlib.crc32(i.tobytes())) for name, at, i in zip(names, starts, ids)]
    assert sorted(map(tuple, packed_ids.read_documents(spark, path).collect()), key=lambda r: r[1]) == want
    stream = np.concatenate(ids)
    for start, stop in [(0, 10), (4000, 13_000), (len(stream) - 5, len(stream) + 5), (len(stream), len(stream) + 1)]:
        assert (packed_ids.read_token_ids(spark, path, start, stop) == stream[start:stop]).all()


def test_no_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ids")
    packed_ids.write_token_ids(spark.createDataFrame([], SCHEMA), path)
    assert packed_ids.read_documents(spark, path).collect() == []
    assert len(packed_ids.read_token_ids(spark, path, 0, 5)) == 0
