"""Token counts of whole texts by byte-pair merging, without building identifiers.

The vocabulary file gives the merge ranks. A text is normalised and cut into
words as the file prescribes; within a word the adjacent pair of lowest rank is
merged again and again. A heap holds the known pairs and a linked list the
remaining symbols, so a word of n symbols costs O(n log n) however long it is.
The count is the initial symbols minus the merges.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Words whose counts a Python worker remembers; all are dropped when it is full.
REMEMBERED_WORDS = 1_000_000
SUPPORTED = ["NFC", "Replace", "Lowercase"]
#: White space as the vocabulary's own patterns understand it.
SPACE = r"\t-\r\x85\p{Z}"
#: For texts of ASCII and the Latin letters up to U+017F the built-in pattern engine does, and is faster.
LATIN_LETTERS = r"\xC0-\xD6\xD8-\xF6\xF8-\u017F"
LATIN = {r"\p{L}": "a-z" + LATIN_LETTERS, r"\p{N}": "0-9\xB2\xB3\xB9\xBC-\xBE", r"\s": r"\t-\r \x85\xA0"}
BEYOND_LATIN = re.compile(rf"[^\x00-\x7F{LATIN_LETTERS}]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class PairMerger(dict):
    """Token counts by word, worked out on first use."""

    def __init__(self, vocabulary_path: str):
        super().__init__()
        with open(vocabulary_path, encoding="utf-8") as file:
            spec = json.load(file)
        if [n["type"] for n in spec["normalizer"]["normalizers"]] != SUPPORTED:
            raise ValueError(f"{vocabulary_path}: only lower-casing word-end vocabularies are supported")
        end = spec["model"]["end_of_word_suffix"]
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + end] for c in letters]
        self.base = 1 << max(ids.values()).bit_length()
        self.merged = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merged[ids[left] * self.base + ids[right]] = (rank, ids[left + right])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", SPACE))
        for name, letters in LATIN.items():
            pattern = pattern.replace(name, letters)
        self.latin_words = re.compile(pattern)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        raw = word.encode("utf-8")
        count = self[word] = self.merge([*(self.inner[b] for b in raw[:-1]), self.last[raw[-1]]])
        return count

    def merge(self, symbols: list[int]) -> int:
        """The number of symbols left when no known pair remains."""
        n, base, merged = len(symbols), self.base, self.merged
        heap = [found[0] * n + i for i in range(n - 1)
                if (found := merged.get(symbols[i] * base + symbols[i + 1]))]
        heapify(heap)
        before, after, left = list(range(-1, n - 1)), list(range(1, n + 1)), n
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            found = merged.get(symbols[i] * base + symbols[j])
            if not found or found[0] != rank:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = found[1], -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merged.get(symbols[i] * base + symbols[k]):
                    heappush(heap, found[0] * n + i)
            h = before[i]
            if h >= 0 and (found := merged.get(symbols[h] * base + symbols[i])):
                heappush(heap, found[0] * n + h)
        return left

    def count(self, text: str) -> int:
        """Tokens of one text. A special token's own spelling counts as one token."""
        parts = self.special.split(text) if "<|" in text else [text]
        total = len(parts) - 1
        for part in parts:
            words = self.latin_words
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                if BEYOND_LATIN.search(part):
                    words = self.words
            total += sum(map(self.__getitem__, words.findall(part.lower())))
        return total


@lru_cache(maxsize=2)
def merger(vocabulary_path: str | None) -> PairMerger:
    return PairMerger(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``vocabulary_path`` is opened on the executors; by default it is the word
    vocabulary in the folder that ``TOKENIZER_DIR`` names there. One output row
    per input row, repeated rows included; a null or empty text has 0 tokens.
    Other input columns are not read, so their names cannot clash.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = merger(vocabulary_path)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
