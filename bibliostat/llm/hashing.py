"""Hashes of words, of byte ranges and of word runs, for whole texts at a time in numpy.

A text's bytes get running sums of table values times powers of an odd number
(all modulo 2**64). The difference of two sums, divided by the power at its
start, names the bytes between them wherever they stand, so any number of
ranges is hashed without looking at their bytes again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that all their bits look random."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * U(BASE))
#: Bytes of words: digits, letters and all of non-ASCII characters.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)


@lru_cache(maxsize=8)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    both = []
    for base in (BASE, INVERSE):
        steps = np.full(n, base, dtype=U)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over bytes (uint8) or hashes, one number more than there are of them."""
    powers, _ = _powers(max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=U)
    np.cumsum((BYTE_VALUES[data] if data.dtype == np.uint8 else data) * powers[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, inverse = _powers(max(16, (len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words; all words are one run if they are fewer."""
    if not len(words):
        return words
    n = max(1, len(words) - length + 1)
    total = np.zeros(n, dtype=U)
    for k in range(min(length, len(words))):
        total = total * U(BASE) + words[k:k + n]
    return mix(total)


SMALL_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Words:
    """The words of many texts at once, A-Z lower-cased. For every word: ``hash``, ``start`` (its first
    byte in ``data``) and ``text`` (number of its text). ``data`` holds all texts' UTF-8 bytes,
    each text from its place in ``begins`` on and followed by a blank."""

    def __init__(self, texts: list[str]):
        raw = [t.encode("utf-8", "replace") for t in texts]
        self.data = SMALL_LETTERS[np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)]
        self.begins = np.cumsum([0] + [len(r) + 1 for r in raw])
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[1:] = IN_WORD[self.data]
        edges = np.diff(inside)
        self.start = np.flatnonzero(edges == 1)
        self.hash = range_hashes(running_sums(self.data), self.start, np.flatnonzero(edges == -1))
        self.text = np.searchsorted(self.begins, self.start, side="right") - 1

    def lines(self) -> np.ndarray:
        """Number of each word's line in its text; lines end at a line feed."""
        feeds = np.flatnonzero(self.data == 10)
        return np.searchsorted(feeds, self.start) - np.searchsorted(feeds, self.begins)[self.text]

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hash, np.searchsorted(self.text, np.arange(1, len(self.begins) - 1)))


def in_portions(texts: list[str] | list[bytes], size: int = 1 << 20):
    """Ranges (from, to) of texts of about ``size`` characters together, one text at least."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
