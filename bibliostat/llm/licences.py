"""Licence notices found through a positional index of rare licence words.

Each notice template is a short phrase with a mandatory key phrase inside it. The
template words are weighted by inverse document frequency over the templates.
A file is looked up by its rarest licence words: each place of such a word
fixes where the template would have to start, the template's other words are
checked at their relative positions, and the key phrase must be complete.
Everything is one pass of column functions over each row, so nothing shuffles.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import words_of

#: Phrases that are reported with their places: label and words.
BASE = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Further notices: label, whole notice, and the key phrase that must be complete in it.
NOTICES = [
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version", "apache license"),
    ("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0", "cc0"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
]


def _templates() -> list[tuple[str, list[str], list[str], int]]:
    """Label, words, key words and the key's place in the words, base phrases first."""
    rows = [(label, phrase, phrase) for label, phrase in BASE.items()] + NOTICES
    found = []
    for label, notice, key in rows:
        words, parts = notice.split(), key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(parts)] == parts)
        found.append((label, words, parts, at))
    return found


TEMPLATES = _templates()
#: In how many templates a word occurs: the fewer, the higher its inverse document frequency.
FREQUENCY = Counter(w for _, words, _, _ in TEMPLATES for w in set(words))


def _rarest(key: list[str]) -> int:
    """Place in the key phrase of its rarest word; of equally rare ones the longest."""
    return min(range(len(key)), key=lambda i: (FREQUENCY[key[i]], -len(key[i]), i))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text.

    Columns: the id; ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the number of places of the base phrases and the smallest and largest start
    (words from 0; null when there is none); ``base_labels`` and ``labels``,
    distinct, sorted and comma-joined; ``score``, the largest share of a found
    notice's words that stand in their places, 0 without any. One output row
    per input row; null and empty texts have no words. Other columns are not read.
    """
    rare = sorted({key[_rarest(key)] for _, _, key, _ in TEMPLATES})
    words = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words"))
    anchors = words.select(
        "*",
        F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(i.alias("at"), w.alias("word"))))
                        ).alias("anchors"),
    )

    def places(words: list[str], key: list[str], at: int) -> F.Column:
        """Where the key phrase is complete: its start, and the share of the notice's words in place."""
        r = _rarest(key)
        starts = F.transform(F.filter("anchors", lambda a: a["word"] == key[r]), lambda a: a["at"] - r)

        def complete(s):
            test = s >= 0
            for j, word in enumerate(key):
                if j != r:
                    test = test & F.coalesce(F.get("words", s + j) == word, F.lit(False))
            return test

        def share(s):
            hits = sum((F.when(F.get("words", F.greatest(s - at + j, F.lit(0))) == w, 1).otherwise(0)
                        for j, w in enumerate(words)), F.lit(0))
            return F.struct(s.alias("start"), (hits / len(words)).alias("share"))

        return F.transform(F.filter(starts, complete), share)

    none = F.array().cast("array<struct<start:int,share:double>>")
    placed = anchors.select(id_col, F.size("words").cast("long").alias("n_words"), *(
        F.when(F.size("anchors") == 0, none).otherwise(places(words, key, at)).alias(f"t{i}")
        for i, (_, words, key, at) in enumerate(TEMPLATES)))
    labels = lambda n: F.array_join(F.array_sort(F.array_compact(F.array(*(
        F.when(F.size(f"t{i}") > 0, F.lit(TEMPLATES[i][0])) for i in range(n))))), ",")
    base = F.concat(*(F.col(f"t{i}.start") for i in range(len(BASE))))
    every = F.concat(*(F.col(f"t{i}.share") for i in range(len(TEMPLATES))))
    return placed.select(
        id_col, "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(len(BASE)).alias("base_labels"), labels(len(TEMPLATES)).alias("labels"),
        F.coalesce(F.array_max(every), F.lit(0.0)).alias("score"),
    )
