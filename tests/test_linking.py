"""Reference linking against a comparison of all pairs."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from bibliostat.operators.linking import DESCRIPTION, _rarest_first, link_references
from bibliostat.plans import reports

SPACE = " \t\n\x0b\f\r\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def compared(doi):
    doi = (doi or "").strip(SPACE)
    return (doi[4:] if doi[:4].lower() == "doi:" else doi).strip(SPACE).lower() or None


def words(row) -> frozenset[str]:
    text = unicodedata.normalize("NFKC", " ".join(row[f] for f in DESCRIPTION if row[f] is not None)).lower()
    letters = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return frozenset(letters.split())


def all_pairs(rows) -> set[tuple]:
    known = [(w, d) for r in rows if (w := words(r)) and (d := compared(r["doi"]))]
    by_word = defaultdict(set)
    for i, (w, _) in enumerate(known):
        for x in w:
            by_word[x].add(i)
    found = set()
    for r in rows:
        mine = words(r)
        if compared(r["doi"]) or not mine:
            continue
        best = defaultdict(float)
        for i in set().union(*(by_word[x] for x in mine)):
            theirs, doi = known[i]
            best[doi] = max(best[doi], len(mine & theirs) / len(mine | theirs))
        top = max(best.values(), default=0)
        dois = [d for d, s in best.items() if s == top]
        if top >= 0.7 and len(dois) == 1:
            found.add((r["ref_id"], dois[0], top))
    return found


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_equals_all_pairs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/reference_lists.parquet").collect()
    want = all_pairs(rows)
    found = reports.reference_list_linking(spark, tables).collect()
    assert len(want) > 20
    assert len(found) == len({r["ref_id"] for r in found}) or folder == "odd_dir"
    assert {tuple(r) for r in found} == want


def test_ties_and_blanks(spark):
    schema = "ref_id long, doi string, " + ", ".join(f"{f} string" for f in DESCRIPTION)
    row = lambda i, doi, title, author=None: (i, doi, author, title, None, None, None, None)
    rows = [
        row(1, "10.1/A", "one two three four five six seven"), row(2, " DOI: 10.1/a ", "One, two: three four five six SEVEN eight"),
        row(3, None, "seven six five four three two one"), row(4, " ", "one two three four five six seven eight nine"),
        row(5, "10.1/b", "Editorial"), row(6, "10.1/c", "editorial"), row(7, None, "EDITORIAL"), row(8, "doi:", "!?"),
        row(9, None, None), row(10, None, "one two three"), row(11, "10.1/d", "ét\xe9 ﬁn"), row(12, None, "\xc9té", "FIN"),
    ]
    found = {r["ref_id"]: (r["doi"], r["similarity"]) for r in link_references(spark.createDataFrame(rows, schema)).collect()}
    assert found == {3: ("10.1/a", 1.0), 4: ("10.1/a", 8 / 9), 12: ("10.1/d", 1.0)}
    assert link_references(spark.createDataFrame([], schema)).collect() == []


def test_sets_are_joined_by_numbers_only(spark, scratch_dir):
    """Whole texts must not travel with each of their words: what is joined holds numbers, the rarest word first."""
    sets = spark.createDataFrame(
        [(1, ["a", "b", "c"], "10.1/a"), (2, ["a", "b"], None), (3, ["a"], None)], "number long, words array<string>, first_doi string")
    ranked = _rarest_first(sets, f"{scratch_dir}/order")
    assert dict(ranked.dtypes) == {"number": "bigint", "first_doi": "string", "ranks": "array<bigint>"}
    ranks = {r["number"]: r["ranks"] for r in ranked.collect()}
    assert ranks[1][1:] == ranks[2] and ranks[2][1:] == ranks[3] and len(ranks[3]) == 1
