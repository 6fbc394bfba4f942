"""Reviewer suggestions and impact figures against plain-Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from bibliostat.plans import reports
from bibliostat.sources.tables import read_records


def suggestions(records, min_shared: int = 3, top: int = 5) -> set[tuple]:
    cites, authors, wrote = (defaultdict(set) for _ in range(3))
    for r in records:
        if r.doi is None:
            continue
        cites[r.doi] |= {x.doi for x in r.reference or [] if x is not None and x.doi and x.doi.strip(" ")}
        names = {((a.given or "") + (a.family or "")).strip(" ") if a is not None else "" for a in r.author or []} - {"", "unknown"}
        authors[r.doi] |= names
        for n in names:
            wrote[n].add(r.doi)
    knows = {n: set().union(*(cites[d] for d in dois)) for n, dois in wrote.items()}
    who = defaultdict(set)
    for n, dois in knows.items():
        for d in dois:
            who[d].add(n)
    found = set()
    for doi in set(cites):
        close = {b for a in authors[doi] for x in wrote[a] for b in authors[x]}
        shared = {n: len(knows[n] & cites[doi]) for n in set().union(*(who[d] for d in cites[doi])) - close}
        best = sorted((-s, n) for n, s in shared.items() if s >= min_shared)[:top]
        found |= {(doi, rank, n, -s) for rank, (s, n) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_suggestions_on_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = suggestions(read_records(spark, tables).select("doi", "author", "reference").collect())
    found = [tuple(r) for r in reports.reviewer_suggestions(spark, tables).collect()]
    assert len(found) == len(want) and set(found) == want


def test_impact_averages_one(spark, mid_dir):
    cohorts = defaultdict(list)
    for r in reports.field_normalized_citations(spark, mid_dir).collect():
        cohorts[r.group_title, r.created_year].append(r.impact)
    assert any(None not in impacts for impacts in cohorts.values())
    for impacts in cohorts.values():
        assert set(impacts) == {None} or sum(impacts) / len(impacts) == pytest.approx(1)
