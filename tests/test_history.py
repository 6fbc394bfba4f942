"""Versions of works and citation counts through time, against replays of the fetches in plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pytest

from bibliostat.plans import reports


@pytest.fixture(params=["mid_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetches(spark, tables) -> dict[str, list[tuple]]:
    """Per DOI: (instant, messages fetched then), in order of time."""
    rows = [r for r in spark.read.parquet(f"{tables}/responses.parquet").collect() if r.message is not None and r.message.doi is not None]
    key = lambda r: (r.message.doi, r.fetched_at)
    found = defaultdict(list)
    for (doi, at), group in groupby(sorted(rows, key=key), key=key):
        found[doi].append((at, [r.message for r in group]))
    return found


def test_versions(spark, tables):
    want = set()
    for doi, states in fetches(spark, tables).items():
        versions, before = [], None
        for at, messages in states:
            state = {repr(m) for m in messages}
            values = {f: {repr(m[f]) for m in messages} for f in messages[0].asDict()}
            if before is None or state != before[0]:
                versions.append((at, tuple(sorted(f for f in values if before and values[f] != before[1][f]))))
            before = state, values
        ends = [v[0] for v in versions[1:]] + [None]
        want |= {(doi, n, at, end, changed) for n, ((at, changed), end) in enumerate(zip(versions, ends), 1)}
    found = reports.work_version_history(spark, tables).collect()
    assert {(r.doi, r.version, r.valid_from, r.valid_to, tuple(r.changed)) for r in found} == want
    assert len(found) == len(want) and max(r.version for r in found) > 1


def test_citation_counts(spark, tables):
    works = fetches(spark, tables)
    instants = sorted({at for states in works.values() for at, _ in states})
    changes = defaultdict(list)
    for doi, states in works.items():
        for at, messages in states:
            changes[at].append((doi, {r.doi for m in messages for r in m.reference or [] if r is not None and r.doi and r.doi.strip(" ")}))
    holds, counts, spans = {}, defaultdict(int), defaultdict(list)
    for at in instants:
        for doi, cited in changes[at]:
            for d in holds.get(doi, set()) - cited - {doi}:
                counts[d] -= 1
            for d in cited - holds.get(doi, set()) - {doi}:
                counts[d] += 1
            holds[doi] = cited
        for doi in holds:
            if not spans[doi] or spans[doi][-1][1] != counts[doi]:
                spans[doi].append((at, counts[doi]))
    want = {(doi, at, end, n) for doi, found in spans.items() for (at, n), end in zip(found, [s[0] for s in found[1:]] + [None])}
    found = [tuple(r) for r in reports.citation_count_history(spark, tables).collect()]
    assert len(found) == len(want) and set(found) == want
