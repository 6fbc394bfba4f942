"""Reports without an exact SQL statement, checked against brute force in Python.

Approximate reports are held to their error bounds; iterative graph reports
are compared with a direct in-memory computation over the same edges.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from bibliostat.operators import quality
from bibliostat.operators.people import person_works
from bibliostat.plans import reports
from bibliostat.sources.tables import read_records

from .oracle_compare import duck


def _rank_ok(sorted_vals, value, q, slack):
    """``value`` occurs within ``slack`` ranks of rank ceil(q n) in ``sorted_vals``."""
    n = len(sorted_vals)
    target = max(1, math.ceil(q * n))
    lo, hi = max(1, target - slack), min(n, target + slack)
    return value in sorted_vals[lo - 1:hi]


def test_approx_distinct_cited_per_group(spark, mid_dir):
    got = {r.group_title: r.cited for r in reports.approx_distinct_cited_per_group(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute(
        """SELECT message.group_title, count(DISTINCT r.doi) FROM
           (SELECT message, unnest(message.reference) AS r FROM responses)
           WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> '' GROUP BY 1"""
    ).fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[g] - exact[g]) / exact[g] for g in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_people_per_month(spark, mid_dir):
    got = {(r.created_year, r.created_month): r.people
           for r in reports.approx_people_per_month(spark, mid_dir).collect()}
    rows = duck(mid_dir).execute(
        r"""WITH r AS (
              SELECT message.author AS au, message.created.date_time AS d FROM responses),
            p AS (SELECT au, CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
                  THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d ELSE d || 'Z' END AS TIMESTAMPTZ) END AS t FROM r),
            m AS (SELECT year(make_timestamp(epoch_us(t))) AS y, month(make_timestamp(epoch_us(t))) AS mo, au FROM p),
            e AS (SELECT y, mo, unnest(au) AS a FROM m)
            SELECT y, mo, count(DISTINCT coalesce(nullif(trim(coalesce(a.given,'')||coalesce(a.family,''), ' '), ''), 'unknown'))
                   FILTER (WHERE coalesce(nullif(trim(coalesce(a.given,'')||coalesce(a.family,''), ' '), ''), 'unknown') <> 'unknown')
            FROM e GROUP BY 1, 2"""
    ).fetchall()
    exact = {(y, m): n for y, m, n in rows}
    for k, n in exact.items():
        assert k in got
        if n:
            assert abs(got[k] - n) / n <= 0.15


def test_approx_references_per_work_quantiles(spark, mid_dir):
    got = {r.group_title: r for r in reports.approx_references_per_work_quantiles(spark, mid_dir).collect()}
    per_work = {r.doi: r.references for r in reports.references_per_work(spark, mid_dir).collect()}
    groups = defaultdict(set)
    for doi, g in duck(mid_dir).execute(
        "SELECT DISTINCT message.doi, message.group_title FROM responses WHERE message.group_title IS NOT NULL"
    ).fetchall():
        groups[g].add(doi)
    assert set(got) == set(groups)
    for g, dois in groups.items():
        vals = sorted(per_work[d] for d in dois)
        row = got[g]
        assert row.works == len(vals)
        slack = max(0, int(0.01 * len(vals)))
        for q, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _rank_ok(vals, v, q, slack)


def test_approx_top_cited(spark, mid_dir):
    got = {r.cited_doi: r.occurrences for r in reports.approx_top_cited(spark, mid_dir).collect()}
    counts = dict(duck(mid_dir).execute(
        """SELECT r.doi, count(*) FROM (SELECT unnest(message.reference) AS r FROM responses)
           WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> '' GROUP BY 1"""
    ).fetchall())
    total = sum(counts.values())
    must = {d for d, c in counts.items() if c >= 0.001 * total}
    may = {d for d, c in counts.items() if c >= 0.0009 * total}
    assert must <= set(got) <= may
    for d, c in got.items():
        assert abs(c - counts[d]) <= 0.0001 * total


def test_fetch_lag_quantiles(spark, mid_dir):
    lags = defaultdict(list)
    for r in quality.record_lags(read_records(spark, mid_dir, keep=("fetched_at",))).select("created_at", "lag_days").selectExpr(
        "year(date_from_unix_date(cast(floor(unix_micros(created_at) / 86400000000) as int))) as y", "lag_days"
    ).collect():
        lags[r.y].append(r.lag_days)
    got = {r.created_year: r for r in reports.fetch_lag_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(lags)
    for y, vals in lags.items():
        vals.sort()
        row = got[y]
        assert row.records == len(vals)
        slack = max(0, int(0.01 * len(vals)))
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, v, q, slack)


@pytest.mark.parametrize("p", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])
def test_reference_percentile_is_exact_at_this_size(spark, mid_dir, p):
    counts = sorted(r.total_references for r in reports.references_per_person(spark, mid_dir).collect())
    got = reports.reference_percentile(spark, mid_dir, p).collect()
    assert len(got) == 1
    assert got[0].total_references == counts[max(1, math.ceil(p * len(counts))) - 1]


def test_reference_percentile_rejects_out_of_range(spark, mid_dir):
    with pytest.raises(ValueError):
        reports.reference_percentile(spark, mid_dir, 1.5)


def test_citation_pagerank_matches_power_iteration(spark, small_dir):
    got = {r.doi: r.rank for r in reports.citation_pagerank(spark, small_dir).collect()}
    con = duck(small_dir)
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT message.doi FROM responses WHERE message.doi IS NOT NULL").fetchall()]
    idx = {n: i for i, n in enumerate(nodes)}
    edges = [(a, b) for a, b in con.execute(
        """SELECT DISTINCT message.doi, r.doi FROM (SELECT message, unnest(message.reference) AS r FROM responses)
           WHERE message.doi IS NOT NULL AND r.doi IS NOT NULL AND trim(r.doi, ' ') <> '' AND r.doi <> message.doi"""
    ).fetchall() if b in idx]
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        c = np.zeros(n)
        for a, b in edges:
            c[idx[b]] += r[idx[a]] / out[idx[a]]
        r = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[d] - r[idx[d]]) / r[idx[d]] for d in nodes) < 1e-6


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir"])
def test_coauthor_components_match_union_find(spark, request, scale):
    tables = request.getfixturevalue(scale)
    got = {r.full_name: (r.component, r.size) for r in reports.coauthor_components(spark, tables).collect()}
    pw = person_works(read_records(spark, tables)).collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_doi: dict[str, str] = {}
    for r in pw:
        find(r.full_name)
        if r.doi in first_of_doi:
            a, b = find(first_of_doi[r.doi]), find(r.full_name)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of_doi[r.doi] = r.full_name
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == want


def test_store_column_profile_counts_every_leaf(spark, odd_dir):
    rows = {r.leaf: r for r in reports.store_column_profile(spark, odd_dir).collect()}
    assert len(rows) == 32
    recs = read_records(spark, odd_dir).collect()

    def leaf_values(rec, path):
        parts = path.split(".")
        vals = [rec[parts[0]]]
        arrays = {"author", "inst", "reference", "link", "author.affiliation"}
        prefix = parts[0]
        if prefix in arrays:
            vals = [] if vals[0] is None else list(vals[0])
        for p in parts[1:]:
            nxt = []
            for v in vals:
                x = None if v is None else v[p]
                if f"{prefix}.{p}" in arrays:
                    nxt.extend([] if x is None else list(x))
                else:
                    nxt.append(x)
            vals = nxt
            prefix = f"{prefix}.{p}"
        return vals

    for leaf, row in rows.items():
        vals = [v for rec in recs for v in leaf_values(rec, leaf)]
        assert row.occurrences == len(vals), leaf
        assert row.non_null == sum(v is not None for v in vals), leaf
        assert row.empty == sum(v == "" for v in vals), leaf
