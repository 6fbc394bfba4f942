"""Master records and the exported graph against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bibliostat.operators.corpus_graph import export_graph
from bibliostat.sources.tables import read_records


def documents(body: str) -> list[dict]:
    try:
        whole = json.loads(body, parse_float=str, parse_int=str)
        return whole if isinstance(whole, list) else [whole]
    except ValueError:
        return [json.loads(line, parse_float=str, parse_int=str) for line in body.splitlines() if line.strip()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exported_graph(spark, request, scratch_dir, folder):
    records = read_records(spark, request.getfixturevalue(folder))
    nodes = export_graph(records, f"{scratch_dir}/a").collect()
    edges = spark.read.parquet(f"{scratch_dir}/a/edges").collect()
    names = {r.id: (r.kind, r.node) for r in nodes}
    assert sorted(names) == list(range(len(nodes))) and len(set(names.values())) == len(nodes)

    rows = [r for r in records.collect() if r.doi is not None]
    dois, want = {r.doi for r in rows}, set()
    for r in rows:
        people = {((a.given or "") + (a.family or "")).strip(" ") if a is not None else "" for a in r.author or []} - {"", "unknown"}
        want |= {(("person", p), ("work", r.doi)) for p in people}
        want |= {(("work", r.doi), ("group", r.groupTitle))} if r.groupTitle else set()
        want |= {(("work", r.doi), ("work", x.doi)) for x in r.reference or [] if x is not None and x.doi in dois - {r.doi} and x.doi.strip(" ")}
    assert Counter((names[e.source], names[e.target]) for e in edges) == Counter(want)
    assert set(names.values()) == {("work", d) for d in dois} | {end for edge in want for end in edge}
    out, into = Counter(e.source for e in edges), Counter(e.target for e in edges)
    assert all((r.edges_out, r.edges_in) == (out[r.id], into[r.id]) for r in nodes)

    again = export_graph(records.orderBy(F.rand(1)).repartition(5), f"{scratch_dir}/b").collect()
    assert set(map(tuple, again)) == set(map(tuple, nodes))
