"""Citation alerts over responses that arrive in several parts, with a stop in between."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bibliostat.sources.tables import read_responses
from bibliostat.streaming import citation_alerts


def first_instants(rows) -> dict[tuple, datetime]:
    works, cites = {}, {}
    for r in sorted((r for r in rows if r.message is not None and r.message.doi is not None), key=lambda r: r.fetched_at):
        doi = r.message.doi
        works.setdefault(doi, r.fetched_at)
        for x in r.message.reference or []:
            if x is not None and x.doi and x.doi.strip(" ") and x.doi != doi:
                cites.setdefault((x.doi, doi), r.fetched_at)
    return {pair: max(at, works[pair[0]]) for pair, at in cites.items() if pair[0] in works}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_each_citation_is_reported_once(spark, request, scratch_dir, folder):
    responses = read_responses(spark, request.getfixturevalue(folder))
    instants = responses.select(F.percentile_approx(F.unix_micros("fetched_at"), [0.2, 0.4, 0.7])).first()[0]
    parts = F.aggregate(F.array(*map(F.lit, instants)), F.lit(0), lambda n, at: n + (F.unix_micros("fetched_at") > at).cast("int"))
    reported = 0
    for part in range(4):
        responses.where(parts == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/arrivals")
        citation_alerts.start(spark, f"{scratch_dir}/arrivals", f"{scratch_dir}/job").awaitTermination()
        found = citation_alerts.current_result(spark, f"{scratch_dir}/job").collect()
        want = first_instants(responses.where(parts <= part).collect())
        assert len(found) == len(want) >= reported
        assert {(r.cited_doi, r.citing_doi): r.alerted_at for r in found} == want
        reported = len(found)
    assert reported > 0
