"""Ingestion, the works store, report files and delivered-file validation.

Every file body here is made up for the tests, including the deliberately
broken ones (cut-off JSON, wrong shapes, blank files).
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from bibliostat.operators import works
from bibliostat.sources.json_scan import scan_works_json

FULL_ENVELOPE = {
    "status": "ok", "message-type": "work", "message-version": "1.0.0",
    "message": {
        "indexed": {"date-time": "2025-01-01T00:00:00Z"},
        "DOI": "10.5555/full",
        "author": [{
            "ORCID": "https://orcid.test/0000-0001", "affiliation": [{"name": "Inst A"}],
            "authenticated-orcid": True, "family": "Moss", "given": "Ada", "name": "Ada Moss",
            "sequence": "first", "suffix": "Jr",
        }],
        "institution": [{"name": "Inst B"}],
        "group-title": "Ecology",
        "created": {"date-time": "2021-03-05T12:00:00Z"},
        "prefix": "10.5555",
        "reference": [{
            "DOI": "10.5555/r1", "ISSN": "1234-5678", "article-title": "T", "author": "Reed",
            "doi-asserted-by": "publisher", "first-page": "1", "issn-type": "print", "issue": "2",
            "journal-title": "J", "key": "k1", "unstructured": "U", "volume": "3", "volume-title": "V",
            "year": 2020,
        }],
        "link": [{"URL": "https://x.test/a.pdf", "content-type": "application/pdf",
                  "content-version": "vor", "intended-application": "text-mining"}],
        "subtype": "article",
    },
}


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return os.path.join(folder, name)


def _delivery(spark, rows):
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string")


def _envelope(doi, year: str) -> str:
    """A response made up for the test; ``year`` is JSON text."""
    return '{"status": "ok", "message": {"DOI": %s, "reference": [{"year": %s, "key": "a: 1, 2"}]}}' % (json.dumps(doi), year)


def test_a_broken_line_costs_only_itself(spark, scratch_dir):
    """Cut-off lines made up for the test, at each place of a file."""
    good = [_envelope(f"d{i}", "2020") for i in range(4)]
    repeated_key = good[3].replace('"status": "ok"', '"status": "ok", "status": "ok"')
    files = {
        "last.jsonl": ([good[0], good[1], good[2][:40]], {"d0", "d1"}),
        "middle.jsonl": ([good[0], good[1][:-1], "", "no JSON", good[2]], {"d0", "d2"}),
        "first.jsonl": ([good[0][:30], good[1], repeated_key], {"d1", "d3"}),
        "array.json": (["[", good[0] + ",", good[1], "]"], {"d0", "d1"}),
    }
    for name, (rows, want) in files.items():
        path = _write(scratch_dir, name, "\n".join(rows))
        assert {r.doi for r in scan_works_json(spark, path).collect()} - {None} == want, name
        assert {r.doi for r in scan_works_json(spark, path, "DROPMALFORMED").collect()} == want, name
