"""Properties of the physical plans and of the results under reshaped input."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bibliostat.operators import people, references, works
from bibliostat.plans import reports
from bibliostat.sources.tables import read_records

CORE = [
    "works_per_month", "works_per_group", "areas_per_person", "references_per_person",
    "top_referencing_person", "reference_quartiles", "author_references", "citations_received",
    "works_per_group_month", "store_column_profile",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_reports_run_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name,leaves", [
    ("works_per_month", {"doi", "created", "date_time"}),
    ("citations_received", {"doi", "reference"}),
    ("areas_per_person", {"author", "given", "family", "group_title"}),
    ("references_per_person", {"doi", "author", "given", "family", "name", "reference"}),
])
def test_scan_reads_only_needed_leaves(spark, small_dir, name, leaves):
    df = getattr(reports, name)(spark, small_dir)
    schema = df._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: (struct<.*?)(?:$|\n)", schema)
    assert read
    fields = set(re.findall(r"(\w+):", " ".join(read)))
    assert fields - {"message"} <= leaves | {"doi"}
    assert "affiliation" not in fields and "link" not in fields


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("report", [
    works.works_per_month, works.works_per_group, people.areas_per_person, references.references_per_person,
])
def test_duplicated_and_repartitioned_input_changes_nothing(spark, odd_dir, report):
    records = read_records(spark, odd_dir)
    base = _rows(report(records))
    assert _rows(report(records.unionByName(records))) == base
    assert _rows(report(records.repartition(7, F.rand(seed=3)))) == base
