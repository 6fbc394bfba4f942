"""Every report that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from bibliostat.plans import reports
from bibliostat.plans.oracle import sql_texts

from .oracle_compare import assert_same_rows, duck

ORDERED = {"works_per_month"}
SQL = sql_texts()
RUNNABLE = sorted(n for n in SQL if hasattr(reports, n))


@pytest.mark.parametrize("name", RUNNABLE)
def test_report_matches_sql(spark, mid_dir, name):
    df = getattr(reports, name)(spark, mid_dir)
    assert_same_rows(df, duck(mid_dir), SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", RUNNABLE)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), SQL[name], ordered=name in ORDERED)
