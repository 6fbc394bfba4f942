"""Column functions on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bibliostat.functions.dates import parse_instant, utc_month, utc_year
from bibliostat.functions.dois import doi_normal_form, extract_doi, is_usable_doi
from bibliostat.functions.names import fallback_key, name_normal_form, personal_key

DATES = [
    ("2021-03-05T12:00:00Z", 1614945600000000),
    ("2021-03-05T12:00:00", 1614945600000000),
    ("2021-03-05", 1614902400000000),
    ("2021-03-05T12:00:00.5Z", 1614945600500000),
    ("2021-03-05T12:00:00.123456789Z", 1614945600123456),
    ("2021-03-05T17:30:00+05:30", 1614945600000000),
    ("2021-03-05T06:00:00-06:00", 1614945600000000),
    ("2021-13-45T00:00:00Z", None),
    ("2020-02-30T10:00:00Z", None),
    ("2021-03-05T24:00:00Z", None),
    ("2021-03-05T12:00:60Z", None),
    ("15/03/2021", None),
    ("soon", None),
    ("n/a", None),
    ("", None),
    (" 2021-03-05", None),
    (None, None),
]


@pytest.mark.parametrize("text,micros", DATES)
def test_parse_instant(spark, text, micros):
    df = spark.createDataFrame([(text,)], "d string")
    (got,) = df.select(F.unix_micros(parse_instant("d"))).first()
    assert got == micros


def test_utc_month_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-01-01T02:00:00Z",), ("2020-12-31T23:30:00-01:00",)], "d string")
    got = [tuple(r) for r in df.select(utc_year(parse_instant("d")), utc_month(parse_instant("d"))).collect()]
    assert got == [(2021, 1), (2021, 1)]


def test_person_keys(spark):
    rows = [
        ("Ann", "aLee", None, "AnnaLee", "AnnaLee"),
        (" Ada", "Moss ", None, "AdaMoss", "AdaMoss"),
        ("Ada\t", "Moss", None, "Ada\tMoss", "Ada\tMoss"),
        (None, None, " Reef Consortium ", "unknown", "Reef Consortium"),
        ("", " ", "", "unknown", "unknown"),
        (None, None, None, "unknown", "unknown"),
        (None, "unknown", None, "unknown", "unknown"),
    ]
    df = spark.createDataFrame(rows, "g string, f string, n string, pk string, fk string")
    out = df.select(personal_key("g", "f").alias("a"), fallback_key("g", "f", "n").alias("b"), "pk", "fk").collect()
    assert all(r.a == r.pk and r.b == r.fk for r in out)


def test_name_normal_form_merges_unicode_and_spacing(spark):
    decomposed = "Jose\u0301Ruiz"
    df = spark.createDataFrame([("JoséRuiz",), (decomposed,), ("JOSÉ Ruiz",), ("José\tRuiz",)], "k string")
    assert {r[0] for r in df.select(name_normal_form("k")).collect()} == {"joséruiz"}


def test_doi_helpers(spark):
    df = spark.createDataFrame(
        [(" DOI:10.5555/AbC ",), ("10.5555/abc",), ("doi:10.5555/abc",)], "d string"
    )
    assert {r[0] for r in df.select(doi_normal_form("d")).collect()} == {"10.5555/abc"}
    usable = spark.createDataFrame([("r1",), (" ",), ("",), (None,), ("\t",)], "d string")
    assert [r[0] for r in usable.select(is_usable_doi("d")).collect()] == [True, False, False, False, True]
    text = spark.createDataFrame(
        [("Lee A. Title. J. 2001;4:1-9. doi:10.95496/X000.0096496.",), ("See (10.1234/ab-c), p. 4",), ("none",)],
        "t string",
    )
    assert [r[0] for r in text.select(extract_doi("t")).collect()] == ["10.95496/x000.0096496", "10.1234/ab-c", None]
