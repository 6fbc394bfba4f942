"""Person keys built from author elements.

A person is identified by the concatenation of ``given`` and ``family`` with no
separator; namesakes merge, ORCID plays no part. Only U+0020 is trimmed (Spark's
``trim``), so tabs, no-break spaces, case and Unicode form are kept as written.

Two keys exist because the reports disagree on collective authors: the
*personal* key ignores ``name`` (a consortium is ``unknown``), the *fallback*
key uses the trimmed ``name`` when given and family are blank.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "unknown"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _joined(given: Column | str, family: Column | str) -> Column:
    return F.trim(F.concat(F.coalesce(_c(given), F.lit("")), F.coalesce(_c(family), F.lit(""))))


def personal_key(given: Column | str, family: Column | str) -> Column:
    """``trim(given || family)`` with nulls as empty; blank becomes ``unknown``."""
    return F.coalesce(_blank_to_null(_joined(given, family)), F.lit(UNKNOWN))


def fallback_key(given: Column | str, family: Column | str, name: Column | str) -> Column:
    """As :func:`personal_key`, but a trimmed ``name`` is tried before ``unknown``."""
    return F.coalesce(
        _blank_to_null(_joined(given, family)),
        _blank_to_null(F.trim(F.coalesce(_c(name), F.lit("")))),
        F.lit(UNKNOWN),
    )


def _is_blank(c: Column | str) -> Column:
    return F.coalesce(F.trim(_c(c)), F.lit("")) == ""


def is_collective(given: Column | str, family: Column | str, name: Column | str) -> Column:
    """An author given only by ``name`` (a consortium or working group)."""
    return _is_blank(given) & _is_blank(family) & ~_is_blank(name)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


# Every character with the Unicode White_Space property.
_ANY_SPACE = r"\p{IsWhite_Space}"


def name_normal_form(key: Column | str) -> Column:
    """NFC form with all white space removed, lower-cased.

    Spark has no Unicode normalization built-in, so NFC runs in an Arrow-batched
    pandas UDF; the rest stays in the JVM.
    """
    return F.lower(F.regexp_replace(_nfc(_c(key)), _ANY_SPACE, ""))
