"""Creation-date parsing.

Works carry their creation date as ISO 8601 text (``created.date-time``). The
text is dirty: offsets, missing zones, bare dates, fractions and junk all occur.
Everything here is a Catalyst expression, so it stays inside whole-stage codegen
and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, or a date-time with optional fraction and optional zone or offset.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)

# Canonical layout every accepted text is rewritten to before parsing.
_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_MICROS_PER_DAY = 86_400_000_000


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Parse ISO 8601 text into a timestamp (an instant).

    Accepts ``YYYY-MM-DD`` and ``YYYY-MM-DDTHH:MM``, with optional seconds, an optional
    fraction of them, and an optional ``Z``, ``±HH:MM``, ``±HHMM`` or ``±HH``. Text without a zone is
    read as UTC. Anything else -- junk, impossible dates, empty text, null --
    gives null instead of an error, whatever the ANSI setting.
    """
    t = _as_column(text)
    with_time = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    timed = F.regexp_replace(with_time, r"^(.{10}T\d{2}:\d{2})(?!:)", "$1:00")
    offset = F.regexp_replace(timed, r"(T.*[+-]\d{2})$", "$1:00")
    offset = F.regexp_replace(offset, r"(T.*[+-]\d{2})(\d{2})$", "$1:$2")
    has_zone = offset.rlike(r"T.*(Z|[+-]\d{2}:\d{2})$")
    canonical = F.when(has_zone, offset).otherwise(F.concat(offset, F.lit("Z")))
    return F.when(
        t.rlike(ISO_INSTANT_PATTERN),
        F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)),
    )


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(_as_column(instant))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(instant: Column | str) -> Column:
    return F.year(utc_date(instant)).cast("int")


def utc_month(instant: Column | str) -> Column:
    return F.month(utc_date(instant)).cast("int")


def lag_days(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference ``later - earlier`` in days, as a double."""
    diff = F.unix_micros(_as_column(later)) - F.unix_micros(_as_column(earlier))
    return diff.cast("double") / F.lit(float(_MICROS_PER_DAY))
