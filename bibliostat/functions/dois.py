"""DOI text handling.

Cited DOIs are compared as exact text; the blank test alone trims U+0020.
Normal forms, used only by the variant and normalised-citation reports, trim
all white space, drop a leading ``doi:`` in any case and lower-case the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_doi(doi: Column | str) -> Column:
    """Not null and not empty once U+0020 is trimmed."""
    d = _c(doi)
    return d.isNotNull() & (F.trim(d) != "")


# Leading and trailing characters with the Unicode White_Space property.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_space(text: Column | str) -> Column:
    """Trim every kind of white space at both ends."""
    return F.regexp_replace(_c(text), _EDGE_SPACE, "")


def doi_normal_form(doi: Column | str) -> Column:
    """White space trimmed, leading ``doi:`` (any case) removed, lower-cased."""
    return F.lower(F.regexp_replace(strip_space(doi), r"^(?i)doi:", ""))


def record_doi_normal_form(doi: Column | str) -> Column:
    """White space trimmed and lower-cased; for record DOIs."""
    return F.lower(strip_space(doi))


# A DOI in free text: '10.', four to nine digits, '/', then characters that are not white space.
DOI_IN_TEXT_PATTERN = r"(?i)(10\.\d{4,9}/\P{IsWhite_Space}+)"


def extract_doi(text: Column | str) -> Column:
    """First DOI found in free text, trailing ``.,;)`` removed, lower-cased; null if none."""
    found = F.regexp_extract(_c(text), DOI_IN_TEXT_PATTERN, 1)
    cleaned = F.regexp_replace(found, r"[.,;)]+$", "")
    return F.when(found != "", F.lower(cleaned))


def compared_doi(doi: Column | str) -> Column:
    """The form in which DOIs from different hands are compared: white space trimmed, also after a
    leading ``doi:`` in any case, which goes, and lower-cased; null if nothing is left."""
    bare = F.lower(strip_space(F.regexp_replace(strip_space(doi), r"^(?i)doi:", "")))
    return F.when(bare != "", bare)
