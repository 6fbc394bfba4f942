"""Reference reports: who cites what, and percentiles of those counts.

A person is credited with every usable cited DOI of every record they appear
on; a (person, citing DOI, cited DOI) triple counts once. The triples are
generated per record from two small arrays -- the record's distinct named
keys and its distinct usable cited DOIs -- so duplicates inside a record are
removed before anything is shuffled. The triples are then deduplicated with a
shuffle on all three columns (no single hot key concentrates) and counted per
person with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dois import extract_doi, is_usable_doi
from ..functions.names import UNKNOWN, fallback_key

DEFAULT_PERCENTILE_ACCURACY = 10_000


def record_fallback_keys(fields_prefix: str = "author") -> Column:
    """Distinct fallback keys of a record's authors, without ``unknown``."""
    zipped = F.arrays_zip(
        F.col(f"{fields_prefix}.given").alias("given"),
        F.col(f"{fields_prefix}.family").alias("family"),
        F.col(f"{fields_prefix}.name").alias("name"),
    )
    keys = F.transform(zipped, lambda a: fallback_key(a["given"], a["family"], a["name"]))
    return F.array_distinct(F.filter(keys, lambda k: k != F.lit(UNKNOWN)))


def record_cited_dois(refs: str = "reference") -> Column:
    """Distinct usable cited DOIs of a record (exact text)."""
    return F.array_distinct(F.filter(F.col(f"{refs}.doi"), lambda d: is_usable_doi(d)))


def record_sets(records: DataFrame) -> DataFrame:
    """Per record: doi, its distinct named keys and distinct usable cited DOIs (both sorted)."""
    return records.select(
        "doi",
        F.array_sort(record_fallback_keys()).alias("keys"),
        F.array_sort(record_cited_dois()).alias("cited"),
    ).where((F.size("keys") > 0) & (F.size("cited") > 0))


def _triples(per_record: DataFrame) -> DataFrame:
    return (
        per_record.select(F.explode("keys").alias("full_name"), "doi", "cited")
        .select("full_name", "doi", F.explode("cited").alias("cited_doi"))
        .distinct()
    )


def author_references(records: DataFrame) -> DataFrame:
    """Distinct (full_name, doi, cited_doi) triples behind references per person."""
    return _triples(record_sets(records))


def references_per_person(records: DataFrame) -> DataFrame:
    """Number of distinct references with a DOI each named person made."""
    return count_references(record_sets(records))


def count_references(per_record: DataFrame) -> DataFrame:
    """References per person from the sets of :func:`record_sets`; repeated rows change nothing.

    Most DOIs have one version (or identical copies): there, every named
    author simply gets the size of the record's cited set, and no triple is
    ever generated -- the shuffle carries one row per authorship instead of
    one per (author, reference). Only DOIs whose records disagree on authors
    or references go through distinct triples, which is what their union
    semantics needs. Versions are compared exactly (min and max of the sorted
    sets per DOI), not by hash.
    """
    versions = per_record.groupBy("doi").agg(
        F.min(F.struct("keys", "cited")).alias("lo"), F.max(F.struct("keys", "cited")).alias("hi")
    )
    single = versions.where(F.col("lo") == F.col("hi")).select(
        F.explode("lo.keys").alias("full_name"), F.size("lo.cited").cast("long").alias("n")
    )
    multi_dois = versions.where(F.col("lo") != F.col("hi")).select("doi")
    multi = (
        _triples(per_record.join(multi_dois, per_record["doi"].eqNullSafe(multi_dois["doi"]), "left_semi"))
        .select("full_name", F.lit(1).cast("long").alias("n"))
    )
    return (
        single.unionByName(multi)
        .groupBy("full_name")
        .agg(F.sum("n").alias("total_references"))
    )


def top_referencing_person(per_person: DataFrame) -> DataFrame:
    """The single row with most references; ties go to the smallest name.

    Planned as a top-1 (``TakeOrderedAndProject``): each partition keeps its
    best row, so nothing is sorted globally.
    """
    return per_person.orderBy(F.col("total_references").desc(), F.col("full_name").asc()).limit(1)


def _check_fraction(p: float) -> None:
    if not (0.0 <= float(p) <= 1.0):
        raise ValueError(f"percentile must lie in [0, 1], got {p!r}")


def reference_percentile(per_person: DataFrame, p: float = 0.5,
                         accuracy: int = DEFAULT_PERCENTILE_ACCURACY) -> DataFrame:
    """One row: an observed count at fraction ``p`` (no interpolation), null if empty.

    ``percentile_approx`` merges fixed-size sketches, so the global step
    handles one sketch per partition however many people there are.
    """
    _check_fraction(p)
    return per_person.agg(
        F.percentile_approx("total_references", float(p), accuracy)
        .cast("long")
        .alias("total_references")
    )


QUARTILES = (0.25, 0.5, 0.75)


def reference_quartiles(per_person: DataFrame, fractions: tuple[float, ...] = QUARTILES,
                        accuracy: int = DEFAULT_PERCENTILE_ACCURACY) -> DataFrame:
    """One row per fraction with its observed count, all from one sketch pass."""
    for p in fractions:
        _check_fraction(p)
    fr = F.array(*[F.lit(float(p)) for p in fractions])
    values = F.percentile_approx("total_references", fr, accuracy)
    nulls = F.array(*[F.lit(None).cast("long") for _ in fractions])
    return per_person.agg(
        F.coalesce(values.cast("array<long>"), nulls).alias("v")
    ).select(
        F.inline(F.arrays_zip(fr.alias("fraction"), F.col("v").alias("total_references")))
    )


def references_per_work(records: DataFrame) -> DataFrame:
    """Distinct usable cited DOIs per record DOI (nulls pooled), 0 when none."""
    cited = records.select("doi", F.explode_outer(record_cited_dois()).alias("cited_doi"))
    return cited.distinct().groupBy("doi").agg(F.count("cited_doi").alias("references"))


def extract_dois_from_unstructured(records: DataFrame) -> DataFrame:
    """DOIs recovered from the free text of references that lack a usable DOI.

    References are unnested from three leaf arrays (DOI, key, text) so only
    those columns are read from the nested store.
    """
    refs = records.select(
        "doi",
        F.inline(
            F.arrays_zip(
                F.col("reference.doi").alias("ref_doi"),
                F.col("reference.key").alias("key"),
                F.col("reference.unstructured").alias("text"),
            )
        ),
    )
    return (
        refs.where(~is_usable_doi("ref_doi") | F.col("ref_doi").isNull())
        .select("doi", "key", extract_doi("text").alias("extracted_doi"))
        .where(F.col("extracted_doi").isNotNull())
    )
