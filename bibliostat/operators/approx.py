"""Approximate reports: sketches where exact answers cost a full distinct.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) both merge fixed-size per-partition sketches, so a hot
group costs one sketch per partition in the shuffle instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_instant, utc_month, utc_year
from ..functions.names import UNKNOWN, personal_key
from .references import record_cited_dois, references_per_work

# HyperLogLog++ relative standard deviation: 1% keeps ~95% of estimates within 2%.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_cited_per_group(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct usable cited DOIs per group title (null is a group)."""
    return (
        records.select(F.col("groupTitle").alias("group_title"), F.explode(record_cited_dois()).alias("cited"))
        .groupBy("group_title")
        .agg(F.approx_count_distinct("cited", rsd).alias("cited"))
    )


def approx_people_per_month(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct named people per UTC month of each record's own instant."""
    at = parse_instant("createdDate")
    keyed = records.select(
        utc_year(at).alias("created_year"),
        utc_month(at).alias("created_month"),
        F.explode_outer(F.arrays_zip(F.col("author.given").alias("given"), F.col("author.family").alias("family"))).alias("a"),
    )
    person = personal_key(F.col("a.given"), F.col("a.family"))
    named = F.when(F.col("a").isNotNull() & (person != UNKNOWN), person)
    return keyed.groupBy("created_year", "created_month").agg(
        F.approx_count_distinct(named, rsd).alias("people")
    )


def approx_references_per_work_quantiles(records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact number of DOIs and approximate quartiles of their reference counts."""
    per_work = references_per_work(records)
    groups = (
        records.where(F.col("groupTitle").isNotNull())
        .select("doi", F.col("groupTitle").alias("group_title"))
        .distinct()
    )
    q = F.percentile_approx("references", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (
        per_work.join(groups, per_work["doi"].eqNullSafe(groups["doi"]))
        .groupBy("group_title")
        .agg(F.count(F.lit(1)).alias("works"), q.alias("q"))
        .select(
            "group_title", "works",
            F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        )
    )


def approx_top_cited(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Cited DOIs making up at least ``share`` of all usable references.

    The total number of usable references is a scan-only aggregate of array
    sizes (no unnesting, no shuffle), read on the driver as one number and
    turned into the threshold literal. Occurrence counts per DOI come from a
    grouped count with map-side combining -- exact, which is within any
    allowed error.
    """
    usable = F.filter(F.col("reference.doi"), lambda d: d.isNotNull() & (F.trim(d) != ""))
    total = records.agg(F.sum(F.greatest(F.coalesce(F.size(usable), F.lit(0)), F.lit(0)))).first()[0] or 0
    refs = records.select(F.explode(usable).alias("cited_doi"))
    counts = refs.groupBy("cited_doi").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") >= F.lit(share * total))
