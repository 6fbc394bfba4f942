"""Data-quality reports: dirty dates, spelling variants, duplicates, coverage.

Variant reports share one shape: group exact texts by a normal form, keep the
forms written in at least two ways, and list the ways. They count per
(normal form, exact text) first, so the list collected per form is bounded by
its number of spellings, not by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import lag_days, parse_instant, utc_year
from ..functions.dois import doi_normal_form, is_usable_doi, record_doi_normal_form, strip_space
from ..functions.names import UNKNOWN, name_normal_form, personal_key
from ..sources.schema import WORKS_STORE, leaf_paths
from .people import explode_authors

DEFAULT_LAG_ACCURACY = 10_000


def _variants(pairs: DataFrame, norm: str, text: str, weight: str, norm_out: str,
              variants_out: str, weight_out: str) -> DataFrame:
    """Normal forms with at least two exact texts, the sorted texts and total weight."""
    return (
        pairs.groupBy(norm)
        .agg(
            F.sort_array(F.collect_list(text)).alias(variants_out),
            F.sum(weight).cast("long").alias(weight_out),
        )
        .where(F.size(variants_out) >= 2)
        .withColumnRenamed(norm, norm_out)
    )


def doi_case_conflicts(records: DataFrame) -> DataFrame:
    """Record DOIs written differently in case or surrounding white space."""
    per_text = (
        records.where(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", record_doi_normal_form("doi"))
    )
    return _variants(per_text, "norm", "doi", "n", "norm_doi", "variants", "records")


def group_title_variants(records: DataFrame) -> DataFrame:
    """Group titles that differ only in case or surrounding white space."""
    per_text = (
        records.where(F.col("groupTitle").isNotNull())
        .groupBy("groupTitle")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", F.lower(strip_space("groupTitle")))
        .where(F.col("norm") != "")
    )
    return _variants(per_text, "norm", "groupTitle", "n", "norm_title", "variants", "records")


def person_name_variants(records: DataFrame) -> DataFrame:
    """Personal keys equal up to Unicode form, white space and case.

    The NFC step runs once per distinct key (after the count), not per
    author element.
    """
    per_key = (
        explode_authors(records, ("given", "family"), ())
        .select(personal_key("given", "family").alias("key"))
        .where(F.col("key") != UNKNOWN)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", name_normal_form("key"))
    )
    return _variants(per_key, "norm", "key", "n", "norm_name", "variants", "authorships")


def cited_doi_variants(records: DataFrame) -> DataFrame:
    """Usable cited DOIs written in several forms (case, spaces, ``doi:``)."""
    per_text = (
        records.select(F.explode(F.col("reference.doi")).alias("cited"))
        .where(is_usable_doi("cited"))
        .groupBy("cited")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", doi_normal_form("cited"))
    )
    return _variants(per_text, "norm", "cited", "n", "norm_doi", "variants", "citations")


def orcid_name_conflicts(records: DataFrame) -> DataFrame:
    """Personal keys carried by two or more distinct ORCIDs (merged namesakes)."""
    a = explode_authors(records, ("given", "family", "orcid"), ()).select(
        personal_key("given", "family").alias("full_name"), "orcid"
    ).where(F.col("full_name") != UNKNOWN)
    per = a.groupBy("full_name", "orcid").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("full_name")
        .agg(
            F.sort_array(F.collect_list("orcid")).alias("orcids"),
            F.sum("n").cast("long").alias("authorships"),
        )
        .where(F.size("orcids") >= 2)
    )


def date_parse_failures(records: DataFrame) -> DataFrame:
    """Non-null creation date texts that don't parse, with their record counts."""
    return (
        records.where(F.col("createdDate").isNotNull() & parse_instant("createdDate").isNull())
        .groupBy(F.col("createdDate").alias("created_text"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def duplicate_doi_records(responses: DataFrame) -> DataFrame:
    """DOIs with two or more records and how their versions differ.

    DOIs with two or more records are found first from a partially aggregated
    count; only their rows are then compared. ``distinct_rows`` compares whole
    response rows exactly (nested values included), so those rows -- and only
    those -- are shuffled whole.
    """
    doi = F.col("message.doi")
    base = responses.where(doi.isNotNull()).withColumn("_doi", doi)
    records = base.groupBy("_doi").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2)
    dups = base.join(records.select("_doi"), "_doi", "left_semi")
    rows = dups.distinct().groupBy("_doi").agg(F.count(F.lit(1)).alias("distinct_rows"))
    dates = (
        dups.select("_doi", F.col("message.created.date_time").alias("d"))
        .where(F.col("d").isNotNull()).distinct()
        .groupBy("_doi").agg(F.count(F.lit(1)).alias("distinct_dates"))
    )
    groups = (
        dups.select("_doi", F.col("message.group_title").alias("g"))
        .where(F.col("g").isNotNull()).distinct()
        .groupBy("_doi").agg(F.count(F.lit(1)).alias("distinct_groups"))
    )
    return (
        records.join(rows, "_doi")
        .join(dates, "_doi", "left")
        .join(groups, "_doi", "left")
        .select(
            F.col("_doi").alias("doi"), "records", "distinct_rows",
            F.coalesce("distinct_dates", F.lit(0)).cast("long").alias("distinct_dates"),
            F.coalesce("distinct_groups", F.lit(0)).cast("long").alias("distinct_groups"),
        )
    )


def response_status_counts(responses: DataFrame) -> DataFrame:
    """Responses per (status, message_type), with how many carry a message and a DOI."""
    return responses.groupBy("status", "message_type").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("message").alias("with_message"),
        F.count("message.doi").alias("with_doi"),
    )


def record_lags(records: DataFrame) -> DataFrame:
    """Records with a valid instant: created_at and lag_days (fetch minus creation)."""
    at = parse_instant("createdDate")
    return (
        records.withColumn("created_at", at)
        .where(F.col("created_at").isNotNull())
        .withColumn("lag_days", lag_days("fetched_at", "created_at"))
    )


def fetch_lag_quantiles(records: DataFrame, accuracy: int = DEFAULT_LAG_ACCURACY) -> DataFrame:
    """Per UTC creation year: records and the 50th, 90th and 99th lag percentiles."""
    q = F.percentile_approx("lag_days", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        record_lags(records)
        .groupBy(utc_year("created_at").alias("created_year"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "created_year", "records",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def late_or_early_fetches(records: DataFrame, max_days: float = 365.0) -> DataFrame:
    """Records fetched before creation or more than ``max_days`` after it."""
    return (
        record_lags(records)
        .where((F.col("lag_days") < 0) | (F.col("lag_days") > F.lit(float(max_days))))
        .select("file_name", "doi", "created_at", "fetched_at", "lag_days")
    )


def _count(c: Column) -> Column:
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))


def _leaf_values(path: str, depth: int) -> Column:
    """The leaf's values in one record: a scalar (depth 0) or a flat array."""
    if depth <= 1:
        return F.col(path)
    outer, inner, leaf = path.split(".")
    nested = F.col(f"{outer}.{inner}")
    return F.flatten(F.filter(nested, lambda arr: arr.isNotNull())).getField(leaf)


def store_column_profile(records: DataFrame) -> DataFrame:
    """Occurrences, non-null and empty counts for each of the store's 32 leaves.

    One aggregation pass: every leaf is measured per record from array sizes
    and filters (no explode), summed, and the single result row is turned
    into one row per leaf.
    """
    aggs = []
    leaves = leaf_paths(WORKS_STORE)
    for i, (path, depth, dtype) in enumerate(leaves):
        v = _leaf_values(path, depth)
        is_text = isinstance(dtype, T.StringType)
        if depth == 0:
            occ = F.lit(1)
            nn = F.when(v.isNotNull(), 1).otherwise(0)
            em = F.when(v == "", 1).otherwise(0) if is_text else F.lit(0)
        else:
            occ = _count(v)
            nn = _count(F.filter(v, lambda x: x.isNotNull()))
            em = _count(F.filter(v, lambda x: x == "")) if is_text else F.lit(0)
        aggs += [
            F.sum(occ).cast("long").alias(f"o{i}"),
            F.sum(nn).cast("long").alias(f"n{i}"),
            F.sum(em).cast("long").alias(f"e{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(path).alias("leaf"),
            F.coalesce(F.col(f"o{i}"), F.lit(0).cast("long")).alias("occurrences"),
            F.coalesce(F.col(f"n{i}"), F.lit(0).cast("long")).alias("non_null"),
            F.coalesce(F.col(f"e{i}"), F.lit(0).cast("long")).alias("empty"),
        )
        for i, (path, _, _) in enumerate(leaves)
    ])
    return records.agg(*aggs).select(F.inline(rows))
