"""Work-level reports: counting works by month, group, prefix and shape.

Each function maps a DataFrame of works records (the nine store columns, or
any frame holding the columns it reads) to a report DataFrame. They are lazy
and compose with ``DataFrame.transform``.

Counting distinct DOIs is always written as an explicit ``distinct`` on
(key, doi) followed by a grouped count. Spark plans a lone
``count(DISTINCT doi)`` with a shuffle on the grouping key alone, which puts
every row of a hot group (one prefix holds a tenth of the corpus) into one
task; the two-step form shuffles on (key, doi) and then only partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_instant, utc_year, utc_month
from ..functions.dois import is_usable_doi, strip_space
from ..sources.schema import WORKS_COLUMNS


def created_month(records: DataFrame) -> DataFrame:
    """Per record: doi, createdDate, parsed instant and its UTC year and month."""
    at = parse_instant("createdDate")
    return records.select(
        "doi",
        "createdDate",
        at.alias("created_at"),
        utc_year(at).alias("created_year"),
        utc_month(at).alias("created_month"),
    )


def dedup_works(records: DataFrame) -> DataFrame:
    """One record per DOI (null DOIs pooled): the one with the earliest valid instant.

    Records without a valid date lose to dated ones; remaining ties are broken
    by the other columns in store order, so the choice is deterministic. The
    choice is a ``min`` over a struct, aggregated map-side, so a DOI fetched
    many times keeps one candidate row per partition in the shuffle.
    """
    at = parse_instant("createdDate")
    payload = [c for c in WORKS_COLUMNS if c != "doi"]
    key = F.struct(at.isNull().alias("_undated"), at.alias("_at"), *[F.col(c) for c in payload])
    best = records.groupBy("doi").agg(F.min(key).alias("_best"))
    return best.select("doi", *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*WORKS_COLUMNS)


def work_instants(records: DataFrame) -> DataFrame:
    """One row per DOI (nulls pooled): the earliest valid creation instant, or null.

    ``min`` is algebraic, so the aggregation combines map-side and a DOI
    fetched many times costs one row per partition in the shuffle.
    """
    return records.groupBy("doi").agg(F.min(parse_instant("createdDate")).alias("created_at"))


def works_per_month(records: DataFrame) -> DataFrame:
    """Distinct works per UTC creation year and month, chronological, nulls first."""
    return (
        work_instants(records)
        .groupBy(
            utc_year("created_at").alias("created_year"),
            utc_month("created_at").alias("created_month"),
        )
        .agg(F.count(F.lit(1)).alias("total_articles"))
        .orderBy(F.col("created_year").asc_nulls_first(), F.col("created_month").asc_nulls_first())
    )


def monthly_cumulative_works(records: DataFrame) -> DataFrame:
    """Works per month with a running total over dated months.

    The window has no partition key, but it runs over the monthly aggregate
    (one row per month), never over records.
    """
    monthly = works_per_month(records).where(
        F.col("created_year").isNotNull() & F.col("created_month").isNotNull()
    )
    w = Window.orderBy("created_year", "created_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative", F.sum("total_articles").over(w))


def group_work_pairs(records: DataFrame) -> DataFrame:
    """Distinct (group_title, doi) pairs; nulls are values."""
    return records.select(F.col("groupTitle").alias("group_title"), "doi").distinct()


def works_per_group(records: DataFrame) -> DataFrame:
    """Distinct DOIs (null counted once) per research group title."""
    return group_work_pairs(records).groupBy("group_title").agg(F.count(F.lit(1)).alias("total"))


def works_per_group_normalized(records: DataFrame) -> DataFrame:
    """Distinct DOIs (null counted once) per title after merging case and outer white space; null is a title of its own."""
    return records.select(F.lower(strip_space("groupTitle")).alias("norm_title"), "doi").distinct().groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("total"))


def works_per_prefix(records: DataFrame) -> DataFrame:
    """Distinct DOIs (null counted once) per publisher prefix."""
    return (
        records.select("prefix", "doi")
        .distinct()
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("works"))
    )


def works_per_group_month(records: DataFrame) -> DataFrame:
    """Distinct (group, doi) pairs placed at their earliest valid instant, per UTC month."""
    pairs = records.groupBy(F.col("groupTitle").alias("group_title"), "doi").agg(
        F.min(parse_instant("createdDate")).alias("created_at")
    )
    return pairs.groupBy(
        "group_title",
        utc_year("created_at").alias("created_year"),
        utc_month("created_at").alias("created_month"),
    ).agg(F.count(F.lit(1)).alias("works"))


def _dated_group_months(records: DataFrame) -> DataFrame:
    return works_per_group_month(records).where(
        F.col("group_title").isNotNull()
        & F.col("created_year").isNotNull()
        & F.col("created_month").isNotNull()
    )


def group_month_change(records: DataFrame) -> DataFrame:
    """Month-over-month change of works per group (windows over one group's months)."""
    w = Window.partitionBy("group_title").orderBy("created_year", "created_month")
    return (
        _dated_group_months(records)
        .withColumn("previous", F.lag("works").over(w))
        .withColumn("change", F.col("works") - F.col("previous"))
    )


def top_groups_per_month(records: DataFrame, k: int = 3) -> DataFrame:
    """The k groups with most works in each month; ties by title, code-point order.

    ``row_number`` with a ``<= k`` filter lets Spark insert a per-partition
    group limit before the window's shuffle.
    """
    w = Window.partitionBy("created_year", "created_month").orderBy(
        F.col("works").desc(), F.col("group_title").asc()
    )
    return (
        _dated_group_months(records)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("created_year", "created_month", F.col("rank").cast("int"), "group_title", "works")
    )


def authors_per_work_histogram(records: DataFrame) -> DataFrame:
    """Number of records per author-array length (null elements count, null array is 0)."""
    n = F.coalesce(F.size("author.given"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n).cast("int")
    return records.groupBy(n.alias("authors")).agg(F.count(F.lit(1)).alias("records"))


def reference_doi_share_per_prefix(records: DataFrame) -> DataFrame:
    """Per prefix: reference elements, those with a usable DOI, and the share.

    Works on array sizes, so no reference is ever exploded.
    """
    refs = F.col("reference.doi")
    total = F.coalesce(F.size(refs), F.lit(0))
    usable = F.coalesce(F.size(F.filter(refs, lambda d: is_usable_doi(d))), F.lit(0))
    return (
        records.groupBy("prefix")
        .agg(
            F.sum(F.when(total > 0, total).otherwise(0)).cast("long").alias("references"),
            F.sum(F.when(usable > 0, usable).otherwise(0)).cast("long").alias("with_doi"),
        )
        .where(F.col("references") > 0)
        .withColumn("share", F.col("with_doi").cast("double") / F.col("references").cast("double"))
    )


def institution_works(records: DataFrame) -> DataFrame:
    """Distinct record DOIs per institution name and per author affiliation name."""
    inst = records.select(
        F.lit("institution").alias("source"),
        F.explode(F.col("inst.name")).alias("name"),
        "doi",
    )
    aff = records.select(
        F.lit("affiliation").alias("source"),
        F.explode(
            F.flatten(F.filter(F.col("author.affiliation"), lambda a: a.isNotNull())).getField("name")
        ).alias("name"),
        "doi",
    )
    return (
        inst.unionByName(aff)
        .where(F.col("name").isNotNull())
        .distinct()
        .groupBy("source", "name")
        .agg(F.count(F.lit(1)).alias("works"))
    )


def link_content_types(records: DataFrame) -> DataFrame:
    """Links and distinct citing DOIs per (content_type, intended_application).

    Null link elements are skipped. Counting is done per (type, application,
    doi) first so the final grouping only merges partial counts.
    """
    links = records.select("doi", F.explode("link").alias("l")).where(F.col("l").isNotNull())
    per_doi = links.groupBy(
        F.col("l.content_type").alias("content_type"),
        F.col("l.intended_application").alias("intended_application"),
        "doi",
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_doi.groupBy("content_type", "intended_application").agg(
        F.sum("n").cast("long").alias("links"), F.count(F.lit(1)).alias("works")
    )
