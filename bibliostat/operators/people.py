"""Person-level reports built on unnesting the author array.

Authors are unnested from *leaf arrays* (``author.given``, ``author.family``
...) zipped back together, not from the author struct itself: Spark prunes
nested Parquet columns for leaf-array extraction, whereas exploding the struct
and reading two of its fields scans the whole struct (affiliations included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_instant, utc_month, utc_year
from ..functions.names import UNKNOWN, fallback_key, is_collective, personal_key

def _zipped_authors(fields: tuple[str, ...]) -> Column:
    return F.arrays_zip(*[F.col(f"author.{f}").alias(f) for f in fields])


def explode_authors(records: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...] = ("doi",),
                    with_position: bool = False) -> DataFrame:
    """One row per author element (null elements give all-null fields).

    Null and empty author arrays give no rows. ``fields`` are the author
    leaves to carry; ``keep`` the record columns.
    """
    cols = [F.col(k) for k in keep]
    zipped = _zipped_authors(fields)
    if with_position:
        out = records.select(*cols, F.posexplode(zipped).alias("pos", "a"))
        out = out.withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")
    else:
        out = records.select(*cols, F.explode(zipped).alias("a"))
    return out.select(*keep, *([ "position"] if with_position else []),
                      *[F.col(f"a.{f}").alias(f) for f in fields])


def work_authors(records: DataFrame) -> DataFrame:
    """Authors unnested with their 1-based position and both person keys."""
    a = explode_authors(records, ("given", "family", "name", "orcid", "sequence"), with_position=True)
    return a.select(
        "doi",
        "position",
        personal_key("given", "family").alias("personal_key"),
        fallback_key("given", "family", "name").alias("fallback_key"),
        "given", "family", "name", "orcid", "sequence",
    )


def author_name_keys(records: DataFrame, fallback: bool) -> DataFrame:
    """Per author element: doi, 1-based position and the person key (personal or fallback)."""
    fields = ("given", "family", "name") if fallback else ("given", "family")
    a = explode_authors(records, fields, with_position=True)
    key = fallback_key("given", "family", "name") if fallback else personal_key("given", "family")
    return a.select("doi", "position", key.alias("full_name"))


def record_person_keys(records: DataFrame, keep: tuple[str, ...] = ("doi",)) -> DataFrame:
    """(record columns, full_name) per author element, by personal key, 'unknown' kept."""
    a = explode_authors(records, ("given", "family"), keep)
    return a.select(*keep, personal_key("given", "family").alias("full_name"))


def person_works(records: DataFrame) -> DataFrame:
    """Distinct (full_name, doi) authorship pairs: non-null DOIs, named people only."""
    return (
        record_person_keys(records.where(F.col("doi").isNotNull()))
        .where(F.col("full_name") != UNKNOWN)
        .distinct()
    )


def areas_per_person(records: DataFrame) -> DataFrame:
    """Sorted set of group titles per person (personal key), most areas first.

    Deduplicating (person, title) before grouping keeps the collected list
    bounded by the number of distinct titles, however hot a person is.
    """
    with_group = records.where(F.col("author").isNotNull() & F.col("groupTitle").isNotNull())
    pairs = record_person_keys(with_group, ("groupTitle",)).distinct()
    return (
        pairs.groupBy("full_name")
        .agg(F.sort_array(F.collect_list("groupTitle")).alias("research_areas"))
        .withColumn("total", F.size("research_areas").cast("int"))
        .orderBy(F.col("total").desc(), F.col("full_name").asc())
    )


def first_author_works(records: DataFrame) -> DataFrame:
    """Distinct DOIs (null as one) where a person's element has sequence 'first'."""
    a = explode_authors(records, ("given", "family", "sequence"))
    return (
        a.where(F.col("sequence") == "first")
        .select(personal_key("given", "family").alias("full_name"), "doi")
        .where(F.col("full_name") != UNKNOWN)
        .distinct()
        .groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("first_author_works"))
    )


def person_active_years(records: DataFrame) -> DataFrame:
    """First and last UTC creation year of the records a person appears on."""
    a = explode_authors(records, ("given", "family"), ("createdDate",))
    at = parse_instant("createdDate")
    return (
        a.select(personal_key("given", "family").alias("full_name"), utc_year(at).alias("y"))
        .where(F.col("full_name") != UNKNOWN)
        .groupBy("full_name")
        .agg(
            F.min("y").alias("first_year"),
            F.max("y").alias("last_year"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def new_authors_per_month(records: DataFrame) -> DataFrame:
    """People counted in the UTC month of their earliest valid instant."""
    a = explode_authors(records, ("given", "family"), ("createdDate",))
    first = (
        a.select(personal_key("given", "family").alias("full_name"),
                 parse_instant("createdDate").alias("at"))
        .where((F.col("full_name") != UNKNOWN) & F.col("at").isNotNull())
        .groupBy("full_name")
        .agg(F.min("at").alias("at"))
    )
    return first.groupBy(
        utc_year("at").alias("created_year"), utc_month("at").alias("created_month")
    ).agg(F.count(F.lit(1)).alias("new_people"))


def top_persons_per_group(records: DataFrame, k: int = 10) -> DataFrame:
    """The k people with most distinct DOIs in each group; ties by name."""
    counts = (
        record_person_keys(records.where(F.col("groupTitle").isNotNull()), ("groupTitle", "doi"))
        .where(F.col("full_name") != UNKNOWN)
        .distinct()
        .groupBy(F.col("groupTitle").alias("group_title"), "full_name")
        .agg(F.count(F.lit(1)).alias("works"))
    )
    w = Window.partitionBy("group_title").orderBy(F.col("works").desc(), F.col("full_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("group_title", F.col("rank").cast("int"), "full_name", "works")
    )


def group_overlap_by_people(records: DataFrame) -> DataFrame:
    """Pairs of group titles sharing people, counted over named people.

    Pairs come from a self-join of distinct (person, title) rows on the
    person, so the work is proportional to sum(areas^2) per person, which the
    number of titles bounds; no per-person list is collected.
    """
    with_group = records.where(F.col("author").isNotNull() & F.col("groupTitle").isNotNull())
    pg = (
        record_person_keys(with_group, ("groupTitle",))
        .where(F.col("full_name") != UNKNOWN)
        .distinct()
    )
    a = pg.select("full_name", F.col("groupTitle").alias("group_a"))
    b = pg.select("full_name", F.col("groupTitle").alias("group_b"))
    return (
        a.join(b, "full_name")
        .where(F.col("group_a") < F.col("group_b"))
        .groupBy("group_a", "group_b")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def orcid_coverage_per_group(records: DataFrame) -> DataFrame:
    """Author elements, those with an ORCID and those authenticated, per group.

    Counted from array sizes and filters: no author row is materialised.
    """
    authors = F.col("author")
    elems = F.filter(authors, lambda a: a.isNotNull())
    with_orcid = F.filter(authors, lambda a: a.isNotNull() & a["orcid"].isNotNull())
    auth = F.filter(authors, lambda a: a.isNotNull() & (a["authenticated_orcid"] == F.lit(True)))

    def n(c: Column) -> Column:
        return F.coalesce(F.size(c), F.lit(0))

    return (
        records.where(F.size("author") > 0)
        .groupBy(F.col("groupTitle").alias("group_title"))
        .agg(
            F.sum(n(elems)).cast("long").alias("authorships"),
            F.sum(n(with_orcid)).cast("long").alias("with_orcid"),
            F.sum(n(auth)).cast("long").alias("authenticated"),
        )
        .where(F.col("authorships") > 0)
    )


def consortium_authorships(records: DataFrame) -> DataFrame:
    """Distinct record DOIs per collective author (trimmed name)."""
    a = explode_authors(records, ("given", "family", "name"))
    return (
        a.where(is_collective("given", "family", "name"))
        .select(F.trim("name").alias("name"), "doi")
        .distinct()
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("works"))
    )
