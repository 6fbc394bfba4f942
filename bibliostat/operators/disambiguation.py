"""Author disambiguation: which author entries are the same real person.

Entries (one per author element of a record with a DOI) are blocked by a
normalised name: the personal key in NFC, without white space, lower-cased.
Within a block:

1. An entry with an ORCID belongs to that ORCID's person. ORCID is the
   strongest evidence and also joins entries whose names are spelled
   differently (they share the ORCID, whatever their block).
2. An entry without ORCID joins the ORCID person of its block with whom it
   shares the most evidence: affiliation names and co-author names (each
   shared item counts one; ties go to the smaller ORCID).
3. Without such evidence, it joins the block's only ORCID person when the
   block has exactly one.
4. Otherwise it stays with the block's name-only person.

Evidence is only gathered where it can change the answer: in blocks with two
or more ORCIDs (namesakes). There, co-authors are the other people on the
same work, so evidence rows are (entry, co-author) per work of those entries
only. Every step is a join or a grouped count keyed by (block, evidence
item), with the ORCID side reduced to distinct (block, item, orcid) first, so
a very common name is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import UNKNOWN, name_normal_form, personal_key


def author_entries(records: DataFrame) -> DataFrame:
    """One row per author element of records with a DOI and a named author."""
    zipped = F.arrays_zip(
        F.col("author.given").alias("given"),
        F.col("author.family").alias("family"),
        F.col("author.orcid").alias("orcid"),
        F.col("author.affiliation").alias("affiliation"),
    )
    entries = records.where(F.col("doi").isNotNull()).select(
        "doi", F.posexplode(zipped).alias("pos", "a")
    ).select(
        "doi",
        (F.col("pos") + 1).cast("int").alias("position"),
        personal_key("a.given", "a.family").alias("full_name"),
        F.col("a.orcid").alias("orcid"),
        F.col("a.affiliation.name").alias("affiliations"),
    ).where(F.col("full_name") != UNKNOWN)
    keys = entries.select("full_name").distinct().withColumn("block", name_normal_form("full_name"))
    return entries.join(keys, "full_name")


def _evidence(focus: DataFrame, entries: DataFrame) -> DataFrame:
    """(doi, position, block, orcid, item) for every affiliation and co-author of a focus entry."""
    aff = focus.select(
        "doi", "position", "block", "orcid",
        F.explode(F.array_distinct(F.filter("affiliations", lambda n: n.isNotNull()))).alias("v"),
    ).select("doi", "position", "block", "orcid", F.concat(F.lit("aff:"), "v").alias("item"))
    people_on_work = entries.select("doi", F.col("block").alias("co"), F.col("position").alias("co_pos"))
    co = (
        focus.join(people_on_work, "doi")
        .where(F.col("co_pos") != F.col("position"))
        .select("doi", "position", "block", "orcid", F.concat(F.lit("co:"), "co").alias("item"))
    )
    return aff.unionByName(co).distinct()


def disambiguate(records: DataFrame) -> DataFrame:
    """Each named author entry with the person it is resolved to and why.

    Columns: doi, position, full_name, orcid, person_id, method.
    """
    entries = author_entries(records)
    block_orcids = (
        entries.where(F.col("orcid").isNotNull())
        .select("block", "orcid")
        .distinct()
        .groupBy("block")
        .agg(F.count(F.lit(1)).alias("n_orcids"), F.min("orcid").alias("only_orcid"))
    )
    ambiguous = block_orcids.where(F.col("n_orcids") >= 2).select("block")
    evidence = _evidence(entries.join(ambiguous, "block", "left_semi"), entries)

    known = evidence.where(F.col("orcid").isNotNull()).select("block", "item", "orcid").distinct()
    unknown = evidence.where(F.col("orcid").isNull()).select("doi", "position", "block", "item")
    votes = (
        unknown.join(known, ["block", "item"])
        .groupBy("doi", "position", "block", "orcid")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    best = Window.partitionBy("doi", "position", "block").orderBy(F.col("shared").desc(), F.col("orcid").asc())
    by_evidence = (
        votes.withColumn("r", F.row_number().over(best))
        .where(F.col("r") == 1)
        .select("doi", "position", "block", F.col("orcid").alias("evidence_orcid"))
    )
    resolved = entries.join(by_evidence, ["doi", "position", "block"], "left").join(block_orcids, "block", "left")
    single = F.when(F.col("n_orcids") == 1, F.col("only_orcid"))
    person = F.coalesce(
        F.col("orcid"), F.col("evidence_orcid"), single, F.concat(F.lit("name:"), F.col("block"))
    )
    method = (
        F.when(F.col("orcid").isNotNull(), F.lit("orcid"))
        .when(F.col("evidence_orcid").isNotNull(), F.lit("shared_affiliation_or_coauthor"))
        .when(single.isNotNull(), F.lit("only_orcid_of_name"))
        .otherwise(F.lit("name"))
    )
    return resolved.select(
        "doi", "position", "full_name", "orcid", person.alias("person_id"), method.alias("method")
    )
