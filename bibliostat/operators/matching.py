"""Matching references that lack a DOI to works of the corpus.

Works in the store carry no title or journal of their own, but other
references often describe the same work *with* its DOI. Those descriptions
(title, journal, year, first author) are gathered per corpus DOI, and each
reference without a usable DOI is compared with the descriptions sharing its
normalised title:

* the title must agree (the blocking key), and at least one of year, journal
  or first-author family must agree as well;
* the score counts agreeing fields; the best-scoring DOI wins, and a tie
  between different DOIs is left unmatched rather than guessed.

Before that, a reference whose free text contains a DOI of the corpus (in any
case) is matched to it directly.

Title, journal and year come from the reference's own fields, or are parsed
from its free-text citation (``Authors. Title. Journal. Year;...``) when the
fields are empty. Titles shorter than ``MIN_TITLE_LENGTH`` characters are too
generic to block on. The description side is reduced to distinct rows per
(title, DOI) before the join, so a popular title costs one row per described
work, not one per citation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dois import extract_doi, is_usable_doi, record_doi_normal_form

# Score of a match by a DOI written in the citation text: above any description match.
DOI_IN_TEXT_SCORE = 4

# Free-text citation: authors. title. journal. year
_CITATION = r"^(.+?)\. (.+?)\. (.+?)\. (\d{4})"


def _norm(text: Column) -> Column:
    """Lower-case letters and digits, single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def _parsed(i: int) -> Column:
    return _blank_to_null(F.regexp_extract("text", _CITATION, i))


def reference_descriptions(records: DataFrame) -> DataFrame:
    """One row per reference element with its citing DOI, key and parsed description."""
    refs = records.select(
        F.col("doi").alias("citing_doi"),
        F.inline(F.arrays_zip(
            F.col("reference.doi").alias("ref_doi"),
            F.col("reference.key").alias("key"),
            F.col("reference.article_title").alias("article_title"),
            F.col("reference.journal_title").alias("journal_title"),
            F.col("reference.author").alias("ref_author"),
            F.col("reference.year").alias("ref_year"),
            F.col("reference.unstructured").alias("text"),
        )),
    )
    first_author = F.coalesce(
        _blank_to_null(F.col("ref_author")),
        _blank_to_null(F.regexp_extract(_parsed(1), r"^(\S+)", 1)),
    )
    return refs.select(
        "citing_doi", "key", "ref_doi",
        _norm(F.coalesce(_blank_to_null(F.col("article_title")), _parsed(2))).alias("title"),
        _norm(F.coalesce(_blank_to_null(F.col("journal_title")), _parsed(3))).alias("journal"),
        F.regexp_extract(F.coalesce(F.col("ref_year"), _parsed(4)), r"(\d{4})", 1).alias("year"),
        _norm(first_author).alias("author"),
    )


def match_references(records: DataFrame) -> DataFrame:
    """References without a usable DOI matched to corpus DOIs.

    Columns: doi (citing record), key, matched_doi, score (agreeing fields
    besides the title), matched_on.
    """
    desc = reference_descriptions(records).where(F.col("title") != "")
    corpus = records.where(F.col("doi").isNotNull()).select(F.col("doi").alias("matched_doi")).distinct()
    known = (
        desc.where(is_usable_doi("ref_doi"))
        .select(F.trim("ref_doi").alias("matched_doi"), "title", "journal", "year", "author")
        .join(corpus, "matched_doi", "left_semi")
        .distinct()
    )
    pending = desc.where(~is_usable_doi("ref_doi") | F.col("ref_doi").isNull()).select(
        "citing_doi", "key", "title", F.col("journal").alias("j"), F.col("year").alias("y"),
        F.col("author").alias("a"),
    )

    def agree(x: str, y: str) -> Column:
        return F.coalesce((F.col(x) == F.col(y)) & (F.col(x) != ""), F.lit(False))

    fields = {"year": agree("y", "year"), "journal": agree("j", "journal"), "author": agree("a", "author")}
    scored = pending.join(known, "title").select(
        "citing_doi", "key", "matched_doi",
        sum(f.cast("int") for f in fields.values()).alias("score"),
        F.array_compact(F.array(*[F.when(f, F.lit(n)) for n, f in fields.items()])).alias("matched_on"),
    ).where(F.col("score") >= 1)
    per_doi = scored.groupBy("citing_doi", "key", "matched_doi").agg(
        F.max("score").alias("score"), F.max("matched_on").alias("matched_on")
    )
    entry = Window.partitionBy("citing_doi", "key")
    ranked = per_doi.withColumn("best", F.max("score").over(entry)).where(F.col("score") == F.col("best"))
    unique = ranked.withColumn("n_best", F.count(F.lit(1)).over(entry)).where(F.col("n_best") == 1)
    return unique.select(
        F.col("citing_doi").alias("doi"), "key", "matched_doi", F.col("score").cast("int"), "matched_on"
    )


def match_by_doi_in_text(records: DataFrame) -> DataFrame:
    """References without a usable DOI whose free text names a corpus DOI (any case)."""
    corpus = (
        records.where(F.col("doi").isNotNull())
        .select(F.col("doi").alias("matched_doi"), record_doi_normal_form("doi").alias("norm"))
        .groupBy("norm")
        .agg(F.min("matched_doi").alias("matched_doi"))
    )
    refs = records.select(
        "doi",
        F.inline(F.arrays_zip(
            F.col("reference.doi").alias("ref_doi"),
            F.col("reference.key").alias("key"),
            F.col("reference.unstructured").alias("text"),
        )),
    ).where(~is_usable_doi("ref_doi") | F.col("ref_doi").isNull())
    found = refs.select("doi", "key", extract_doi("text").alias("norm")).where(F.col("norm").isNotNull())
    return found.join(corpus, "norm").select(
        "doi", "key", "matched_doi", F.lit(DOI_IN_TEXT_SCORE).alias("score"),
        F.array(F.lit("doi_in_text")).alias("matched_on"),
    )


def reference_to_work_matching(records: DataFrame) -> DataFrame:
    """Both passes: a DOI written in the text first, then title-blocked descriptions."""
    exact = match_by_doi_in_text(records)
    by_description = match_references(records).join(exact.select("doi", "key"), ["doi", "key"], "left_anti")
    return exact.unionByName(by_description)
