"""Linking references without a DOI to the most similar reference that has one.

Authors write the same reference in many ways, so references are compared as sets
of words: similarity is the share of common words among all words of the two.

All pairs would be far too many. Of two sets with similarity t or more, the rarest
words of one are among the rarest of the other, so only a few rare words of each
set are joined: the more similar a partner must be, the fewer. The search
therefore goes from equal sets down to the least similarity, and a reference
leaves it as soon as it has a partner: nothing found later can be more similar.
References of a much cited work mostly leave in the first steps, before longer
prefixes could pair them with all others of that work.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dois import compared_doi
from ..plans.workspace import materialize, new_run_dir

DESCRIPTION = ("author", "article_title", "journal_title", "year", "volume", "first_page")
#: Similarity asked for in each step of the search, in percent.
STEPS = (90, 80, 70)


@F.pandas_udf(T.StringType())
def _nfkc_lower(text: pd.Series) -> pd.Series:
    return text.map(lambda t: t.lower() if t.isascii() else unicodedata.normalize("NFKC", t).lower())


def description_words(fields: tuple[str, ...] = DESCRIPTION) -> Column:
    """The distinct words of several fields: letters, combining marks and decimal digits, in one letter case and form."""
    text = _nfkc_lower(F.concat_ws(" ", *fields))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))))


def _rarest_first(sets: DataFrame, path: str) -> DataFrame:
    """Adds ``ranks``: numbers for the words of each set, in one order for all sets, with the rarest first.

    Only the numbers of sets and words are shuffled, never a whole set for each of its words.
    """
    words = sets.select("number", F.explode("words").alias("word"))
    frequency = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    order = materialize(frequency.orderBy("n", "word").select("word", F.monotonically_increasing_id().alias("rank")), path)
    ranks = words.join(order, "word").groupBy("number").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    return sets.drop("words").join(ranks, "number")


def _prefix(percent: int) -> Column:
    """The rare words of which a partner with this similarity must share at least one, and their places."""
    n = F.size("ranks")
    needed = F.floor((n * percent + 99) / 100).cast("int")
    return F.posexplode(F.slice("ranks", F.lit(1), n - needed + 1))


def _most_similar(asked: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Per set of ``asked``: the highest similarity of ``percent`` or more, and the first and last DOI that reach it."""
    mine = asked.select("number", "ranks", _prefix(percent).alias("i", "rank"))
    theirs = known.select(F.col("ranks").alias("other"), "first_doi", "last_doi", _prefix(percent).alias("j", "rank"))
    n, m = F.size("ranks"), F.size("other")
    # Words before and after the shared one that both sets can have in common at most.
    possible = F.least("i", "j") + F.least(n - F.col("i"), m - F.col("j"))
    common = F.size(F.array_intersect("ranks", "other"))
    pairs = mine.join(theirs, "rank").where(
        (n * 100 >= m * percent) & (m * 100 >= n * percent) & (possible * (100 + percent) >= (n + m) * percent)
    ).select("number", "first_doi", "last_doi", common.alias("common"), (n + m - common).alias("all"))
    similar = pairs.where(F.col("common") * 100 >= F.col("all") * percent).withColumn("similarity", F.col("common") / F.col("all"))
    return similar.groupBy("number").agg(
        F.max(F.struct("similarity", "last_doi")).alias("last"), F.min(F.struct(-F.col("similarity"), "first_doi")).alias("first"),
    ).select("number", "last.similarity", "first.first_doi", "last.last_doi")


def link_references(references: DataFrame) -> DataFrame:
    """The DOI of each reference that has none, from the most similar reference with one.

    Returns ``ref_id``, ``doi`` (white space, case and ``doi:`` unified) and ``similarity``, at
    least 0.7. If references to different DOIs are equally similar, the reference
    stays unlinked, as do those without words.
    """
    spark = references.sparkSession
    run = new_run_dir(spark, "reference-linking")
    described = references.select("ref_id", compared_doi("doi").alias("doi"), description_words().alias("words")).where(F.size("words") > 0)
    described = materialize(described, f"{run}/described")
    sets = described.groupBy("words").agg(
        F.min("doi").alias("first_doi"), F.max("doi").alias("last_doi"), F.max(F.col("doi").isNull()).alias("asked"))
    sets = materialize(sets.withColumn("number", F.monotonically_increasing_id()), f"{run}/sets")
    ranked = materialize(_rarest_first(sets, f"{run}/word-order"), f"{run}/ranked")
    known = ranked.where("first_doi IS NOT NULL")
    found = [known.where("asked").select("number", F.lit(1.0).alias("similarity"), "first_doi", "last_doi")]
    open_sets = ranked.where("asked AND first_doi IS NULL")
    for percent in STEPS:
        found.append(materialize(_most_similar(open_sets, known, percent), f"{run}/similar-{percent}"))
        open_sets = open_sets.join(found[-1], "number", "left_anti")
    clear = reduce(DataFrame.unionByName, found).where(F.col("first_doi") == F.col("last_doi"))
    linked = sets.select("number", "words").join(clear, "number")
    return described.where("doi IS NULL").join(linked, "words").select("ref_id", F.col("first_doi").alias("doi"), "similarity")
