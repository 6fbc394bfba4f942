"""Co-authorship: pairs, degrees and connected groups of people.

People are personal keys (``unknown`` excluded) authoring non-null DOIs.
Co-author pairs are by definition every pair of people on a work, so a work
with 1,500 authors contributes about 1.1 million pairs. Two people's common works
are the overlap of the sets of works they wrote, counted without shuffling pairs. Degrees
count each person's pairs from a self-join of (person, work) on the work, on long ids
rather than names and DOIs; the authors of a large work are dealt into parts, each paired
with all of them, so its pairs are made by several tasks. The number of tasks follows the
number of pairs, since a few large works make most of them from little input. Components never
materialise pairs: they propagate labels over the bipartite person-work graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..checkpoints import ensure_checkpoint_dir
from .graph import connected_components
from .pairs import overlap_pairs
from .people import person_works


#: How many authors of one work a task pairs with all of them.
AUTHORS_PER_PART = 100
#: About how many pairs of authors a task makes, and at most holds in memory to merge repeated ones.
PAIRS_PER_TASK = 500_000


def _id_pairs(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(people with ids, person-work memberships on ids, pairs of person ids with shared works).

    People and works get long ids once (materialised, so they are stable), and
    the per-work self-join and the pair count shuffle 8-byte keys instead of
    names and DOIs.
    """
    ensure_checkpoint_dir(records.sparkSession)
    pw = person_works(records)
    people = pw.select("full_name").distinct().withColumn("pid", F.monotonically_increasing_id())
    people = people.checkpoint(eager=True)
    works = pw.select("doi").distinct().withColumn("wid", F.monotonically_increasing_id()).checkpoint(eager=True)
    memberships = pw.join(people, "full_name").join(works, "doi").select("pid", "wid").checkpoint(eager=True)
    sizes = memberships.groupBy("wid").agg(F.count(F.lit(1)).alias("authors"))
    # Pairs, and the authors themselves: works with one author make no pairs, but are read too.
    rows = sizes.agg(F.sum(F.expr("authors * (authors + 1) div 2"))).first()[0] or 0
    tasks = 1 + rows // PAIRS_PER_TASK
    dealt = memberships.join(sizes.select("wid", F.ceil(F.col("authors") / AUTHORS_PER_PART).alias("parts")), "wid")
    a = dealt.select(F.col("pid").alias("pa"), "wid", F.pmod(F.xxhash64("pid"), "parts").alias("part"))
    b = dealt.select(F.col("pid").alias("pb"), "wid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = (
        a.repartition(tasks, "wid", "part").join(b.repartition(tasks, "wid", "part"), ["wid", "part"])
        .where(F.col("pa") < F.col("pb"))
        .groupBy("pa", "pb")
        .agg(F.count(F.lit(1)).alias("works"))
    )
    return people, memberships, pairs


def coauthor_pairs(records: DataFrame) -> DataFrame:
    """Unordered pairs of people with the number of DOIs they share."""
    works_of = person_works(records).select(F.col("full_name").alias("set_id"), F.col("doi").alias("token"))
    return overlap_pairs(works_of, 1).select(
        F.col("set_a").alias("person_a"), F.col("set_b").alias("person_b"), F.col("overlap").alias("works"))


def coauthor_degree(records: DataFrame) -> DataFrame:
    """Per person: DOIs authored and distinct co-authors (0 when alone)."""
    people, memberships, pairs = _id_pairs(records)
    works = memberships.groupBy("pid").agg(F.count(F.lit(1)).alias("works"))
    partners = (
        pairs.select(F.explode(F.array("pa", "pb")).alias("pid"))
        .groupBy("pid")
        .agg(F.count(F.lit(1)).alias("coauthors"))
    )
    return (
        works.join(partners, "pid", "left")
        .join(people, "pid")
        .select("full_name", "works", F.coalesce("coauthors", F.lit(0)).cast("long").alias("coauthors"))
    )


def coauthor_components(records: DataFrame) -> DataFrame:
    """Each person's component (labelled by its smallest name) and its size.

    People get long ids in name order (a global sort, then increasing ids,
    which follow the sorted partitions), so labels propagate as 8-byte values
    and the smallest id of a component is its smallest name.
    """
    ensure_checkpoint_dir(records.sparkSession)
    pw = person_works(records)
    people = (
        pw.select("full_name").distinct().orderBy("full_name")
        .withColumn("pid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    works = pw.select("doi").distinct().withColumn("wid", F.monotonically_increasing_id()).checkpoint(eager=True)
    memberships = pw.join(people, "full_name").join(works, "doi").select(
        F.col("pid").alias("id"), F.col("wid").alias("group")
    )
    comp = connected_components(people.select(F.col("pid").alias("id")), memberships)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    names = people.select(F.col("pid").alias("id"), "full_name")
    labels = people.select(F.col("pid").alias("component"), F.col("full_name").alias("component_name"))
    return (
        comp.join(sizes, "component")
        .join(names, "id")
        .join(labels, "component")
        .select("full_name", F.col("component_name").alias("component"), "size")
    )
