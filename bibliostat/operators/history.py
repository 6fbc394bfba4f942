"""The corpus through time: a work is fetched again and again, and each fetch may differ.

A fetch counts from its instant until the next fetch of the same work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .references import record_cited_dois


def work_versions(responses: DataFrame) -> DataFrame:
    """Dated versions of each work: ``doi``, ``version`` (from 1), ``valid_from``, ``valid_to`` (excluded; null for the
    last) and ``changed``, the top-level fields that differ from the version before.

    All different messages of one instant together are the work's state then. A
    new version starts wherever the state differs from that of the fetch before,
    also when an older state returns. Messages are compared field by field through SHA-256 of
    their JSON text, so that no message is ever gathered or shuffled.
    """
    fields = sorted(responses.schema["message"].dataType.names)
    digest = F.struct(*(F.unhex(F.sha2(F.to_json(F.struct(F.col(f"message.`{f}`"))), 256)).alias(f) for f in fields))
    states = responses.where("message.doi IS NOT NULL").select(F.col("message.doi").alias("doi"), "fetched_at", digest.alias("m")).groupBy(
        "doi", "fetched_at").agg(F.array_sort(F.collect_set("m")).alias("state"))
    in_time = Window.partitionBy("doi").orderBy("fetched_at")
    values = lambda state, field: F.array_sort(F.array_distinct(F.col(f"{state}.`{field}`")))
    changed = F.array_compact(F.array(*(F.when(values("state", f) != values("before", f), F.lit(f)) for f in fields)))
    starts = states.withColumn("before", F.lag("state").over(in_time)).where("before IS NULL OR state <> before")
    return starts.select(
        "doi", F.row_number().over(in_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"))


def citation_counts_in_time(records: DataFrame) -> DataFrame:
    """Spans of unchanged citation count of each work, from its first fetch on: ``doi``, ``valid_from``, ``valid_to``
    (excluded; null for the last) and ``citations``, the other works that hold a reference to it then.

    ``records`` are works records with ``fetched_at``. A fetch that drops a reference
    withdraws the citation. Each held reference enters as one change up and, if it is dropped, one
    down; changes are summed by instant before they are put in order.
    """
    known = records.where("doi IS NOT NULL")
    fetches = known.groupBy("doi", "fetched_at").agg(F.flatten(F.collect_set(F.coalesce(record_cited_dois(), F.array()))).alias("cited"))
    in_time = Window.partitionBy("doi").orderBy("fetched_at")
    held = fetches.withColumn("cited", F.array_distinct("cited")).withColumn("before", F.coalesce(F.lag("cited").over(in_time), F.array()))
    step = lambda dois, change: F.transform(dois, lambda d: F.struct(d.alias("cited"), F.lit(change).alias("change")))
    changes = held.select(F.col("doi").alias("citing"), "fetched_at", F.explode(F.concat(
        step(F.array_except("cited", "before"), 1), step(F.array_except("before", "cited"), -1))).alias("c")).select(
        F.col("c.cited").alias("doi"), "citing", "fetched_at", "c.change").where("doi <> citing")
    first = known.groupBy("doi").agg(F.min("fetched_at").alias("first"))
    dated = changes.join(first, "doi").select("doi", F.greatest("fetched_at", "first").alias("valid_from"), "change")
    start = first.select("doi", F.col("first").alias("valid_from"), F.lit(0).alias("change"), F.lit(True).alias("begins"))
    by_instant = dated.withColumn("begins", F.lit(False)).unionByName(start).groupBy("doi", "valid_from").agg(
        F.sum("change").alias("change"), F.max("begins").alias("begins")).where("begins OR change <> 0")
    in_order = Window.partitionBy("doi").orderBy("valid_from")
    return by_instant.select("doi", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                             F.sum("change").over(in_order).alias("citations"))
