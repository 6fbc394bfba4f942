"""New citations of corpus works, reported once each as soon as both works have arrived.

Two streaming queries work in a row. The first keeps the first fetch of every work
and of every reference from one work to another, and logs what a micro-batch
touched. The second drops what it has seen before and joins works with the
references to them. Its state has no time limit, so the cited work may arrive
years after the citing one, or before it. Both keep their state in Spark's checkpointed state store
and resume where they stopped; the alerts go to a file sink that writes each of them once.

Responses must arrive in order of their fetch, as a fetch log does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.references import record_cited_dois
from ..sources.tables import flatten_responses
from .works_month import RESPONSES_SCHEMA

SEEN_SCHEMA = "doi string, citing_doi string, first_at timestamp"
ALERT_SCHEMA = "cited_doi string, citing_doi string, alerted_at timestamp"


def first_seen(responses_stream: DataFrame) -> DataFrame:
    """First fetch of each work (``citing_doi`` null) and of each reference to a DOI by another work."""
    records = flatten_responses(responses_stream, keep=("fetched_at",)).where("doi IS NOT NULL")
    work = F.struct(F.col("doi"), F.lit(None).cast("string").alias("citing_doi"))
    cited = F.transform(F.filter(F.coalesce(record_cited_dois(), F.array()), lambda d: d != F.col("doi")),
                        lambda d: F.struct(d.alias("doi"), F.col("doi").alias("citing_doi")))
    return records.select("fetched_at", F.explode(F.concat(F.array(work), cited)).alias("seen")).groupBy(
        "seen.doi", "seen.citing_doi").agg(F.min("fetched_at").alias("first_at"))


def alerts(seen_stream: DataFrame) -> DataFrame:
    """One row for each citation between two works of the corpus, from the log of first fetches."""
    works = seen_stream.where("citing_doi IS NULL").dropDuplicates(["doi"]).select(F.col("doi").alias("cited_doi"), F.col("first_at").alias("arrived"))
    cites = seen_stream.where("citing_doi IS NOT NULL").dropDuplicates(["doi", "citing_doi"])
    return works.join(cites, F.col("cited_doi") == F.col("doi")).select(
        "cited_doi", "citing_doi", F.greatest("arrived", "first_at").alias("alerted_at"))


def start_log(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
    """Start the first query over Parquet response files arriving in ``source_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/seen/batch_id={batch_id}")

    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = first_seen(reader.parquet(source_dir)).writeStream.outputMode("update").option(
        "checkpointLocation", f"{out_dir}/checkpoint-seen").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start both queries and return the second, which writes the alerts.

    With ``available_now`` the first one works off what has arrived before the second starts.
    Restarting with the same ``out_dir`` resumes where the last run stopped.
    """
    log = start_log(spark, source_dir, out_dir, files_per_trigger, available_now)
    if available_now:
        log.awaitTermination()
    seen = spark.readStream.schema(f"{SEEN_SCHEMA}, batch_id long").parquet(f"{out_dir}/seen").drop("batch_id")
    writer = alerts(seen).writeStream.outputMode("append").format("parquet").option(
        "path", f"{out_dir}/alerts").option("checkpointLocation", f"{out_dir}/checkpoint-alerts")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts")
