"""Works per creation month, maintained continuously as responses arrive.

A work is counted once, in the month of the earliest valid instant among all
of its records, so a late record with an earlier date *moves* the work to an
earlier month. A DOI's earliest instant can only ever move earlier, which
makes the job simple to keep exact:

1. A streaming aggregation keeps ``min(instant)`` per DOI in Spark's
   checkpointed state store (JVM, partial aggregation per micro-batch; all
   null-DOI records are one key). In update mode each micro-batch emits the
   current minimum of every DOI that received records.
2. ``foreachBatch`` appends those (doi, instant) rows to a log under
   ``batch_id=<id>`` in overwrite mode, so a batch replayed after a failure
   rewrites the same folder and the log stays exactly-once.

Because the minimum never increases, the current minimum of a DOI is the
smallest instant logged for it; the current result is that per-DOI minimum
counted per UTC month. The log holds one row per (DOI, batch that touched it)
and can be compacted to one row per DOI at any time. No watermark is used: no
record is ever dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_instant, utc_month, utc_year
from ..sources.schema import STORED_RESPONSE
from ..sources.tables import flatten_responses

LOG_SCHEMA = "doi string, created_at timestamp"

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        *STORED_RESPONSE.fields,
    ]
)


def earliest_instants(responses_stream: DataFrame) -> DataFrame:
    """Streaming per-DOI earliest valid instant (null while none is valid)."""
    return (
        flatten_responses(responses_stream)
        .groupBy("doi")
        .agg(F.min(parse_instant("createdDate")).alias("created_at"))
    )


def _log_batch(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return write


def start(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the job over Parquet response files arriving in ``source_dir``.

    ``out_dir`` holds the streaming checkpoint and the log; restarting with
    the same ``out_dir`` resumes where the last run stopped.
    """
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (
        earliest_instants(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_log_batch(f"{out_dir}/log"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Works per month as of the last completed micro-batch."""
    log = spark.read.schema(LOG_SCHEMA + ", batch_id long").parquet(f"{out_dir}/log")
    per_doi = log.groupBy("doi").agg(F.min("created_at").alias("created_at"))
    return (
        per_doi.groupBy(
            utc_year("created_at").alias("created_year"), utc_month("created_at").alias("created_month")
        )
        .agg(F.count(F.lit(1)).alias("total_articles"))
        .orderBy(F.col("created_year").asc_nulls_first(), F.col("created_month").asc_nulls_first())
    )
