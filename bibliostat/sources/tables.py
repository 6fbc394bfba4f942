"""Reading the stored tables and turning responses into works records.

``responses`` holds one fetched response per row (stored spelling). A *works
record* is the response's ``message`` flattened into the nine store columns; a
null message gives an all-null record, and nothing is deduplicated here --
identical rows stay separate records. Reports decide how to count them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import WORKS_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def message_columns(message: str = "message") -> list[Column]:
    """The nine store columns taken from a stored-spelling message struct."""
    m = message
    return [
        F.col(f"{m}.doi").alias("doi"),
        F.col(f"{m}.author").alias("author"),
        F.col(f"{m}.institution").alias("inst"),
        F.col(f"{m}.group_title").alias("groupTitle"),
        F.col(f"{m}.created.date_time").alias("createdDate"),
        F.col(f"{m}.prefix").alias("prefix"),
        F.col(f"{m}.reference").alias("reference"),
        F.col(f"{m}.link").alias("link"),
        F.col(f"{m}.subtype").alias("subtype"),
    ]


def flatten_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten response envelopes into works records, dropping no row.

    ``keep`` names envelope columns (e.g. ``fetched_at``) to carry along. The
    projection is lazy: a report that reads two fields only scans those two
    nested leaves from Parquet.
    """
    return responses.select(*[F.col(k) for k in keep], *message_columns())


def read_records(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Works records of the ``responses`` table."""
    return flatten_responses(read_responses(spark, tables_dir), keep)


def read_works_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "works_store").select(*WORKS_COLUMNS)
