"""Typed scan of response JSON files into works records.

Files hold one response each, a JSON array of responses, or one response per
line. A response may be spread over lines, so files are read whole (``multiLine``). The schema is declared;
undeclared keys are ignored, a number in a string field becomes text, and a
field of the wrong shape or a truncated document becomes null in the default
permissive mode. Each element of a top-level array is its own response.

Whole-file JSON can't be split, so parallelism comes from the number of files:
pass directories or globs, not exploded file lists, and parse once into the
Parquet store (:mod:`bibliostat.sources.store`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .deliveries import is_json_value, numbers_as_written
from .schema import API_RESPONSE, STORED_RESPONSE
from .tables import flatten_responses


def read_response_json(spark: SparkSession, paths: str | Iterable[str], mode: str = "PERMISSIVE",
                       recursive: bool = False) -> DataFrame:
    """Response envelopes in API spelling, one row per response document.

    ``recursive`` reads every file below the given folders (no partition
    discovery from folder names).
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.schema(API_RESPONSE).option("multiLine", True).option("mode", mode)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.json(list(paths)).unionByName(_further_lines(spark, list(paths), mode, recursive))


def _further_lines(spark: SparkSession, paths: list[str], mode: str, recursive: bool) -> DataFrame:
    """Responses after the first in files that hold one per line; reading a file whole stops at the first.

    Each line is read by itself, so a broken one costs only its own response. A
    file is read by lines if a line after its first is a response and it is no array.
    """
    texts = spark.read.option("recursiveFileLookup", recursive).text(paths, wholetext=True)
    lines = texts.select(F.filter(F.split("value", r"\r?\n"), lambda x: ~x.rlike(r"^\s*$")).alias("lines"))
    later = lines.where((F.size("lines") > 1) & ~F.get("lines", F.lit(0)).rlike(r"^\s*\[")).select(
        F.slice("lines", 2, F.size("lines")).alias("lines"))
    is_response = lambda x: is_json_value(x) & F.from_json(x, "struct<message:string>")["message"].isNotNull()
    line = later.where(F.exists("lines", is_response)).select(F.explode("lines").alias("line"))
    if mode.upper() == "DROPMALFORMED":
        line = line.where(is_json_value(F.col("line")))
    options = {"mode": "FAILFAST" if mode.upper() == "FAILFAST" else "PERMISSIVE"}
    return line.select(F.from_json(numbers_as_written(F.col("line")), API_RESPONSE, options).alias("r")).select("r.*")


def to_stored_spelling(envelopes: DataFrame) -> DataFrame:
    """Rename API keys (``DOI``, ``group-title`` ...) to the stored spelling.

    Both schemas have the same shape and field order, so one struct cast per
    column renames every nested field without touching values.
    """
    return envelopes.select(
        *[
            F.col(f"`{api.name}`").cast(stored.dataType).alias(stored.name)
            for api, stored in zip(API_RESPONSE.fields, STORED_RESPONSE.fields)
        ]
    )


def scan_works_json(spark: SparkSession, paths: str | Iterable[str], mode: str = "PERMISSIVE",
                    recursive: bool = False) -> DataFrame:
    """Works records (the nine store columns) from response JSON files."""
    return flatten_responses(to_stored_spelling(read_response_json(spark, paths, mode, recursive)))
