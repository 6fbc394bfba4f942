"""Report writers and readers: CSV with a header, JSON Lines.

CSV is written in RFC 4180 style (quotes doubled) with leading and trailing
spaces kept, so titles with commas, quotes, non-ASCII text or trailing spaces
read back exactly. CSV has one spelling for null and the empty string once
read back: both come back as null.

``single_file`` funnels the last stage into one task to produce one part
file. That is what downstream consumers of small reports expect, but it does
not scale with the report: leave it off for reports that grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(report: DataFrame, path: str, single_file: bool = False) -> None:
    out = report.coalesce(1) if single_file else report
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )


def write_json_lines(report: DataFrame, path: str, single_file: bool = True) -> None:
    out = report.coalesce(1) if single_file else report
    out.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
