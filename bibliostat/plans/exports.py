"""Export round trips: write a report, read the written files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import people, works
from ..operators.corpus_graph import export_graph
from ..sources.sinks import read_csv, read_json_lines, write_csv, write_json_lines
from ..sources.store import load_or_build, read_store, write_store
from ..sources.tables import read_records
from .report_run import AREAS_SCHEMA, GROUP_SCHEMA, MONTH_SCHEMA
from .workspace import new_run_dir


def export_csv_roundtrip(report: DataFrame, path: str, schema, single_file: bool = False) -> DataFrame:
    write_csv(report, path, single_file)
    return read_csv(report.sparkSession, path, schema)


def export_json_roundtrip(report: DataFrame, path: str, schema, single_file: bool = True) -> DataFrame:
    write_json_lines(report, path, single_file)
    return read_json_lines(report.sparkSession, path, schema)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works per group written as CSV with a header, then read back typed."""
    path = f"{new_run_dir(spark, 'csv-export')}/research_group"
    return export_csv_roundtrip(works.works_per_group(read_records(spark, tables_dir)), path, GROUP_SCHEMA)


def report_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas per person written as one JSON Lines file, then read back typed."""
    path = f"{new_run_dir(spark, 'json-export')}/research_areas_per_person"
    return export_json_roundtrip(people.areas_per_person(read_records(spark, tables_dir)), path, AREAS_SCHEMA)


def works_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works records written as the Parquet store and read back (nesting and repeats kept)."""
    path = f"{new_run_dir(spark, 'store-roundtrip')}/works"
    write_store(read_records(spark, tables_dir), path)
    return read_store(spark, path)


def works_load_or_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works from the store: built from the responses on the first call, reused after."""
    path = f"{new_run_dir(spark, 'store')}/works"
    load_or_build(spark, path, lambda: read_records(spark, tables_dir))
    works_df, built = load_or_build(spark, path, lambda: read_records(spark, tables_dir))
    if built:
        raise RuntimeError("a completed works store was not reused")
    return works_df


def csv_export_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works per month written as one CSV file with a header, then read back typed."""
    path = f"{new_run_dir(spark, 'csv-single')}/articles_month_year"
    return export_csv_roundtrip(
        works.works_per_month(read_records(spark, tables_dir)), path, MONTH_SCHEMA, single_file=True
    )


def graph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as node and edge tables in a fresh run folder; returns the nodes."""
    return export_graph(read_records(spark, tables_dir), new_run_dir(spark, "corpus-graph"))
