"""The full report job: obtain the works store, then write all seven reports.

Outputs under the output folder:

======================================  ==========================================
``crossref-parquet``                    works store (written when not complete)
``articles_month_year``                 works per month, CSV with header
``research_group``                      works per group, CSV with header
``research_areas_per_person``           areas per person, one JSON Lines file
``person_most_references``              top referencing person, one JSON Lines file
``percentil_25/50/75``                  reference quartiles, one CSV file each
======================================  ==========================================

References per person feeds four outputs. It is computed once and written as
an intermediate Parquet table; the top person and the three quartiles (one
sketch pass) are read from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import people, references, works
from ..sources.sinks import read_csv, read_json_lines, write_csv, write_json_lines
from ..sources.store import load_or_build
from ..sources.tables import read_records
from .workspace import materialize, new_run_dir

STORE = "crossref-parquet"
OUTPUTS = (
    "articles_month_year",
    "research_group",
    "research_areas_per_person",
    "person_most_references",
    "percentil_25",
    "percentil_50",
    "percentil_75",
)

MONTH_SCHEMA = T.StructType([
    T.StructField("created_year", T.IntegerType()),
    T.StructField("created_month", T.IntegerType()),
    T.StructField("total_articles", T.LongType()),
])
GROUP_SCHEMA = T.StructType([
    T.StructField("group_title", T.StringType()),
    T.StructField("total", T.LongType()),
])
AREAS_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("research_areas", T.ArrayType(T.StringType())),
    T.StructField("total", T.IntegerType()),
])
PERSON_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("total_references", T.LongType()),
])
PERCENTILE_SCHEMA = T.StructType([T.StructField("total_references", T.LongType())])


def run_reports(
    spark: SparkSession,
    build_works: Callable[[], DataFrame],
    out_dir: str,
    refresh: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Write the store (if needed) and the seven reports; return rows per output.

    ``build_works`` produces works records when the store must be built (for
    example :func:`bibliostat.sources.json_scan.scan_works_json`).
    """
    works_df, _ = load_or_build(spark, f"{out_dir}/{STORE}", build_works, refresh)

    write_csv(works.works_per_month(works_df), f"{out_dir}/articles_month_year")
    write_csv(works.works_per_group(works_df), f"{out_dir}/research_group")
    write_json_lines(people.areas_per_person(works_df), f"{out_dir}/research_areas_per_person", single_file)

    per_person = materialize(
        references.references_per_person(works_df), f"{out_dir}/_intermediate/references_per_person"
    )
    write_json_lines(references.top_referencing_person(per_person), f"{out_dir}/person_most_references", True)
    quartiles = materialize(
        references.reference_quartiles(per_person), f"{out_dir}/_intermediate/reference_quartiles"
    )
    for fraction, name in ((0.25, "percentil_25"), (0.5, "percentil_50"), (0.75, "percentil_75")):
        write_csv(
            quartiles.where(F.col("fraction") == fraction).select("total_references"),
            f"{out_dir}/{name}",
            single_file=True,
        )
    return output_row_counts(spark, out_dir)


def output_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read every written report back and count its rows (one row per output)."""
    readers = {
        "articles_month_year": lambda p: read_csv(spark, p, MONTH_SCHEMA),
        "research_group": lambda p: read_csv(spark, p, GROUP_SCHEMA),
        "research_areas_per_person": lambda p: read_json_lines(spark, p, AREAS_SCHEMA),
        "person_most_references": lambda p: read_json_lines(spark, p, PERSON_SCHEMA),
        "percentil_25": lambda p: read_csv(spark, p, PERCENTILE_SCHEMA),
        "percentil_50": lambda p: read_csv(spark, p, PERCENTILE_SCHEMA),
        "percentil_75": lambda p: read_csv(spark, p, PERCENTILE_SCHEMA),
    }
    counts = [
        readers[name](f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )
        for name in OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def full_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job over the ``responses`` table into a fresh run folder."""
    out_dir = new_run_dir(spark, "full-report")
    return run_reports(spark, lambda: read_records(spark, tables_dir), out_dir)
