"""The corpus as a graph of numbered nodes, for tools that read node and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import materialize
from .citations import citations_between_works, corpus_dois, doi_groups
from .people import person_works

#: ``monotonically_increasing_id`` numbers the rows of a task in this many low bits.
ROW_BITS = 33


def numbered(values: DataFrame, order: list[str], path: str) -> DataFrame:
    """``values`` with ``id``, each row's place in their order, from 0 without gaps.

    Rows are sorted by ranges and stored below ``path``; each range then only needs to know how
    many rows come before it, so no task sees them all.
    """
    rows = materialize(values.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), path)
    part = F.shiftright("at", ROW_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.withColumn("part", part).join(offsets, "part").select(
        (F.col("offset") + F.col("at") - F.shiftleft("part", ROW_BITS)).alias("id"), *values.columns)


def export_graph(records: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``nodes`` and ``edges`` as Parquet tables below ``out_dir`` and returns the nodes.

    Nodes are works (by DOI), people with a work and research groups: ``id``, ``kind``, ``node`` (its name),
    ``edges_out`` and ``edges_in``. Edges (``source``, ``target``) lead from people to their works, from works to
    their groups and to the other works that they cite. Ids follow kind and name, so equal
    records give equal ids in any order.
    """
    wrote = person_works(records).select(F.lit("person").alias("from_kind"), F.col("full_name").alias("from_node"),
                                         F.lit("work").alias("to_kind"), F.col("doi").alias("to_node"))
    belongs = doi_groups(records).where("group_title <> ''").select(F.lit("work"), "doi", F.lit("group"), "group_title")
    cites = citations_between_works(records).select(F.lit("work"), "citing_doi", F.lit("work"), "cited_doi")
    links = materialize(wrote.union(belongs).union(cites), f"{out_dir}/_intermediate/links")
    ends = [links.select(F.col(f"{end}_kind").alias("kind"), F.col(f"{end}_node").alias("node")) for end in ("from", "to")]
    names = corpus_dois(records).select(F.lit("work").alias("kind"), F.col("doi").alias("node")).union(ends[0]).union(ends[1]).distinct()
    ids = materialize(numbered(names, ["kind", "node"], f"{out_dir}/_intermediate/names"), f"{out_dir}/_intermediate/ids")

    named = lambda end, column: ids.select(F.col("kind").alias(f"{end}_kind"), F.col("node").alias(f"{end}_node"), F.col("id").alias(column))
    edges = materialize(links.join(named("from", "source"), ["from_kind", "from_node"]).join(
        named("to", "target"), ["to_kind", "to_node"]).select("source", "target"), f"{out_dir}/edges")
    degree = lambda end, column: edges.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias(column))
    nodes = ids.join(degree("source", "edges_out"), "id", "left").join(degree("target", "edges_in"), "id", "left").select(
        "id", "kind", "node", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("edges_out", "edges_in")))
    return materialize(nodes, f"{out_dir}/nodes")
