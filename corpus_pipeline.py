"""From raw documents to training shards, in five stored steps.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents with the same columns; the last one adds
``shard`` and ``slot``. ``run`` stores every stage before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliostat.llm.common import broadcast_if_small, stored
from bibliostat.llm.decontamination import find_contamination
from bibliostat.llm.mixing import in_mixed_order, mix_sources
from bibliostat.llm.neardup import near_duplicates
from bibliostat.llm.quality import judge, language_references, measure
from bibliostat.llm.sharding import hashed_shard, reshard, stored_place
from bibliostat.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_by_row(stage: Stage) -> Stage:
    """Lets a stage that rejects documents by id also judge tables with repeated or missing ids.

    Such rows are numbered for the stage and get their own ids back afterwards, so
    each row is kept or rejected by itself.
    """
    @wraps(stage)
    def judged(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
        if ids.where("n > 1 OR doc_id IS NULL").isEmpty():
            return stage(spark, docs, tables_dir)
        whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
        numbered = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", "lang", "source", whole), "numbered-rows")
        return stage(spark, numbered, tables_dir).select("row.*")

    return judged


def without(docs: DataFrame, verdicts: DataFrame, rejected: str, label: str) -> DataFrame:
    """``docs`` without the ids whose verdict meets the condition ``rejected``.

    The verdicts are stored before they are filtered, so each text is judged once.
    """
    gone = stored(stored(verdicts, label).where(rejected).select("doc_id").distinct(), f"{label}-rejected")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


@row_by_row
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = stored(measure(docs.select("doc_id", "text", "lang")).select("doc_id", "measures"), "quality-measures")
    return without(docs, judge(measured, language_references(measured)), "NOT verdict.kept", "quality")


@row_by_row
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return without(docs, near_duplicates(docs), "NOT kept", "near-copies")


@row_by_row
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a considerable part of a benchmark item."""
    found = find_contamination(docs.select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return without(docs, found.select("doc_id", "contamination"), "contamination.contaminated", "contamination")


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in files that follow the mixed order of the sources."""
    return in_mixed_order(mix_sources(docs)).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard of equal bytes and their place in it, which keeps the
    order of the files that ``docs`` is read from: each shard mixes the sources. Columns
    of ``docs`` named ``shard`` or ``slot`` are replaced."""
    placed = reshard(docs, hashed_shard(F.col("text")), place=stored_place())
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "placed.shard", "placed.slot")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", interleave_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
