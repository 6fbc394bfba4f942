"""The corpus operators applied to a folder of tables, each over all its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from ..sources.tables import read_table
from .decontamination import find_contamination
from .common import stored
from .licences import scan_licences
from .lines import remove_similar_lines
from .mixing import mix_sources
from .neardup import near_duplicates
from .packed_ids import read_documents, write_token_ids
from .passages import remove_repeated_passages
from .quality import judge, language_references, measure
from .search import search
from .sharding import hashed_shard, reshard
from .substrings import remove_repeated_substrings
from .tokens import count_tokens


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed the context length."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit", "contamination.n_items",
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        "contamination.contaminated", "contamination.n_near_items",
                        F.sha2(F.array_join("contamination.near_items", ","), 256).alias("near_items_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = stored(measure(docs).select("doc_id", "measures"), "quality-measures")
    judged = judge(measured, language_references(measured))
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "verdict.base_failed", "verdict.kept",
                         "verdict.class_distance", "verdict.word_distance")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in an order that interleaves the sources at their weights."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.source", "mix.block", "mix.slot", "mix.weight")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New shard of every document when six hashed shards become eight of equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.crc32(text).alias("text_crc32"))
    placed = reshard(docs, hashed_shard(F.col("text")))
    return placed.select("doc_id", "placed.size", "text_crc32", F.lit("bytes").alias("law"), "placed.shard", "placed.slot",
                         F.lit(None).cast("int").alias("grown_shard"), "placed.old_shard")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate texts of every document, named by its smallest id."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "passages.n_sentences", "passages.n_removed", "text")


def similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that resemble an earlier one."""
    cut = remove_similar_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "lines.n_lines", "lines.n_removed", "text")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without byte strings that occur elsewhere."""
    rest = remove_repeated_substrings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", "rest.kept_sha256")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in a newly written stream of token ids."""
    path = new_run_dir(spark, "token-ids")
    write_token_ids(read_table(spark, tables_dir, "documents"), path)
    return read_documents(spark, path)
