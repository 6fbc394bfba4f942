"""The pipeline's stages on odd tables made up for the tests: nulls, repeated rows and ids, clashing columns, no rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, shard string, row int, verdict string"


def made_rows() -> list[tuple]:
    """Invented sentences long enough for the quality rules."""
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 8))) for _ in range(500)] + ["the", "and", "of", "to"] * 60
    text = lambda: " ".join(pick.choices(vocabulary, k=120)) + "."
    rows = [(i, text(), "en", "ab"[i % 2], "x", 1, "y") for i in range(30)]
    bad = (5, "short", "en", "a", "x", 1, "y")
    return rows + rows[:3] * 2 + [bad, (None, rows[9][1], None, None, None, None, None), (None, None, "en", "a", "x", 1, "y"), (None, text(), "en", None, "x", 1, "y")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stages")
    items = [(0, made_rows()[12][1]), (1, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(made_rows(), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/none.parquet")
    return str(folder)


def run_stage(spark, tables, name, rows="documents"):
    docs = spark.read.parquet(f"{tables}/{rows}.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    return docs, kept


def test_one_row_of_each_group_stays(spark, tables):
    docs, kept = run_stage(spark, tables, "near duplicates")
    texts = Counter(r.text for r in kept.collect() if r.text)
    assert kept.columns == docs.columns and set(texts.values()) == {1}
    assert set(texts) == {r.text for r in docs.collect() if r.text}


def test_a_rejected_row_takes_no_other_with_its_id(spark, tables):
    docs, kept = run_stage(spark, tables, "quality rules")
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert kept.columns == docs.columns and (5, "short") not in found and (None, None) not in found
    all_rows = Counter((r.doc_id, r.text) for r in docs.collect())
    assert found[5, made_rows()[5][1]] == 1 and all(all_rows[key] == n for key, n in found.items())


def test_contaminated_rows_go(spark, tables):
    docs, kept = run_stage(spark, tables, "benchmark decontamination")
    passage = made_rows()[12][1]
    assert Counter(map(tuple, kept.collect())) == Counter(tuple(r) for r in docs.collect() if r.text != passage)


def test_all_rows_are_mixed_and_dealt(spark, tables):
    docs, mixed = run_stage(spark, tables, "source mixing")
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    docs, dealt = run_stage(spark, tables, "sharding")
    assert dealt.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert Counter((r.doc_id, r.text) for r in dealt.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_rows(spark, tables, name):
    assert run_stage(spark, tables, name, "none")[1].collect() == []
