"""Group classification, author disambiguation and reference matching.

People, affiliations, ORCIDs and citations in the hand-made rows are made up
for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from bibliostat.operators import classify, disambiguation, matching
from bibliostat.sources.tables import read_records


def test_classifier_beats_twice_the_majority_share(spark, mid_dir):
    records = read_records(spark, mid_dir)
    model = classify.train_and_evaluate(records)
    assert model.test_size > 0
    assert model.accuracy > 2 * model.majority_share


def test_classifier_scores_every_unlabeled_work(spark, mid_dir):
    records = read_records(spark, mid_dir)
    model = classify.train_and_evaluate(records)
    out = classify.classify_unlabeled(model, records)
    expected = records.where(
        F.col("doi").isNotNull() & (F.col("groupTitle").isNull() | (F.col("groupTitle") == ""))
    ).count()
    rows = out.collect()
    assert len(rows) == expected
    labels = set(model.labels)
    assert all(r.predicted_group in labels and 0.0 <= r.confidence <= 1.0 for r in rows)


def _aff(*names):
    return [{"name": n} for n in names]
