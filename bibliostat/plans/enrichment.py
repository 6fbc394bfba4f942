"""Enrichment jobs: infer missing group titles, resolve people, link references."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import classify, disambiguation, matching
from ..sources.tables import read_records

log = logging.getLogger(__name__)


def research_area_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted group titles for works without one, from a model checked on held-out works."""
    records = read_records(spark, tables_dir)
    model = classify.train_and_evaluate(records)
    log.info(
        "group classifier: held-out accuracy %.3f on %d works (most frequent label share %.3f)",
        model.accuracy, model.test_size, model.majority_share,
    )
    return classify.classify_unlabeled(model, records)


def research_area_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the group classifier: accuracy, baseline share and test size."""
    model = classify.train_and_evaluate(read_records(spark, tables_dir))
    return spark.createDataFrame(
        [(model.accuracy, model.majority_share, model.test_size, model.accuracy > 2 * model.majority_share)],
        "accuracy double, majority_share double, held_out_works long, beats_twice_majority boolean",
    )


def author_disambiguation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disambiguation.disambiguate(read_records(spark, tables_dir))


def reference_to_work_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.reference_to_work_matching(read_records(spark, tables_dir))

