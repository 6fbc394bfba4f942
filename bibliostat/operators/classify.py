"""Research-group classification for works that carry no group title.

A work's features are the words of the journals its references cite --
never the label. Words are hashed into a fixed-size vector (no vocabulary pass, no per-word
state on the driver) and a multinomial Naive Bayes model is fitted: one
distributed aggregation of per-label word counts, whose size is bounded by
labels x hash buckets, not by the data.

Evaluation holds out 20% of labeled DOIs by a hash of the DOI, so a DOI's
records never straddle the split, and reports held-out accuracy next to the
share of the most frequent label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 1 << 14
HOLDOUT_BUCKETS = 5
# Additive smoothing; lighter than Laplace suits the sparse word counts per label.
SMOOTHING = 0.2


def _words(text_array):
    """Lower-cased word tokens from an array of texts (nulls skipped)."""
    joined = F.concat_ws(" ", F.filter(text_array, lambda t: t.isNotNull()))
    return F.filter(F.split(F.lower(joined), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _tag(prefix: str, words):
    tagged = F.transform(words, lambda w: F.concat(F.lit(prefix), w))
    return F.coalesce(tagged, F.array().cast("array<string>"))


# In a free-text citation the journal is the sentence just before the year.
_JOURNAL_IN_TEXT = r"([^.]+)\.\s*\d{4}[a-z]?[;.:]"


def work_features(records: DataFrame) -> DataFrame:
    """Per record: doi, label (group title or null) and a bag of feature tokens.

    Tokens are the words of the journals the work cites -- from the
    reference's journal title or, in a free-text citation, the sentence before
    the year. Cited journals name their field, which tracks the work's group;
    affiliations and author names were measured to add noise, not signal.
    """
    journals = F.concat(
        F.coalesce(F.col("reference.journal_title"), F.array().cast("array<string>")),
        F.coalesce(
            F.transform(F.col("reference.unstructured"), lambda u: F.regexp_extract(u, _JOURNAL_IN_TEXT, 1)),
            F.array().cast("array<string>"),
        ),
    )
    tokens = _tag("j:", _words(journals))
    label = F.when(F.col("groupTitle") != "", F.col("groupTitle"))
    return records.select("doi", label.alias("label"), tokens.alias("tokens"))


def holdout_flag(doi_col: str = "doi"):
    """True for the 20% of DOIs held out of training (stable hash of the DOI)."""
    return F.pmod(F.xxhash64(F.col(doi_col)), F.lit(HOLDOUT_BUCKETS)) == 0


@dataclass
class GroupClassifier:
    """A fitted model with the label names it predicts and its held-out quality."""

    labels: list[str]
    model: NaiveBayesModel
    accuracy: float
    majority_share: float
    test_size: int

    def predict(self, features: DataFrame) -> DataFrame:
        hashed = _hashing().transform(features)
        scored = self.model.transform(hashed)
        named = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=self.labels)
        return named.transform(scored)


def _hashing() -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS)


def train_and_evaluate(records: DataFrame) -> GroupClassifier:
    """Fit on 80% of labeled DOIs and measure accuracy on the other 20%."""
    labeled = work_features(records).where(F.col("label").isNotNull() & F.col("doi").isNotNull())
    train = labeled.where(~holdout_flag())
    test = labeled.where(holdout_flag())
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc").fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=SMOOTHING)
    model = nb.fit(_hashing().transform(indexer.transform(train)))
    partial = GroupClassifier(list(indexer.labels), model, 0.0, 0.0, 0)
    stats = partial.predict(test).agg(
        F.avg((F.col("predicted_group") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    top = labeled.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    return GroupClassifier(
        partial.labels, model, float(stats["accuracy"] or 0.0), float(top[0]) / float(top[1]), int(stats["n"])
    )


def classify_unlabeled(classifier: GroupClassifier, records: DataFrame) -> DataFrame:
    """One row per unlabeled record with a DOI: predicted group and its probability."""
    unlabeled = work_features(records).where(F.col("label").isNull() & F.col("doi").isNotNull())
    return classifier.predict(unlabeled).select(
        "doi", "predicted_group", F.array_max(vector_to_array("probability")).alias("confidence")
    )
