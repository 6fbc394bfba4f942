"""Quality rules: plain limits, and distance of a text from its language's usual make-up.

Two histograms describe a text: its characters by class, and its words by the
commonest function words of its language. The reference of a language is the
mean histogram of all its texts. A text whose histogram lies too far from the
reference, by Jensen-Shannon distance, is rejected, unless it is too short to tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Common function words by language, the most frequent first.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "für", "ein"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
OTHER = "other"
MIN_WORDS = 50
REPEATED_SHARE = 50
#: Histograms of shorter texts are too rough to judge.
MIN_WORDS_FOR_CLASSES = 50
MIN_WORDS_FOR_COMMON = 200
#: Largest accepted Jensen-Shannon distances, between 0 and 1.
MAX_CLASS_DISTANCE = 0.30
MAX_COMMON_DISTANCE = 0.30


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``measures``: counts and the two histograms of each text.

    Null and empty texts have no words and empty histograms. A language without
    a word list, or a null one, is measured by character classes only. An input
    column called ``measures`` is replaced.
    """
    names = [c for c in docs.columns if c != "measures"]
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    lists = F.create_map(*(x for lang, words in COMMON_WORDS.items()
                           for x in (F.lit(lang), F.array(*map(F.lit, words)))))
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
    split = rows.select(
        "row", F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # what is left without small letters and white space is short, so counting its classes is cheap
        F.regexp_replace(text, r"[a-z\x{DF}-\x{F6}\x{F8}-\x{FF}\x20\x09-\x0D]+", "").alias("rest"),
        F.when(F.col(f"row.`{lang_col}`").isin(*COMMON_WORDS), F.col(f"row.`{lang_col}`")).otherwise(OTHER).alias("lang"),
        F.filter(F.split(ascii_lower(text), r"[^a-z\x{80}-\x{10FFFF}]+"), lambda w: w.isin(every)).alias("common"),
    )
    hashed = split.withColumn("windows", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    placed = hashed.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = placed.withColumn("at", F.sort_array(F.array_compact(F.transform("sorted", lambda x, i: F.when(
        (x["h"] == F.get("sorted", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("sorted", F.greatest(i - 1, F.lit(0)))["h"])),
        x["i"])))))
    covered = F.aggregate(F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(
        F.get("at", i + 1) - p, F.lit(3)))), F.lit(0), lambda a, x: a + x)
    left = lambda pattern: F.char_length(F.regexp_replace("rest", pattern, ""))
    count = lambda pattern: F.char_length("rest") - left(pattern)
    chars = F.char_length(F.array_join("words", ""))
    classes = [chars - F.char_length("rest"), count(r"\p{Lu}+"), count(r"\p{N}+"), count(r"[.,;:!?'\"()-]+"),
               count(rf"[{SYMBOLS}]+"), left(rf"[\p{{Lu}}\p{{N}}.,;:!?'\"(){SYMBOLS}-]+")]
    return repeated.select("row", F.struct(
        "lang", F.size("words").cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
        count(rf"[{SYMBOLS}]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*(c.cast("double") for c in classes)).alias("classes"),
        F.when(F.col("lang") != OTHER, F.transform(lists[F.col("lang")],
               lambda k: F.size(F.filter("common", lambda w: w == k)).cast("double"))).alias("common"),
    ).alias("measures")).select(*(F.col(f"row.`{c}`").alias(c) for c in names), "measures")


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: F.coalesce(c / F.nullif(total, F.lit(0)), F.lit(0.0)))


def _histograms(m: str = "measures") -> tuple[Column, Column]:
    """Shares of the character classes, and of the common words with all other words last."""
    common = F.col(f"{m}.common")
    listed = F.aggregate(common, F.lit(0.0), lambda a, x: a + x)
    words = F.concat(common, F.array(F.greatest(F.col(f"{m}.n_words") - listed, F.lit(0.0))))
    return (_shares(F.col(f"{m}.classes"), F.col(f"{m}.word_chars").cast("double")),
            _shares(words, F.greatest(F.col(f"{m}.n_words").cast("double"), listed)))


def language_references(measured: DataFrame) -> DataFrame:
    """Mean histograms of all texts of each listed language, and of all others together:
    at most one row more than there are word lists."""
    classes, words = _histograms()
    rows = measured.where("measures.n_words > 0").select(F.col("measures.lang").alias("lang"), classes.alias("c"), words.alias("w"))
    n_words = 1 + max(map(len, COMMON_WORDS.values()))
    return rows.groupBy("lang").agg(
        F.array(*(F.avg(F.get("c", F.lit(i))) for i in range(6))).alias("ref_classes"),
        F.array(*(F.avg(F.get("w", F.lit(i))) for i in range(n_words))).alias("ref_words"))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length, from 0 to 1."""
    half = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: half(a, (a + b) / 2) + half(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """``measured`` with a struct column ``verdict``: ``class_distance``, ``word_distance``
    (null without a word list), ``base_failed`` and ``kept``.

    Plain limits come first: too few words, or too many of them in repeated
    windows. The distances count only from the minimum lengths on.
    """
    m = lambda name: F.col(f"measures.{name}")
    classes, words = _histograms()
    joined = measured.join(F.broadcast(references.withColumnRenamed("lang", "_lang")), m("lang") == F.col("_lang"), "left")
    scored = joined.withColumn("_class", _distance(classes, F.col("ref_classes"))).withColumn(
        "_word", _distance(words, F.col("ref_words")))
    failed = (m("n_words") < MIN_WORDS) | (100 * m("n_repeat_words") > REPEATED_SHARE * m("n_words"))
    far = ((m("n_words") >= MIN_WORDS_FOR_CLASSES) & (F.col("_class") > MAX_CLASS_DISTANCE)) | (
        (m("n_words") >= MIN_WORDS_FOR_COMMON) & (F.col("_word") > MAX_COMMON_DISTANCE))
    return scored.withColumn("verdict", F.struct(
        F.col("_class").alias("class_distance"), F.col("_word").alias("word_distance"), failed.alias("base_failed"),
        (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"))).drop("_lang", "_class", "_word", "ref_classes", "ref_words")
