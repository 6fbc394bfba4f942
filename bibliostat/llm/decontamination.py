"""Benchmark passages in training texts, found through a positional inverted index.

A *window* is a run of consecutive benchmark words. Which of its words are rare
is counted over the whole corpus. Postings (word, document, position) are
stored for those rare words only; each posting shifted back by the word's place
in a window says where the window would start, and a start that all rare words
of the window agree on is a candidate. Candidates are compared word by word
with the text, so every hit is exact.

Near matches are passages with a few words added, dropped or changed: most of a
window's words stand close to their place. So few may be missing that some of its rarest
words are there, with nearly the same start. These candidates are compared with
the text word by word too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import broadcast_if_small, stored, words_of

WINDOW_WORDS = 13
#: How many of a window's rarest places must agree on its start.
RARE_PLACES = 3
#: In a near match, all but so many words of a window stand at most ``NEAR_PLACES`` from their place.
NEAR_MISSING = 3
NEAR_PLACES = 3
#: Shifted places of one near match differ by less than this.
NEAR_SPAN = 2 * NEAR_PLACES + 1
#: A text is contaminated when at least one word in this many is hit.
HIT_SHARE = 20


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``window`` (a number that lasts once stored), ``words``, ``items``, and whether it is
    a ``passage``: these cover each item end to end, the last one ending with it.

    An item with fewer than ``size`` words is one window but no passage, one without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0)))
    return (
        words.where(F.size("w") > 0)
        .select("item", "w", F.explode(starts).alias("s"))
        .select("item", F.slice("w", F.col("s") + 1, F.lit(size)).alias("words"), (
            (F.size("w") >= size) & ((F.col("s") % size == 0) | (F.col("s") == F.size("w") - size))).alias("passage"))
        .groupBy("words").agg(F.collect_set("item").alias("items"), F.max("passage").alias("passage"))
        .select(F.monotonically_increasing_id().alias("window"), "words", "items", "passage")
    )


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of the given terms: ``key``, ``at``, ``term``."""
    return docs.select("key", F.posexplode(words_of(F.col("text"))).alias("at", "term")).join(terms, "term")


def rare_word_places(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the rarest words of each window stand in the texts: ``key``, ``window``, the ``start`` that the place gives the
    window, the word's ``rank`` from the rarest, how many are ``needed`` for an exact match (null if a
    word of the window is in no text), and whether the word serves near matches (``near``).

    If ``NEAR_MISSING`` words may be missing, ``RARE_PLACES`` of so many more are there. Words that no
    text has are surely missing, so the fewer others are looked at. ``docs`` has ``key`` and ``text``.
    """
    places = stored(windows.select("window", "passage", F.posexplode("words").alias("offset", "term")), "window-words")
    terms = broadcast_if_small(stored(places.select("term").distinct(), "window-terms"))
    counts = stored(_postings(docs, terms).groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    window = Window.partitionBy("window")
    missing = F.count(F.lit(1)).over(window) - F.count("n").over(window)
    needed = F.when(F.col("missing") == 0, F.least(F.count(F.lit(1)).over(window), F.lit(RARE_PLACES)).cast("int"))
    near = F.col("passage") & (F.col("missing") <= NEAR_MISSING) & (F.col("rank") <= RARE_PLACES + NEAR_MISSING - F.col("missing"))
    rare = stored(
        places.join(counts, "term", "left").withColumn("missing", missing)
        .withColumn("rank", F.row_number().over(window.orderBy(F.col("n").asc_nulls_last(), "term", "offset")))
        .select("window", "term", "offset", "rank", needed.alias("needed"), near.alias("near"), "n")
        .where("n IS NOT NULL AND (near OR rank <= needed)").drop("n"),
        "rare-places")
    postings = stored(_postings(docs, broadcast_if_small(stored(rare.select("term").distinct(), "rare-terms"))),
                      "postings")
    # A document's postings meet in one task before they are multiplied by the windows, which then need no shuffle.
    return postings.repartition("key").join(broadcast_if_small(rare), "term").select(
        "key", "window", (F.col("at") - F.col("offset")).alias("start"), "rank", "needed", "near")


def window_candidates(found: DataFrame) -> DataFrame:
    """Where windows may stand in the texts: ``key``, ``window``, ``exact`` and ``place``.

    For an exact candidate, all rare words agree on the start ``place``. For a near one,
    enough of them stand around a stretch of ``NEAR_SPAN`` starts, whose number is
    ``place``; the start lies in it or in the one before. No match is missed.
    """
    stretch = F.floor(F.col("start") / NEAR_SPAN).cast("int")
    exact = (F.col("rank") <= F.col("needed")) & (F.col("start") >= 0)
    place = lambda wanted, exact, at: F.when(wanted, F.struct(F.lit(exact).alias("exact"), at.alias("place")))
    places = F.array_compact(F.array(place(exact, True, F.col("start")), place(F.col("near"), False, stretch), place(F.col("near"), False, stretch + 1)))
    return (
        found.select("key", "window", "rank", "needed", F.explode(places).alias("p"))
        .groupBy("key", "window", "p.exact", "p.place").agg(F.expr("bit_count(bit_or(shiftleft(1, rank)))").alias("n"), F.max("needed").alias("needed"))
        .where(F.col("n") >= F.when(F.col("exact"), F.col("needed")).otherwise(RARE_PLACES)).drop("n", "needed")
    )


def stands_near(words: Column, passage: Column, stretch: Column) -> Column:
    """Whether all but ``NEAR_MISSING`` words of ``passage`` stand near their places for a start around ``stretch``."""
    def in_place(start: Column) -> Column:
        low = lambda i: F.greatest(start + i - NEAR_PLACES, F.lit(0))
        close = lambda i: F.slice(words, low(i) + 1, F.greatest(start + i + NEAR_PLACES + 1 - low(i), F.lit(0)))
        return F.size(F.filter(F.transform(passage, lambda w, i: F.array_contains(close(i), w)), lambda there: there))

    starts = F.sequence((stretch - 1) * NEAR_SPAN - NEAR_PLACES, (stretch + 1) * NEAR_SPAN + NEAR_PLACES)
    return F.exists(starts, lambda start: in_place(start) >= F.size(passage) - NEAR_MISSING)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       size: int = WINDOW_WORDS, hit_share: int = HIT_SHARE) -> DataFrame:
    """``docs`` with one struct column ``contamination`` more: ``n_words``, ``n_hit`` (words
    inside a benchmark window), ``n_items``, ``items`` (sorted ids of the items met),
    ``contaminated`` (``hit_share * n_hit >= n_words``, some word being hit), ``n_near_items``
    and ``near_items``: the items met exactly, and those of which a passage of ``size`` words is there with at most
    ``NEAR_MISSING`` words missing and the others near their places. Near matches don't count as hits.

    Null and empty texts have no words and are clean, as is every text when the
    benchmark is empty. Repeated rows each get their own result. A column of
    ``docs`` called ``contamination`` is replaced.
    """
    docs = docs.drop("contamination")
    key = F.xxhash64(id_col, text_col)  # texts that happen to share it only get each other's candidates
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    candidates = window_candidates(rare_word_places(keyed, windows)).join(broadcast_if_small(windows), "window")
    by_kind = lambda exact: F.sort_array(F.collect_list(F.when(F.col("exact") == exact, F.struct("place", "words", "items"))))
    found = stored(candidates.groupBy("key").agg(by_kind(True).alias("found"), by_kind(False).alias("near")), "candidates")

    names = docs.columns
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), key.alias("key"))
    joined = row.join(broadcast_if_small(found, 20_000), "key", "left")
    words = joined.select("row", "found", "near", words_of(F.col(f"row.`{text_col}`")).alias("words"))
    none = F.array().cast("array<string>")
    near = F.flatten(F.filter("near", lambda f: stands_near(F.col("words"), f["words"], f["place"]))["items"])
    exact = words.select("row", F.coalesce(near, none).alias("near"), F.size("words").cast("long").alias("n_words"), F.when(
        F.col("found").isNotNull(),
        F.filter("found", lambda f: F.slice("words", f["place"] + 1, F.size(f["words"])) == f["words"])).alias("hits"))

    def extend(so_far, hit):
        end = hit["place"] + F.size(hit["words"])
        fresh = F.greatest(end - F.greatest(so_far["end"], hit["place"]), F.lit(0))
        return F.struct((so_far["n"] + fresh).alias("n"), F.greatest(so_far["end"], end).alias("end"))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    counted = exact.select("row", "n_words", "near", F.coalesce(
        F.aggregate("hits", zero, extend, lambda x: x["n"]).cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("hits.items"))),
                   none).alias("items"))
    all_near = F.array_sort(F.array_union("items", "near"))
    return counted.select(
        *(F.col(f"row.`{c}`").alias(c) for c in names),
        F.struct("n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", (
            (F.col("n_hit") > 0) & (hit_share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            F.size(all_near).cast("long").alias("n_near_items"), all_near.alias("near_items"),
        ).alias("contamination"))
