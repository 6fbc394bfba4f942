"""Interleaving sources at target weights by proportionate-fair scheduling.

The texts of a source form blocks of about equal bytes. A source that owns q of
every P slots must place its block j no earlier than floor(j*P/q) and before
ceil((j+1)*P/q). Filling each slot with the released block whose deadline comes
first meets all deadlines, so at any slot, as long as all sources last, every
source is less than one block away from its exact share. The pattern of P slots
repeats, so it is worked out once and joined to the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .numbering import buckets_for, running_total

BLOCK_BYTES = 64 * 1024
#: About how many slots the repeating pattern has; weights are rounded to this grain.
PERIOD = 1000
#: Default weights are source sizes to this power: below 1, small sources gain.
SIZE_POWER = 0.5


def size_weights(sizes: DataFrame, power: float = SIZE_POWER) -> DataFrame:
    """Target weights (``source``, ``weight``) from source sizes (``source``, ``bytes``)."""
    return sizes.select("source", F.pow(F.col("bytes").cast("double"), F.lit(power)).alias("weight"))


def slot_pattern(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """The repeating schedule: ``source``, ``share`` (its slots in the pattern), ``turn``
    (0 to share - 1), ``slot`` (0 to ``length`` - 1) and ``length``.

    Null, zero and negative weights get one slot, as every source has at least
    one. All sources with their weights are held in one row.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    one = weights.select("source", weight.alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("source", "w"))).alias("s"), F.sum("w").alias("total"))
    shares = one.select(F.transform("s", lambda x: F.struct(x["source"].alias("source"), F.greatest(
        F.lit(1), F.round(F.coalesce(x["w"] / F.nullif("total", F.lit(0.0)), F.lit(0.0)) * period).cast("int")).alias("q"))).alias("s"))
    sized = shares.withColumn("length", F.aggregate("s", F.lit(0), lambda a, x: a + x["q"])).where("length > 0")
    p = F.col("length")

    def fill(state, slot):
        """Gives ``slot`` to the released block with the earliest deadline."""
        waiting = F.transform("s", lambda x, i: F.when(
            (F.get(state["done"], i) < x["q"]) & (F.floor(F.get(state["done"], i) * p / x["q"]) <= slot),
            F.struct(F.ceil((F.get(state["done"], i) + 1) * p / x["q"]).alias("deadline"), i.alias("i"))))
        chosen = F.array_min(waiting)["i"]
        return F.struct(
            F.transform(state["done"], lambda d, i: F.when(i == chosen, d + 1).otherwise(d)).alias("done"),
            F.concat(state["order"], F.array(chosen)).alias("order"))

    start = F.struct(F.transform("s", lambda x: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("order"))
    order = sized.select("s", "length", F.aggregate(F.sequence(F.lit(0), p - 1), start, fill, lambda x: x["order"]).alias("order"))
    turns = order.select("length", "s", F.posexplode("order").alias("slot", "i")).groupBy("i", "length", F.get("s", F.col("i")).alias("x")).agg(
        F.sort_array(F.collect_list("slot")).alias("slots"))
    return turns.select(F.col("x.source").alias("source"), F.col("x.q").alias("share"), "length",
                        F.posexplode("slots").alias("turn", "slot"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", block_bytes: int = BLOCK_BYTES, period: int = PERIOD) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``source``, ``block`` (in the source), ``slot``
    (of the block in the mixed order) and ``weight`` (the source's share of the slots).

    Every input row comes out once: a source is neither cut nor repeated. When
    one runs out, its slots stay empty and the others keep their proportions.
    ``weights`` has ``source`` and ``weight``; sources it lacks get the least
    weight, and without it weights follow source size. Null and empty source
    names are one source, ``''``. Within a source the order is a hash of id and
    text; equal rows may come in either order. A column ``mix`` is replaced.
    """
    names = [c for c in docs.columns if c != "mix"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), source.alias("source"),
                       (F.octet_length(text) + 1).cast("long").alias("bytes"), F.xxhash64(id_col, text).alias("at"))
    sizes = stored(rows.groupBy("source").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")), "source-sizes")
    targets = size_weights(sizes) if weights is None else sizes.select("source").join(
        weights.select(F.coalesce("source", F.lit("")).alias("source"), "weight"), "source", "left")
    pattern = stored(slot_pattern(targets, period), "slot-pattern")
    buckets = buckets_for(sizes.agg(F.sum("n")).first()[0] or 0)
    placed = running_total(rows, "source", F.pmod("at", F.lit(buckets)), ["at"], F.col("bytes"), "before")
    blocks = placed.withColumn("block", F.floor(F.col("before") / block_bytes)).join(
        F.broadcast(pattern.select("source", "share", "length").distinct()), "source")
    turned = blocks.withColumn("turn", (F.col("block") % F.col("share")).cast("int"))
    slots = turned.join(F.broadcast(pattern.select("source", "turn", F.col("slot").alias("in_turn"))), ["source", "turn"])
    cycle = F.floor(F.col("block") / F.col("share"))
    return slots.select(*(F.col(f"row.`{c}`").alias(c) for c in names), F.struct(
        "source", "block", (cycle * F.col("length") + F.col("in_turn")).alias("slot"),
        (F.col("share") / F.col("length")).alias("weight")).alias("mix"))


#: Text bytes in one file of the mixed order.
FILE_BYTES = 64 * 1024 * 1024


def in_mixed_order(mixed: DataFrame, block_bytes: int = BLOCK_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """The rows in files of consecutive slots, sorted by slot, without the ``mix`` column.

    A slot holds one block, so files get about equal bytes without sampling the rows.
    """
    slots = max(1, file_bytes // block_bytes)
    last = mixed.agg(F.max("mix.slot")).first()[0] or 0
    file = F.floor(F.col("mix.slot") / slots).cast("int")
    return mixed.repartitionById(last // slots + 1, file).sortWithinPartitions("mix.slot").drop("mix")
