"""Running totals within groups of any size, worked out in two levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: About how many rows one task puts in order.
ROWS_PER_BUCKET = 50_000


def buckets_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_BUCKET))


def running_total(df: DataFrame, group: str, bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows that come earlier in the row's group.

    Rows of a group are ordered by ``bucket``, then ``order``. Only the rows of
    one bucket are sorted together; whole buckets enter as one number each, so a
    group that holds a third of all rows is spread over many tasks. ``group``
    and ``bucket`` must not be null, and ``order`` must tell rows apart.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value.cast("long"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total")).select(
        group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, [group, "_bucket"])
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_bucket", "_value", "_offset")
    )
