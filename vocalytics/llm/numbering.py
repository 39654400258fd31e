"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000


def numbered(df: DataFrame, group: str, order: list[str], rows: int, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, ... within each value of the column ``group``.

    ``rows`` is the number of rows of ``df``, which is read twice. Rows are
    numbered in buckets by a hash of the ``order`` columns, so that a group with
    most of the rows is spread over many tasks, and each bucket adds the counts
    of those before it.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    own = Window.partitionBy(group, "_bucket").orderBy(*order)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    number = (F.col("_earlier") + F.col("_own") - 1).alias(name)
    return dealt.withColumn("_own", F.row_number().over(own)).join(earlier, [group, "_bucket"]).select(*df.columns, number)
