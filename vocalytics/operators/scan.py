"""Ordered scans that stay balanced when one key holds much of the data.

A window partitioned only by an entity key sends all rows of a hot key to
one task, and a window with no partition sends the whole table there. The
operators here split the order axis into range buckets instead:

1. rows are range-partitioned by their order, and each keeps the number of
   its partition as its bucket, so a bucket holds a bounded slice of any
   key's history;
2. the scan runs inside each (key, bucket) with an ordinary window;
3. one summary row per (key, bucket) carries the bucket's aggregate, and a
   window over these few rows per key gives each bucket its carry-in;
4. the carry-in is joined back on (key, bucket).

The number of buckets grows with the rows, so their size stays bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocalytics.sources.tables import cut_lineage

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 1_000_000


def _in_ranges(df: DataFrame, order: list[Column | str], rows_per_bucket: int) -> DataFrame:
    # One more than needed, so that small inputs take the same steps as large ones.
    return df.repartitionByRange(df.count() // rows_per_bucket + 2, *order)


def range_buckets(
    df: DataFrame, order: list[Column | str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Adds ``_bucket``: a number that never decreases along ``order``.

    Buckets hold about ``rows_per_bucket`` rows; rows with equal ``order``
    share one. ``df`` is read three times. The result is stored, as the bounds
    of the ranges come from a sample and could differ if computed again.
    """
    return cut_lineage(_in_ranges(df, order, rows_per_bucket).withColumn(BUCKET, F.spark_partition_id()))


def prefix_max(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[Column | str],
    values: dict[str, Column],
    inclusive: bool,
    bucket_col: str = BUCKET,
    how: str = "max",
) -> DataFrame:
    """For each row, the max of each ``values`` expression over the rows
    before it (``inclusive``: up to and including it) within its partition,
    in (bucket, order) order. ``df`` must already carry ``bucket_col``.

    With ``struct(order..., payload)`` as the value this yields the last
    qualifying row's payload (a last-assignment or lag scan); with a plain
    column it is a running maximum. ``how="sum"`` gives running sums
    instead (0 before the first row). Output columns are named as the keys
    of ``values``.
    """
    agg = F.max if how == "max" else F.sum
    keys = list(partition_cols) + [bucket_col]
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    tagged = df.withColumns({f"_v_{n}": v for n, v in values.items()})
    in_bucket = tagged.withColumns({f"_in_{n}": agg(f"_v_{n}").over(w) for n in values})
    summary = tagged.groupBy(*keys).agg(*[agg(f"_v_{n}").alias(f"_s_{n}") for n in values])
    wc = (
        Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy(F.lit(0))
    ).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[agg(f"_s_{n}").over(wc).alias(f"_c_{n}") for n in values],
    )
    cond = reduce(
        lambda a, b: a & b, [in_bucket[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys]
    )
    joined = in_bucket.join(carry, cond, "left")
    if how == "max":
        combined = {n: F.greatest(F.col(f"_in_{n}"), F.col(f"_c_{n}")) for n in values}
    else:
        combined = {
            n: F.coalesce(F.col(f"_in_{n}"), F.lit(0)) + F.coalesce(F.col(f"_c_{n}"), F.lit(0))
            for n in values
        }
    out = joined.withColumns(combined)
    drop = [f"_v_{n}" for n in values] + [f"_in_{n}" for n in values]
    drop += [f"_c_{n}" for n in values] + [f"_k_{k}" for k in keys]
    return out.drop(*drop)


def dense_number(
    df: DataFrame,
    order: list[Column | str],
    out: str,
    start: int = 1,
    step: int = 1,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    materialize: bool = True,
) -> DataFrame:
    """Numbers all rows ``start, start + step, ...`` along ``order``, with no
    gaps and no single-partition window.

    Rows are sorted within ranges and stored with their place there. A table
    with one row per range adds the rows of the ranges before. The input is
    read three times, so unless ``materialize`` is false it is checkpointed
    first rather than recomputed.
    """
    if materialize:
        df = cut_lineage(df)
    ranges = _in_ranges(df, order, rows_per_bucket).sortWithinPartitions(*order)
    placed = cut_lineage(
        ranges.withColumns({BUCKET: F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
    )
    # Places rise by one within a range, from a first one that differs by range.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")).select(
        BUCKET, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset")
    )
    number = F.lit(start) + F.lit(step) * (F.col("_offset") + F.col("_place"))
    return placed.join(offsets, BUCKET).withColumn(out, number.cast("long")).drop(BUCKET, "_place", "_offset")
