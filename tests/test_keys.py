"""Dense keys and serial numbers: gap-free and independent of partitioning."""

import pytest
from pyspark.sql import functions as F
from vocalytics.operators.scan import dense_number


def test_step_and_repeats(spark):
    df = spark.createDataFrame([(5,), (5,), (1,), (9,)], "x long")
    got = sorted(r["k"] for r in dense_number(df, ["x"], "k", 10, 3, 1).collect())
    assert got == [10, 13, 16, 19]


def test_buckets_grow_with_the_rows(spark):
    got = dense_number(spark.range(4200).select((-F.col("id")).alias("x")), ["x"], "k", 0, 1, rows_per_bucket=1)
    assert got.where("k <> x + 4199").count() == 0
    assert got.select("k").distinct().count() == 4200
