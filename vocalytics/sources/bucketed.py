"""Stored tables that checks join without moving them.

Tables are Spark tables bucketed by their key, so a join on it only shuffles the
other side. Every load is a partition of its own, and readers see the loads that the
``loads`` list names: tables that one load adds to change together or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.schema import spec


class BucketedTables:
    """Tables under ``root``, in the session's catalog as ``<prefix>_<table>``.

    ``buckets`` should grow with the tables, so that a bucket fits in a task; it is
    fixed when a table gets its first rows.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str, buckets: int = 16):
        self.spark, self.root, self.prefix, self.buckets = spark, root, prefix, buckets

    def _name(self, table: str) -> str:
        return f"{self.prefix}_{table}"

    def read(self, table: str) -> DataFrame:
        """The rows of all committed loads."""
        loads = [r["load"] for r in self.spark.read.schema("load string").parquet(f"{self.root}/loads").collect()]
        return self.spark.table(self._name(table)).where(F.col("load").isin(loads)).select(*spec(table).column_names)

    def add(self, rows: dict[str, DataFrame]) -> None:
        """Appends rows to several tables at once."""
        load = uuid.uuid4().hex
        for table, df in rows.items():
            key = spec(table).primary_key[0]
            # One task for each bucket, so that it writes one file.
            dealt = df.select(*spec(table).column_names).repartition(self.buckets, key).withColumn("load", F.lit(load))
            writer = dealt.write.format("parquet").option("path", f"{self.root}/{table}").mode("append")
            writer.partitionBy("load").bucketBy(self.buckets, key).sortBy(key).saveAsTable(self._name(table))
        # Until this is written, nobody reads the new partitions.
        self.spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
