"""Table state for ``foreachBatch`` jobs that survive restarts.

Structured Streaming may run a micro-batch again after a failure, with
the same rows and the same batch id. Every output here is therefore
named by batch id: a batch reads only what batches before it committed
and overwrites its own folder, so a replay gives the same result and a
restart neither loses nor doubles rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, and a
    single file as a glob that matches exactly that file."""
    fs, jvm = _fs(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, name = os.path.split(path.rstrip("/"))
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


class BatchVersions:
    """Whole-table versions, one folder per micro-batch: ``<root>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _committed(self) -> list[int]:
        fs, jvm = _fs(self.spark, self.root)
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        ids = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                ids.append(int(name[len("batch="):]))
        return sorted(ids)

    def latest_before(self, batch_id: int) -> int | None:
        ids = [i for i in self._committed() if i < batch_id]
        return ids[-1] if ids else None

    def latest(self) -> int | None:
        ids = self._committed()
        return ids[-1] if ids else None

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch_id}")

    def read_before(self, batch_id: int, initial: DataFrame | None = None) -> DataFrame | None:
        v = self.latest_before(batch_id)
        return self.read(v) if v is not None else initial

    def read_latest(self, initial: DataFrame | None = None) -> DataFrame | None:
        v = self.latest()
        return self.read(v) if v is not None else initial

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")


class BatchLog:
    """An append-only table whose rows are filed by the batch that added them."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _exists(self) -> bool:
        fs, jvm = _fs(self.spark, self.root)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.root))

    def _all(self) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
        return self.spark.read.schema(full).parquet(self.root)

    def read_before(self, batch_id: int) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self._all().where(f"batch < {int(batch_id)}").select(*self.schema.fieldNames())

    def read_with_batch(self, last: int) -> DataFrame:
        """The rows up to the batch ``last``, each with the ``batch`` that added it."""
        return self._all().where(F.col("batch") <= last)

    def read_all(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self._all().select(*self.schema.fieldNames())

    def read_latest(self, *keys: str, before: int | None = None) -> DataFrame:
        """The row of each combination of ``keys`` in the last batch that has it, of those
        ``before`` one if given. A batch has one row at most."""
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        row = F.max_by(F.struct(*self.schema.fieldNames()), "batch").alias("row")
        rows = self._all() if before is None else self._all().where(F.col("batch") < before)
        return rows.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(row).select("row.*")

    def has(self, batch_id: int) -> bool:
        """Whether this batch was written to its end."""
        path = f"{self.root}/batch={batch_id}/_SUCCESS"
        fs, jvm = _fs(self.spark, path)
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
