"""Parquet tables with their declared schemas.

Parquet files cannot be changed in place and overwriting a path that is
being read destroys it, so every job that changes a table writes it to a
fresh folder under the session's shared checkpoint directory and readers
switch to it afterwards (``TableStore``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.schema import TableSpec, spec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, table: TableSpec | str) -> DataFrame:
    """Reads ``<root>/<table>.parquet`` with its declared schema, all rows."""
    s = spec(table) if isinstance(table, str) else table
    return spark.read.schema(s.struct).parquet(table_path(root, s.name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def workspace(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
            )
        # A single-machine session has no shared storage to name; a fresh
        # local folder stands in for it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vocalytics-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{workspace(spark)}/vocalytics/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes ``df`` as parquet and returns a DataFrame reading it back.

    Reading back cuts the lineage, so later steps never recompute the job.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, table: TableSpec | str) -> DataFrame:
    s = spec(table) if isinstance(table, str) else table
    return spark.createDataFrame([], s.struct)


class TableStore:
    """A set of tables under one root folder, switched atomically.

    Tables of a version live in ``<root>/<version>/<table>.parquet``. The
    files ``<root>/switches/<n>`` are named 1, 2, ... and never replaced; the
    last one names the version readers use. A writer fills a ``new_version``
    completely and only then calls ``switch_to``, so readers never see a
    half-written set or none.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/switches")
        return path.getFileSystem(conf), jvm, path

    def _last_switch(self) -> int:
        fs, _, folder = self._fs()
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n) for n in names if n.isdigit()), default=0)

    def last(self) -> tuple[int, str | None]:
        """The number of the last switch and the version it made current."""
        last = self._last_switch()
        if not last:
            return 0, None
        fs, jvm, folder = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, str(last)))
        try:
            return last, jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def current(self) -> str | None:
        return self.last()[1]

    def path(self, name: str, version: str | None = None) -> str:
        v = version or self.current()
        return table_path(f"{self.root}/{v}", name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(spec(name).struct).parquet(self.path(name))

    def new_version(self) -> str:
        """A fresh version folder name; nothing reads it until ``switch_to``."""
        return uuid.uuid4().hex

    def switch_to(self, version: str, after: int | None = None) -> None:
        """Points readers at ``version``; call once all its tables are written.

        Of two writers that switch at once, one fails and may try again. So does
        one that started from the switch ``after``, if that isn't the last.
        """
        number = (self._last_switch() if after is None else after) + 1
        fs, jvm, folder = self._fs()
        written = jvm.org.apache.hadoop.fs.Path(folder, f"{version}.new")
        out = fs.create(written, False)
        try:
            out.write(bytearray(version.encode("utf-8")))
        finally:
            out.close()
        target = jvm.org.apache.hadoop.fs.Path(folder, str(number))
        if fs.exists(target) or not fs.rename(written, target):
            raise RuntimeError(f"another writer made switch {number} of {self.root}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's shared checkpoint folder."""
    workspace(df.sparkSession)
    return df.checkpoint()
