"""A stored history of all devices that takes later changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalytics.operators.scan import DEFAULT_ROWS_PER_BUCKET
from vocalytics.plans.change_logs import DEVICE_VALUE_COLUMNS, merge_device_versions
from vocalytics.schema import DEVICE_CHANGES, DEVICES
from vocalytics.sources.tables import new_folder, read_raw
from vocalytics.streaming.state import BatchLog, BatchVersions

VERSIONS = T.StructType(
    [
        DEVICES.struct["device_id"],
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        *[DEVICES.struct[c] for c in DEVICE_VALUE_COLUMNS],
    ]
)
APPLIED = T.StructType([T.StructField("change_id", T.LongType())])


class DeviceHistory:
    """Versions of devices under ``root``, closed and current ones apart.

    A merge adds files of newly closed versions and never touches older ones.
    It writes the current versions last, which commits it; a merge that was cut
    off is written anew by the next one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.closed = BatchLog(spark, f"{root}/closed", VERSIONS)
        self.applied = BatchVersions(spark, f"{root}/applied", APPLIED)
        self.current = BatchVersions(spark, f"{root}/current", VERSIONS)

    def start(self, devices: DataFrame) -> None:
        """Stores the state before all changes as version 1 of each device."""
        first = devices.withColumns(
            {
                "version": F.lit(1),
                "valid_from": F.lit(None).cast("timestamp_ntz"),
                "valid_to": F.lit(None).cast("timestamp_ntz"),
                "is_current": F.lit(True),
            }
        )
        self.applied.write(0, self.spark.createDataFrame([], APPLIED))
        self.current.write(0, first)

    def merge(self, changes: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> None:
        """Applies changes that arrived after those already merged. Changes
        that are delivered again are known by their id and left out."""
        last = self.current.latest()
        high = self.applied.read(last).agg(F.max("change_id")).first()[0]
        fresh = changes if high is None else changes.where(F.col("change_id") > high)
        closed, current = merge_device_versions(self.current.read(last), fresh, rows_per_bucket)
        self.closed.write(last + 1, closed)
        self.applied.write(last + 1, fresh.select("change_id").unionByName(self.applied.read(last)).agg(F.max("change_id").alias("change_id")))
        self.current.write(last + 1, current)

    def read(self) -> DataFrame:
        """All versions."""
        last = self.current.latest()
        return self.closed.read_before(last + 1).unionByName(self.current.read(last))


def run_device_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every device, from its stored state and the change log."""
    history = DeviceHistory(spark, new_folder(spark, "device_history"))
    history.start(read_raw(spark, root, DEVICES))
    history.merge(read_raw(spark, root, DEVICE_CHANGES))
    return history.read()
