"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and coalesces partitions at run time and
splits skewed join partitions; timestamps carry no zone, so the session
zone is UTC to keep date and hour arithmetic stable.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vocalytics.streaming.state import ROCKSDB

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streams keep all ids they have seen, which must not fill the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
}


def build_session(
    master: str | None = None,
    app: str = "vocalytics",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
