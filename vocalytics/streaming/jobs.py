"""Streaming jobs; each runs a file-source stream to the end of its input
(``trigger(availableNow=True)``) and returns its output table.

Repeated deliveries are dropped by Spark's stateful ``dropDuplicates`` on
the id, whose state is kept in the query checkpoint. Results are kept as
tables versioned by batch id (see ``state``), so late rows are simply
added to the window, day or session they belong to and nothing is ever
dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalytics.functions.text import is_failure
from vocalytics.schema import DEVICES, INTERACTIONS, USERS, VOICE_COMMANDS
from vocalytics.sources.tables import new_folder, read_raw, table_path
from vocalytics.streaming.sessions import SESSION_COLUMNS, add_to_sessions
from vocalytics.streaming.state import BatchLog, BatchVersions, read_stream
from vocalytics.streaming.updates import device_audit_stream, user_audit_stream

TS = T.TimestampNTZType()
LONG = T.LongType()


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    def guarded(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _add(prev: DataFrame | None, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Adds ``delta`` counts into ``prev`` by key (null keys form a group)."""
    both = delta if prev is None else prev.unionByName(delta)
    return both.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def dedup_commands_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Writes each command once, whatever is redelivered, across restarts."""
    stream = read_stream(spark, source, VOICE_COMMANDS.struct, max_files_per_trigger).dropDuplicates(["command_id"])
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(VOICE_COMMANDS.struct).parquet(out)


HOURLY = T.StructType(
    [T.StructField("window_start", TS), T.StructField("commands", LONG), T.StructField("speakers", LONG),
     T.StructField("failures", LONG)]
)
HOUR_SPEAKERS = T.StructType([T.StructField("window_start", TS), T.StructField("user_id", LONG)])


def commands_per_hour_stream(
    spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly commands, distinct speakers and failures, kept current.

    Commands and failures add up across batches. Speakers do not, so the
    (hour, speaker) pairs already counted are kept, and a batch counts
    only pairs new to the hours it touches.
    """
    hourly = BatchVersions(spark, f"{state_root}/hourly", HOURLY)
    pairs = BatchLog(spark, f"{state_root}/hour_speakers", HOUR_SPEAKERS)

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.where(F.col("command_ts").isNotNull()).select(
            F.window("command_ts", "1 hour")["start"].alias("window_start"),
            "user_id",
            is_failure("success_status").cast("long").alias("f"),
        )
        delta = b.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("commands"), F.sum("f").alias("failures")
        ).withColumn("speakers", F.lit(0).cast("long"))
        seen = b.select("window_start", "user_id").distinct()
        earlier = pairs.read_before(batch_id).join(seen.select("window_start").distinct(), "window_start", "left_semi")
        fresh = seen.join(earlier, ["window_start", "user_id"], "left_anti")
        pairs.write(batch_id, fresh)
        spk = fresh.groupBy("window_start").agg(F.count(F.lit(1)).alias("speakers")).select(
            "window_start", F.lit(0).cast("long").alias("commands"), "speakers", F.lit(0).cast("long").alias("failures")
        )
        hourly.write(
            batch_id,
            _add(hourly.read_before(batch_id), delta.unionByName(spk), ["window_start"], ["commands", "speakers", "failures"]),
        )

    stream = read_stream(spark, source, VOICE_COMMANDS.struct, max_files_per_trigger).dropDuplicates(["command_id"])
    _run(stream, process, f"{state_root}/_checkpoint")
    return hourly.read_latest(spark.createDataFrame([], HOURLY))


SLIDING = T.StructType(
    [T.StructField("window_start", TS), T.StructField("window_end", TS), T.StructField("commands", LONG)]
)


def commands_sliding_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct commands per sliding window, kept current."""
    table = BatchVersions(spark, f"{state_root}/sliding", SLIDING)

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = batch.where(F.col("command_ts").isNotNull()).groupBy(
            F.window("command_ts", length, slide).alias("w")
        ).agg(F.count(F.lit(1)).alias("commands")).select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "commands",
        )
        table.write(batch_id, _add(table.read_before(batch_id), delta, ["window_start", "window_end"], ["commands"]))

    stream = read_stream(spark, source, VOICE_COMMANDS.struct, max_files_per_trigger).dropDuplicates(["command_id"])
    _run(stream, process, f"{state_root}/_checkpoint")
    return table.read_latest(spark.createDataFrame([], SLIDING))


ROLLUP = T.StructType(
    [T.StructField("interaction_date", T.DateType()), T.StructField("skill_id", LONG),
     T.StructField("interactions", LONG), T.StructField("total_duration", LONG)]
)


def interaction_rollup_stream(
    spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily per-skill interactions and duration, upserted per batch."""
    table = BatchVersions(spark, f"{state_root}/rollup", ROLLUP)

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = batch.where(F.col("interaction_date").isNotNull()).groupBy("interaction_date", "skill_id").agg(
            F.count(F.lit(1)).alias("interactions"),
            F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("total_duration"),
        )
        table.write(
            batch_id,
            _add(table.read_before(batch_id), delta, ["interaction_date", "skill_id"], ["interactions", "total_duration"]),
        )

    stream = read_stream(spark, source, INTERACTIONS.struct, max_files_per_trigger).dropDuplicates(["interaction_id"])
    _run(stream, process, f"{state_root}/_checkpoint")
    return table.read_latest(spark.createDataFrame([], ROLLUP))


SESSIONS = T.StructType(
    [T.StructField("user_id", LONG), T.StructField("session_start", TS), T.StructField("session_end", TS),
     T.StructField("commands", LONG)]
)


def user_sessions_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Speaker sessions kept current; a late command joins or bridges the
    sessions around it, as if all rows had been present."""
    table = BatchVersions(spark, f"{state_root}/sessions", SESSIONS)
    none = spark.createDataFrame([], SESSIONS)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, add_to_sessions(table.read_before(batch_id, none), batch, gap).select(*SESSION_COLUMNS))

    stream = read_stream(spark, source, VOICE_COMMANDS.struct, max_files_per_trigger).dropDuplicates(["command_id"])
    _run(stream, process, f"{state_root}/_checkpoint")
    return table.read_latest(none)


# --- entries over a folder of tables -------------------------------------------------


def run_dedup_commands_stream(spark: SparkSession, root: str) -> DataFrame:
    state = new_folder(spark, "dedup_commands")
    return dedup_commands_stream(spark, table_path(root, "voice_commands"), f"{state}/commands", f"{state}/_checkpoint")


def run_commands_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    return commands_per_hour_stream(spark, table_path(root, "voice_commands"), new_folder(spark, "commands_per_hour"))


def run_commands_sliding_stream(spark: SparkSession, root: str) -> DataFrame:
    return commands_sliding_stream(spark, table_path(root, "voice_commands"), new_folder(spark, "commands_sliding"))


def run_interaction_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    return interaction_rollup_stream(spark, table_path(root, "interactions"), new_folder(spark, "interaction_rollup"))


def run_user_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    return user_sessions_stream(spark, table_path(root, "voice_commands"), new_folder(spark, "user_sessions"))


def run_user_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    return user_audit_stream(
        spark, read_raw(spark, root, USERS), table_path(root, "user_changes"), new_folder(spark, "user_audit_stream")
    )


def run_device_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    return device_audit_stream(
        spark, read_raw(spark, root, DEVICES), table_path(root, "device_changes"), new_folder(spark, "device_audit_stream")
    )


# --- the final results in plain SQL, for checking -----------------------------------

DEDUP_COMMANDS_SQL = "SELECT DISTINCT * FROM voice_commands"

HOURLY_SQL = """
SELECT CAST(date_trunc('hour', command_ts) AS TIMESTAMP) AS window_start, COUNT(DISTINCT command_id) AS commands,
       COUNT(DISTINCT user_id) AS speakers,
       COUNT(DISTINCT command_id) FILTER (WHERE lower(regexp_replace(success_status, '^\\s+|\\s+$', '', 'g')) = 'failure') AS failures
FROM voice_commands WHERE command_ts IS NOT NULL GROUP BY 1
"""

SLIDING_SQL = """
WITH c AS (SELECT DISTINCT command_id, command_ts FROM voice_commands WHERE command_ts IS NOT NULL),
w AS (
  SELECT command_id, time_bucket(INTERVAL 15 MINUTE, command_ts) - k * INTERVAL 15 MINUTE AS s
  FROM c, range(0, 4) r(k)
)
SELECT s AS window_start, s + INTERVAL 60 MINUTE AS window_end, COUNT(*) AS commands FROM w GROUP BY s
"""

ROLLUP_SQL = """
SELECT interaction_date, skill_id, COUNT(*) AS interactions, COALESCE(SUM(duration), 0) AS total_duration
FROM (SELECT DISTINCT ON (interaction_id) * FROM interactions) WHERE interaction_date IS NOT NULL GROUP BY 1, 2
"""
