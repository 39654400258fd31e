"""Speaker sessions: runs of commands with at most ``gap`` of silence.

Sessions are merged intervals. Sorted by start, an interval opens a new
session when it starts more than ``gap`` after the latest end seen so
far; both running values come from the bucketed scan, so one very busy
speaker is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalytics.functions.times import wall_clock_micros
from vocalytics.operators.scan import DEFAULT_ROWS_PER_BUCKET, prefix_max, range_buckets
from vocalytics.sources.tables import cut_lineage

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "commands"]


def merge_intervals(
    intervals: DataFrame, gap: dt.timedelta, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Merges (user_id, start, end, n) intervals closer than ``gap`` into
    sessions (user_id, session_start, session_end, commands)."""
    micros = int(gap / dt.timedelta(microseconds=1))
    start_us = wall_clock_micros("start")
    end_us = wall_clock_micros("end")
    x = cut_lineage(intervals.select("user_id", "start", "end", "n", start_us.alias("_s"), end_us.alias("_e")))
    order = ["_s", "_e"]
    x = range_buckets(x, order, rows_per_bucket)
    x = prefix_max(x, ["user_id"], order, {"_prev_end": F.col("_e")}, inclusive=False)
    x = x.withColumn(
        "_open", F.when(F.col("_prev_end").isNull() | (F.col("_s") > F.col("_prev_end") + F.lit(micros)), F.col("_s"))
    )
    x = prefix_max(x, ["user_id"], order, {"_island": F.col("_open")}, inclusive=True)
    return x.groupBy("user_id", "_island").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").cast("long").alias("commands"),
    ).select(*SESSION_COLUMNS)


def command_points(commands: DataFrame) -> DataFrame:
    c = commands.where(F.col("command_ts").isNotNull())
    return c.select("user_id", F.col("command_ts").alias("start"), F.col("command_ts").alias("end"), F.lit(1).alias("n"))


def sessions(commands: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Sessions over all distinct commands at once."""
    return merge_intervals(command_points(commands.dropDuplicates(["command_id"])), gap, rows_per_bucket)


def add_to_sessions(
    existing: DataFrame, commands: DataFrame, gap: dt.timedelta, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``existing`` sessions with new distinct ``commands`` added.

    Only sessions near the new rows' time span of the same speaker are
    reopened and merged with them (a late row can join or bridge
    sessions); all others are kept as they are.
    """
    points = command_points(commands)
    bounds = points.groupBy("user_id").agg(F.min("start").alias("_lo"), F.max("end").alias("_hi"))
    g = F.expr(f"INTERVAL {int(gap.total_seconds())} SECONDS")
    near = existing.join(bounds, "user_id").where(
        (F.col("session_end") >= F.col("_lo") - g) & (F.col("session_start") <= F.col("_hi") + g)
    ).select(*SESSION_COLUMNS)
    reopened = near.select(
        "user_id", F.col("session_start").alias("start"), F.col("session_end").alias("end"), F.col("commands").alias("n")
    )
    merged = merge_intervals(reopened.unionByName(points), gap, rows_per_bucket)
    kept = existing.join(near.select("user_id", "session_start"), ["user_id", "session_start"], "left_anti")
    return kept.unionByName(merged)


# --- the same result in plain SQL, for checking -------------------------------------

SESSIONS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (command_id) user_id, command_ts FROM voice_commands WHERE command_ts IS NOT NULL
),
l AS (
  SELECT user_id, command_ts,
         CASE WHEN lag(command_ts) OVER w IS NULL OR command_ts - lag(command_ts) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS opens
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY command_ts)
),
g AS (
  SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY command_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM l
)
SELECT user_id, MIN(command_ts) AS session_start, MAX(command_ts) AS session_end, COUNT(*) AS commands
FROM g GROUP BY user_id, sid
"""
