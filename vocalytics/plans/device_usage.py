"""What each device is used for, and who owned it at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import normalize_text
from vocalytics.operators.scan import DEFAULT_ROWS_PER_BUCKET, prefix_max, range_buckets
from vocalytics.plans.analytics import distinct_commands
from vocalytics.sources.tables import cut_lineage, read_raw


def device_command_usage(device_commands: DataFrame, devices: DataFrame, commands: DataFrame) -> DataFrame:
    """Commands used on each device, by normalized text, through the
    device-command link. Identical link rows count once."""
    # One row per link, so that each row below is a command of its own.
    links = device_commands.distinct().groupBy("device_id", "command_id").agg(F.sum("usage_count").alias("usage_count"))
    texts = distinct_commands(commands, "command_text").select(
        "command_id", normalize_text("command_text").alias("command_text_norm")
    )
    counted = links.join(texts, "command_id").groupBy("device_id", "command_text_norm").agg(
        F.count(F.lit(1)).alias("commands"), F.coalesce(F.sum("usage_count"), F.lit(0)).cast("long").alias("usage_total")
    )
    return counted.join(devices.select("device_id", "device_name"), "device_id").select(
        "device_id", "device_name", "command_text_norm", "commands", "usage_total"
    )


def device_owner_at_command(
    device_commands: DataFrame,
    commands: DataFrame,
    devices: DataFrame,
    device_changes: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Each command used on a device, with the account that owned the device then.

    The owner is that of the last change of ownership made by that time, even
    if it arrived late, or the stored one. Changes and commands are scanned
    together in order of time, so a busy device is spread over many tasks.
    """
    spoken = distinct_commands(commands, "command_ts", "user_id").where(F.col("command_ts").isNotNull())
    used = (
        device_commands.select("device_id", "command_id").distinct()
        .join(spoken.withColumnRenamed("user_id", "speaker_id"), "command_id")
        .join(devices.select("device_id", F.col("user_id").alias("stored_owner")), "device_id")
        .withColumn("at", F.col("command_ts"))
    )
    moves = device_changes.where(F.array_contains("assigned", "user_id") & F.col("user_id").isNotNull()).select(
        "device_id", F.col("changed_at").alias("at"), F.struct("changed_at", "change_id", "user_id").alias("move")
    )
    # A change counts for commands of the same moment, so it comes first.
    order = ["at", F.col("move").isNull()]
    events = range_buckets(cut_lineage(used.unionByName(moves, allowMissingColumns=True)), order, rows_per_bucket)
    scanned = prefix_max(events, ["device_id"], order, {"last_move": F.col("move")}, inclusive=True)
    return scanned.where(F.col("command_id").isNotNull()).select(
        "device_id", "command_id", "command_ts", "speaker_id",
        F.coalesce("last_move.user_id", "stored_owner").alias("owner_id"),
    )


def run_device_command_usage(spark: SparkSession, root: str) -> DataFrame:
    return device_command_usage(*[read_raw(spark, root, t) for t in ("device_commands", "devices", "voice_commands")])


def run_device_owner_at_command(spark: SparkSession, root: str) -> DataFrame:
    return device_owner_at_command(
        *[read_raw(spark, root, t) for t in ("device_commands", "voice_commands", "devices", "device_changes")]
    )


DEVICE_COMMAND_USAGE_SQL = """
SELECT l.device_id, d.device_name, lower(trim(regexp_replace(c.command_text, '\\s+', ' ', 'g'))) AS command_text_norm,
       COUNT(DISTINCT l.command_id) AS commands, COALESCE(SUM(l.usage_count), 0) AS usage_total
FROM (SELECT DISTINCT * FROM device_commands) l
JOIN devices d ON l.device_id = d.device_id
JOIN (SELECT DISTINCT command_id, command_text FROM voice_commands) c ON l.command_id = c.command_id
GROUP BY 1, 2, 3
"""

DEVICE_OWNER_AT_COMMAND_SQL = """
SELECT l.device_id, l.command_id, c.command_ts, c.user_id AS speaker_id, COALESCE(m.user_id, d.user_id) AS owner_id
FROM (SELECT DISTINCT device_id, command_id FROM device_commands) l
JOIN devices d ON l.device_id = d.device_id
JOIN (SELECT DISTINCT command_id, command_ts, user_id FROM voice_commands) c ON l.command_id = c.command_id
LEFT JOIN device_changes m ON m.device_id = l.device_id AND m.changed_at <= c.command_ts
     AND list_contains(m.assigned, 'user_id') AND m.user_id IS NOT NULL
WHERE c.command_ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY l.device_id, l.command_id ORDER BY m.changed_at DESC NULLS LAST, m.change_id DESC
) = 1
"""
