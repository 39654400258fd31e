"""Sketch-based summaries and repeatable sampling of the command feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import normalize_text, trim_lower
from vocalytics.plans.analytics import distinct_commands
from vocalytics.sources.tables import read_raw


def approx_distinct_speakers(commands: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct speakers per normalized text.

    Sketches merge map-side and ignore repeats, so no de-duplication
    shuffle is needed; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return (
        commands.where(F.col("command_text").isNotNull())
        .groupBy(normalize_text("command_text").alias("command_text_norm"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_speakers"))
    )


def response_time_quantiles(commands: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 response time per voice profile; each
    reported value occurs in its group (rank error about 1/accuracy)."""
    c = distinct_commands(commands, "response_time", "voice_profile").where(F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("voice_profile").agg(F.count(F.lit(1)).alias("commands"), q.alias("_q")).select(
        "voice_profile",
        "commands",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_commands(commands: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalized texts making up at least ``share`` of all commands.

    Counts are combined map-side per text, so the shuffle carries one row
    per distinct text and partition; the counts returned are exact, which
    is inside any stated error.
    """
    c = distinct_commands(commands, "command_text").where(F.col("command_text").isNotNull())
    counts = c.groupBy(normalize_text("command_text").alias("command_text_norm")).agg(
        F.count(F.lit(1)).alias("approx_commands")
    )
    total = c.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("approx_commands") >= F.lit(share) * F.col("_total")
    ).select("command_text_norm", "approx_commands")


def stratum(status) -> "F.Column":
    s = trim_lower(status)
    return F.when(s == "success", "success").when(s == "failure", "failure").otherwise("other")


def stratified_sample(commands: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct command is kept with probability ``fraction``.

    The draw is a hash of the command id and seed, so the same seed gives
    the same sample however the data is partitioned or re-read.
    """
    columns = ["command_text", "command_ts", "response_time", "success_status", "voice_profile", "user_id"]
    c = distinct_commands(commands, *columns)
    u = F.pmod(F.xxhash64(F.col("command_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return c.where(u < F.lit(fraction)).withColumn("stratum", stratum(F.col("success_status")))


def run_approx_distinct_speakers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_speakers(read_raw(spark, root, "voice_commands"))


def run_response_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return response_time_quantiles(read_raw(spark, root, "voice_commands"))


def run_heavy_commands(spark: SparkSession, root: str) -> DataFrame:
    return heavy_commands(read_raw(spark, root, "voice_commands"))


def run_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(read_raw(spark, root, "voice_commands"))
