"""The command history in a form that can leave the house."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import normalize_text
from vocalytics.plans.analytics import distinct_commands
from vocalytics.sources.tables import read_raw


def shareable_commands(commands: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Every command without who spoke it or what fewer than ``k`` speakers say.

    A speaker's code is the same for all their commands and can't be found
    from the account without ``secret``. Rare texts become null; their rows stay.
    """
    text = normalize_text("command_text").alias("command_text_norm")
    common = (
        commands.where(F.col("command_text").isNotNull()).select(text, "user_id").distinct()
        .groupBy("command_text_norm").agg(F.count(F.lit(1)).alias("speakers"))
        .where(F.col("speakers") >= k)
    )
    rows = distinct_commands(commands, "user_id", "command_text", "command_ts", "response_time", "success_status")
    return rows.withColumn("command_text_norm", text).join(common, "command_text_norm", "left").select(
        F.sha2(F.concat_ws(":", F.lit(secret), "user_id"), 256).alias("speaker_code"),
        F.when(F.col("speakers").isNotNull(), F.col("command_text_norm")).alias("command_text_norm"),
        F.to_date("command_ts").alias("command_date"),
        "response_time",
        "success_status",
    )


def run_shareable_commands(spark: SparkSession, root: str) -> DataFrame:
    """A release with a secret of its own, so that two releases can't be linked."""
    return shareable_commands(read_raw(spark, root, "voice_commands"), secrets.token_hex(32))


#: All columns but the speaker codes, which depend on the secret.
SHAREABLE_COMMANDS_SQL = """
WITH c AS (
  SELECT DISTINCT *, lower(trim(regexp_replace(command_text, '\\s+', ' ', 'g'))) AS t FROM voice_commands
),
common AS (SELECT t FROM c GROUP BY t HAVING COUNT(DISTINCT user_id) >= 5)
SELECT CASE WHEN t IN (SELECT t FROM common WHERE t IS NOT NULL) THEN t END AS command_text_norm,
       CAST(command_ts AS DATE) AS command_date, response_time, success_status
FROM c
"""
