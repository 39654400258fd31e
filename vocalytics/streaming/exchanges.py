"""Complete exchanges from the streams of commands and interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.schema import INTERACTIONS, VOICE_COMMANDS
from vocalytics.sources.tables import new_folder, table_path
from vocalytics.streaming.state import BatchLog, read_stream


def exchange_stream(
    spark: SparkSession, commands: str, interactions: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends an interaction with its command to ``out`` once both have arrived.

    Either may come first, by any length of time, so all that arrives is stored beside
    the progress in ``checkpoint``. An exchange is complete in the later of the batches
    in which its two parts first arrived; repeats don't change that. A batch reads what
    is stored and moves only rows of the commands that it names. A restart with the same
    ``checkpoint`` goes on where the last run stopped.
    """
    spoken = read_stream(spark, commands, VOICE_COMMANDS.struct, max_files_per_trigger)
    spoken = spoken.select("command_id", F.col("user_id").alias("speaker_id"), "command_text", "command_ts", "success_status")
    answers = read_stream(spark, interactions, INTERACTIONS.struct, max_files_per_trigger)
    answers = answers.select("command_id", "interaction_id", "user_id", "skill_id", "duration")
    both = spoken.withColumn("is_answer", F.lit(False)).unionByName(answers.withColumn("is_answer", F.lit(True)), allowMissingColumns=True)
    columns = [
        "interaction_id", "command_id", "user_id", "speaker_id", "skill_id", "duration", "command_text", "command_ts", "success_status"
    ]
    arrived = BatchLog(spark, f"{checkpoint}/arrived", both.schema)
    exchanges = BatchLog(spark, out, both.select(*columns).schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived.write(batch_id, batch)
        rows = arrived.read_with_batch(batch_id)
        if batch_id > 0:
            named = rows.where(F.col("batch") == batch_id).select("command_id").distinct()
            rows = rows.join(named, "command_id", "left_semi")

        def first(part: DataFrame, key: str) -> DataFrame:
            others = [c for c in part.columns if c not in (key, "batch")]
            return part.groupBy(key).agg(F.min(F.struct("batch", *others)).alias("first")).select(key, "first.*")

        asked = first(rows.where("not is_answer").select("batch", *spoken.columns), "command_id")
        answered = first(rows.where("is_answer").select("batch", *answers.columns), "interaction_id")
        complete = answered.withColumnRenamed("batch", "answered_in").join(asked, "command_id")
        exchanges.write(batch_id, complete.where(F.greatest("answered_in", "batch") == batch_id))

    query = both.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/progress")
    query.trigger(availableNow=True).start().awaitTermination()
    return exchanges.read_all()


def run_exchange_stream(spark: SparkSession, root: str) -> DataFrame:
    state = new_folder(spark, "exchanges")
    sources = (table_path(root, name) for name in ("voice_commands", "interactions"))
    return exchange_stream(spark, *sources, f"{state}/exchanges", f"{state}/_checkpoint")


# --- the final result in plain SQL, for checking ------------------------------------

EXCHANGES_SQL = """
SELECT interaction_id, i.command_id, i.user_id, c.user_id AS speaker_id, skill_id, duration, command_text, command_ts, success_status
FROM (SELECT DISTINCT * FROM interactions) i JOIN (SELECT DISTINCT * FROM voice_commands) c ON i.command_id = c.command_id
"""
