"""Devices per city and model, kept current from changes of accounts and devices.

The last owner, model and city that changes assigned are stored by batch. A batch
compares devices and accounts before and after it: a device with a new owner or model
leaves one group and joins another, and so does each device of an account with a new
city. Only these devices are counted, and only the groups that they leave or join are
stored again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vocalytics.plans.business import models_by_location
from vocalytics.schema import DEVICE_CHANGES, DEVICES, USER_CHANGES, USERS
from vocalytics.sources.tables import new_folder, read_raw, table_path
from vocalytics.streaming.state import BatchLog, read_stream
from vocalytics.streaming.updates import device_audit_stream, user_audit_stream



def _last_assigned(changes: DataFrame, *columns: str) -> list[Column]:
    """For each column, the last change that assigned it and the value, as a structure."""
    return [F.max(F.when(F.array_contains("assigned", c), F.struct("change_id", changes[c].alias("value")))).alias(c) for c in columns]


def _before_and_after(table: DataFrame, log: BatchLog, batch_id: int, key: str, *columns: str) -> DataFrame:
    """``key`` and each column as ``old_`` and ``new_``: before and after a batch of changes."""
    earlier = [F.max(F.when(F.col("batch") < batch_id, F.col(c))).alias(f"old_{c}") for c in columns]
    assigned = log.read_with_batch(batch_id).groupBy(key).agg(*earlier, *(F.max(c).alias(f"new_{c}") for c in columns))
    rows = table.select(key, *(F.col(c).alias(f"stored_{c}") for c in columns)).join(assigned.withColumnRenamed(key, "_key"), F.col(key) == F.col("_key"), "left")
    sides = [(side, c) for side in ("old", "new") for c in columns]
    return rows.select(key, *(
        F.when(F.col(f"{side}_{c}").isNull(), F.col(f"stored_{c}")).otherwise(F.col(f"{side}_{c}.value")).alias(f"{side}_{c}") for side, c in sides
    ))


def _moved(devices: DataFrame, users: DataFrame) -> DataFrame:
    """A row of -1 for each device that leaves a group of city and model, and of 1 for each that joins one."""
    stays = F.col("old_user_id").eqNullSafe(F.col("new_user_id")) & F.col("old_device_model").eqNullSafe(F.col("new_device_model"))
    cities = users.withColumnRenamed("user_id", "owner")
    moving = cities.where(~F.col("old_location").eqNullSafe(F.col("new_location")))
    parts = []
    for side, n in (("old", -1), ("new", 1)):
        for part, owners in ((devices.where(~stays), cities), (devices.where(stays), moving)):
            rows = part.join(owners, F.col(f"{side}_user_id") == F.col("owner"))
            parts.append(rows.select(F.col(f"{side}_location").alias("location"), F.col(f"{side}_device_model").alias("device_model"), F.lit(n).alias("n")))
    return reduce(DataFrame.unionByName, parts)


def live_model_counts(
    users: DataFrame, devices: DataFrame, user_changes: str, device_changes: str, state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Devices per (city, model) of their owners after all changes that have arrived.

    ``users`` and ``devices`` are the tables before the first change, the same in every
    run; both change logs are folders of files. Counts are stored in
    ``<state_root>/counts``: each batch adds the groups that it changed. Devices of
    unknown accounts count once a known one gets them. A missing city or model forms
    its own group, and repeated rows of a table count as often as they are there.
    """
    spark = users.sparkSession
    groups = ["location", "device_model"]
    start = models_by_location(devices, users)
    counts = BatchLog(spark, f"{state_root}/counts", start.schema)
    if not counts.has(-1):
        counts.write(-1, start)

    owners = read_stream(spark, device_changes, DEVICE_CHANGES.struct, max_files_per_trigger)
    owners = owners.where(F.arrays_overlap("assigned", F.array(F.lit("user_id"), F.lit("device_model"))))
    owners = owners.select("change_id", "assigned", "device_id", "user_id", "device_model")
    cities = read_stream(spark, user_changes, USER_CHANGES.struct, max_files_per_trigger)
    cities = cities.where(F.array_contains("assigned", "location")).select("change_id", "assigned", "user_id", "location")
    # Only changes of accounts have no device, as each change names what it changes.
    changes = owners.unionByName(cities, allowMissingColumns=True)

    def assigned(table: DataFrame, key: str, *columns: str) -> BatchLog:
        fields = ", ".join(f"{c} struct<change_id: long, value: {table.schema[c].dataType.simpleString()}>" for c in columns)
        return BatchLog(spark, f"{state_root}/assigned_{key}", StructType.fromDDL(f"{key} long, {fields}"))

    of_devices, of_users = assigned(devices, "device_id", "user_id", "device_model"), assigned(users, "user_id", "location")

    def process(batch: DataFrame, batch_id: int) -> None:
        of_devices.write(batch_id, batch.where("device_id is not null").groupBy("device_id").agg(*_last_assigned(batch, "user_id", "device_model")))
        of_users.write(batch_id, batch.where("device_id is null").groupBy("user_id").agg(*_last_assigned(batch, "location")))
        moved = _moved(
            _before_and_after(devices, of_devices, batch_id, "device_id", "user_id", "device_model"),
            _before_and_after(users, of_users, batch_id, "user_id", "location"),
        )
        delta = moved.groupBy(*groups).agg(F.sum("n").alias("d")).where("d != 0")
        old = counts.read_latest(*groups, before=batch_id).toDF("_location", "_model", "device_count")
        same = F.col("location").eqNullSafe(F.col("_location")) & F.col("device_model").eqNullSafe(F.col("_model"))
        new = (F.coalesce("device_count", F.lit(0)) + F.col("d")).cast("long").alias("device_count")
        counts.write(batch_id, delta.join(old, same, "left").select(*groups, new))

    query = changes.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_root}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return counts.read_latest(*groups).where("device_count > 0")


def run_live_model_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keeps accounts and devices, their audit logs and the counts current from both change logs."""
    users, devices, state = read_raw(spark, root, USERS), read_raw(spark, root, DEVICES), new_folder(spark, "model_counts")
    logs = table_path(root, "user_changes"), table_path(root, "device_changes")
    user_audit_stream(spark, users, logs[0], f"{state}/users")
    device_audit_stream(spark, devices, logs[1], f"{state}/devices")
    return live_model_counts(users, devices, *logs, f"{state}/model_counts")


# --- the final result in plain SQL, for checking ------------------------------------


def _after_sql(table: str, log: str, key: str, columns: list[str]) -> str:
    last = ", ".join(f"arg_max({{'v': {c}}}, change_id) FILTER (WHERE list_contains(assigned, '{c}')) AS new_{c}" for c in columns)
    now = ", ".join(f"CASE WHEN new_{c} IS NULL THEN t.{c} ELSE new_{c}.v END AS {c}" for c in columns)
    return f"SELECT t.{key} AS id, {now} FROM {table} t LEFT JOIN (SELECT {key}, {last} FROM {log} GROUP BY {key}) l ON t.{key} = l.{key}"


LIVE_MODEL_COUNTS_SQL = f"""
WITH u AS ({_after_sql("users", "user_changes", "user_id", ["location"])}),
d AS ({_after_sql("devices", "device_changes", "device_id", ["user_id", "device_model"])})
SELECT location, device_model, count(*) AS device_count FROM d JOIN u ON d.user_id = u.id GROUP BY ALL
"""
