"""Streams of updates that keep a table and its audit log current.

Each batch of changes is applied to the rows it names, as the batches before left them,
by the same operators as a whole change log. The changed rows and the audit rows are
stored in folders of the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.plans.change_logs import apply_device_changes, apply_user_changes, device_audit_rows, user_audit_rows
from vocalytics.schema import DEVICE_CHANGES, DEVICE_USAGE_AUDIT, DEVICES, USER_AUDIT_LOG, USER_CHANGES, USERS, TableSpec, spec
from vocalytics.streaming.state import BatchLog, read_stream


def _audited(
    base: DataFrame, source: str, state_root: str, changes: TableSpec, table: TableSpec, log: TableSpec,
    audit: Callable[[DataFrame, DataFrame, int], DataFrame], apply: Callable[[DataFrame, DataFrame], DataFrame], max_files_per_trigger: int | None,
) -> DataFrame:
    spark, (key,) = base.sparkSession, table.primary_key
    arrived = BatchLog(spark, f"{state_root}/{changes.name}", changes.struct)
    audit_log = BatchLog(spark, f"{state_root}/{log.name}", log.struct)
    states = BatchLog(spark, f"{state_root}/{table.name}", table.struct)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived.write(batch_id, batch)
        rows = arrived.read_with_batch(batch_id)
        new = rows.where(F.col("batch") == batch_id).drop("batch")
        # A change that an earlier batch had is a redelivery.
        new = new.join(rows.where(F.col("batch") < batch_id).select("change_id"), "change_id", "left_anti").select(*changes.column_names)
        before = _overlaid(base, states.read_latest(key, before=batch_id), table).join(new.select(key), key, "left_semi")
        first = audit_log.read_before(batch_id).count() + 1
        audit_log.write(batch_id, audit(before, new, first))
        states.write(batch_id, apply(before, new))

    stream = read_stream(spark, source, changes.struct, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_root}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return audit_log.read_all()


def _overlaid(initial: DataFrame, changed: DataFrame, table: TableSpec) -> DataFrame:
    """``initial`` with the rows of ``changed`` in place of those with their keys."""
    (key,), columns = table.primary_key, table.column_names
    joined = initial.join(changed.select(key, F.struct(*columns).alias("_now")), key, "left")
    return joined.select(*(F.when(F.col("_now").isNull(), F.col(c)).otherwise(F.col(f"_now.{c}")).alias(c) for c in columns))


def user_audit_stream(
    spark: SparkSession, users: DataFrame, source: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Applies a stream of user changes and returns every audit row written to
    ``<state_root>/user_audit_log``. ``current_table`` has the accounts after it."""
    return _audited(users, source, state_root, USER_CHANGES, USERS, USER_AUDIT_LOG, user_audit_rows, apply_user_changes, max_files_per_trigger)


def device_audit_stream(
    spark: SparkSession, devices: DataFrame, source: str, state_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Applies a stream of device changes and returns every usage-audit row written."""
    return _audited(
        devices, source, state_root, DEVICE_CHANGES, DEVICES, DEVICE_USAGE_AUDIT, device_audit_rows, apply_device_changes, max_files_per_trigger
    )


def current_table(spark: SparkSession, state_root: str, name: str, initial: DataFrame) -> DataFrame:
    """The table an audit stream keeps current: each row of ``initial`` as the last
    batch that changed it left it."""
    table = spec(name)
    return _overlaid(initial, BatchLog(spark, f"{state_root}/{name}", table.struct).read_latest(*table.primary_key), table)
