"""Deletes and updates of stored tables, with their referential actions
and audit rows; every changed table is written to a new folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import ntz_literal
from vocalytics.operators.mutations import delete, removed_keys, update
from vocalytics.operators.scan import dense_number
from vocalytics.plans.business import device_lookup
from vocalytics.schema import DEVICE_USAGE_AUDIT, LOAD_ORDER, SPECS
from vocalytics.sources.tables import new_folder, read_raw, table_path, write_table


def write_tables(tables: dict[str, DataFrame], names, out: str) -> dict[str, DataFrame]:
    return {n: write_table(tables[n].select(*SPECS[n].column_names), table_path(out, n)) for n in names}


def delete_devices_by_name(
    devices: DataFrame, device_commands: DataFrame, name: str, out: str
) -> tuple[DataFrame, int, int]:
    """Deletes devices named ``name`` exactly and their device-command links.

    Returns the removed keys and the lookup counts before and after.
    """
    before = device_lookup(devices, name).count()
    m = delete(
        {"devices": devices, "device_commands": device_commands},
        "devices",
        F.col("device_name") == F.lit(name),
        (SPECS["devices"], SPECS["device_commands"]),
    )
    written = write_tables(m.tables, ["devices", "device_commands"], out)
    after = device_lookup(written["devices"], name).count()
    if after:
        raise AssertionError(f"{after} devices named {name!r} remain after the delete")
    return removed_keys(m), before, after


def touch_devices(
    devices: DataFrame,
    name: str,
    ts: dt.datetime,
    now: dt.datetime,
    out: str,
    next_audit_id: int = 1,
) -> DataFrame:
    """Sets ``last_used = ts`` on every device named ``name`` exactly and
    appends one usage-audit row per matched device, numbered by device id.
    Returns the audit rows."""
    hit = F.col("device_name") == F.lit(name)
    matched = devices.where(hit)
    audit = dense_number(
        matched.select(
            "device_id",
            "user_id",
            F.col("last_used").alias("old_last_used"),
            ntz_literal(ts).alias("new_last_used"),
            ntz_literal(now).alias("change_timestamp"),
        ),
        [F.col("device_id")],
        "audit_id",
        next_audit_id,
    ).select(*DEVICE_USAGE_AUDIT.column_names)
    audit = write_table(audit, table_path(out, "device_usage_audit"), mode="append")
    updated = write_table(
        update(devices, {"last_used": ntz_literal(ts)}, hit), table_path(out, "devices")
    )
    after = device_lookup(updated, name).where(
        F.col("last_used").isNull() | (F.col("last_used") != ntz_literal(ts))
    )
    if not after.isEmpty():
        raise AssertionError("a matched device kept its old last_used")
    return audit


def delete_users_cascade(tables: dict[str, DataFrame], where: Column, out: str) -> DataFrame:
    """Deletes the chosen accounts and every row that depends on them."""
    m = delete(tables, "users", where, LOAD_ORDER)
    write_tables(m.tables, m.changed, out)
    return removed_keys(m)


def retire_skills(tables: dict[str, DataFrame], where: Column, out: str) -> DataFrame:
    """Deletes the chosen skills and their links; interactions that used
    them stay with the skill cleared."""
    specs = tuple(SPECS[n] for n in ("skills", "interactions", "user_skills", "skill_usage"))
    m = delete(tables, "skills", where, specs)
    write_tables(m.tables, ["skills", "user_skills", "skill_usage", "interactions"], out)
    deleted = removed_keys(m).withColumn("action", F.lit("delete"))
    cleared = m.cleared["interactions"].select(
        F.lit("interactions").alias("table_name"),
        F.col("interaction_id").cast("long").alias("id1"),
        F.col("former_skill_id").cast("long").alias("id2"),
        F.lit("set_null").alias("action"),
    ).distinct()
    return deleted.unionByName(cleared)


def _raw(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def run_delete_device(spark: SparkSession, root: str, name: str = "Kitchen Speaker") -> DataFrame:
    removed, _, _ = delete_devices_by_name(
        read_raw(spark, root, "devices"), read_raw(spark, root, "device_commands"), name,
        new_folder(spark, "delete_device"),
    )
    return removed


def run_delete_cascade_users(spark: SparkSession, root: str) -> DataFrame:
    tables = _raw(spark, root, [s.name for s in LOAD_ORDER])
    return delete_users_cascade(tables, F.col("user_id") % 10 == 3, new_folder(spark, "delete_users"))


def run_retire_skills(spark: SparkSession, root: str) -> DataFrame:
    tables = _raw(spark, root, ["skills", "interactions", "user_skills", "skill_usage"])
    return retire_skills(tables, F.col("skill_id") % 10 == 0, new_folder(spark, "retire_skills"))


# --- the same results in plain SQL, for checking ------------------------------------

DELETE_DEVICE_SQL = """
WITH d AS (SELECT DISTINCT device_id FROM devices WHERE device_name = 'Kitchen Speaker')
SELECT 'devices' AS table_name, device_id AS id1, CAST(NULL AS BIGINT) AS id2 FROM d
UNION ALL
SELECT DISTINCT 'device_commands', device_id, command_id FROM device_commands WHERE device_id IN (SELECT device_id FROM d)
"""

_CASCADE_CTES = """
u AS (SELECT DISTINCT user_id FROM users WHERE {where}),
d AS (SELECT DISTINCT device_id FROM devices WHERE user_id IN (SELECT user_id FROM u)),
c AS (SELECT DISTINCT command_id FROM voice_commands WHERE user_id IN (SELECT user_id FROM u)),
i AS (SELECT DISTINCT interaction_id FROM interactions
      WHERE user_id IN (SELECT user_id FROM u) OR command_id IN (SELECT command_id FROM c)),
us AS (SELECT DISTINCT user_id, skill_id FROM user_skills WHERE user_id IN (SELECT user_id FROM u)),
dc AS (SELECT DISTINCT device_id, command_id FROM device_commands
       WHERE device_id IN (SELECT device_id FROM d) OR command_id IN (SELECT command_id FROM c)),
su AS (SELECT DISTINCT skill_id, interaction_id FROM skill_usage WHERE interaction_id IN (SELECT interaction_id FROM i))
"""

DELETE_CASCADE_USERS_SQL = "WITH " + _CASCADE_CTES.format(where="user_id % 10 = 3") + """
SELECT 'users' AS table_name, user_id AS id1, CAST(NULL AS BIGINT) AS id2 FROM u
UNION ALL SELECT 'devices', device_id, NULL FROM d
UNION ALL SELECT 'voice_commands', command_id, NULL FROM c
UNION ALL SELECT 'interactions', interaction_id, NULL FROM i
UNION ALL SELECT 'user_skills', user_id, skill_id FROM us
UNION ALL SELECT 'device_commands', device_id, command_id FROM dc
UNION ALL SELECT 'skill_usage', skill_id, interaction_id FROM su
"""

DELETE_ALL_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users),
c AS (SELECT DISTINCT command_id FROM voice_commands WHERE user_id IN (SELECT user_id FROM u)),
d AS (SELECT DISTINCT device_id FROM devices WHERE user_id IN (SELECT user_id FROM u)),
i AS (SELECT DISTINCT interaction_id FROM interactions
      WHERE user_id IN (SELECT user_id FROM u) OR command_id IN (SELECT command_id FROM c))
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM users) AS rows_before, 0::BIGINT AS rows_after
UNION ALL SELECT 'skills', (SELECT COUNT(*) FROM skills), (SELECT COUNT(*) FROM skills)
UNION ALL SELECT 'devices', (SELECT COUNT(*) FROM devices),
  (SELECT COUNT(*) FROM devices WHERE user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'voice_commands', (SELECT COUNT(*) FROM voice_commands),
  (SELECT COUNT(*) FROM voice_commands WHERE user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'user_skills', (SELECT COUNT(*) FROM user_skills),
  (SELECT COUNT(*) FROM user_skills WHERE user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'interactions', (SELECT COUNT(*) FROM interactions),
  (SELECT COUNT(*) FROM interactions WHERE interaction_id NOT IN (SELECT interaction_id FROM i))
UNION ALL SELECT 'device_commands', (SELECT COUNT(*) FROM device_commands),
  (SELECT COUNT(*) FROM device_commands
   WHERE device_id NOT IN (SELECT device_id FROM d) AND command_id NOT IN (SELECT command_id FROM c))
UNION ALL SELECT 'skill_usage', (SELECT COUNT(*) FROM skill_usage),
  (SELECT COUNT(*) FROM skill_usage WHERE interaction_id NOT IN (SELECT interaction_id FROM i))
"""

RETIRE_SKILLS_SQL = """
WITH s AS (SELECT DISTINCT skill_id FROM skills WHERE skill_id % 10 = 0)
SELECT 'skills' AS table_name, skill_id AS id1, CAST(NULL AS BIGINT) AS id2, 'delete' AS action FROM s
UNION ALL SELECT DISTINCT 'user_skills', user_id, skill_id, 'delete' FROM user_skills WHERE skill_id IN (SELECT skill_id FROM s)
UNION ALL SELECT DISTINCT 'skill_usage', skill_id, interaction_id, 'delete' FROM skill_usage WHERE skill_id IN (SELECT skill_id FROM s)
UNION ALL SELECT DISTINCT 'interactions', interaction_id, skill_id, 'set_null' FROM interactions
  WHERE skill_id IN (SELECT skill_id FROM s)
"""
