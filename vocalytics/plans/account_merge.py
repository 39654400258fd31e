"""Repairs broken email uniqueness by merging accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.text import trim_lower
from vocalytics.schema import SPECS
from vocalytics.sources.tables import cut_lineage, new_folder, read_raw, table_path, write_table

OWNED = ("devices", "voice_commands", "interactions")


def merged_accounts(users: DataFrame) -> DataFrame:
    """``old_user_id`` and ``new_user_id`` of every account that another with the same
    email, whatever its case and outer white space, replaces. The smallest id stays."""
    emails = users.select("user_id", trim_lower("email").alias("email")).where("email != ''")
    first = emails.groupBy("email").agg(F.min("user_id").alias("new_user_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = emails.join(first, "email").where(F.col("user_id") != F.col("new_user_id"))
    return pairs.select(F.col("user_id").alias("old_user_id"), "new_user_id").distinct()


def merge_accounts(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Removes merged accounts and points what they own to the surviving ones.

    Writes the five tables to ``out``. Where several of the joined accounts have the
    same skill, the survivor's own row stays, or else the earliest one. Returns one
    row per key that was removed or pointed elsewhere.
    """
    merged = cut_lineage(merged_accounts(tables["users"]))

    def touched(name: str) -> DataFrame:
        keys = list(SPECS[name].primary_key)
        rows = tables[name].select(*dict.fromkeys([*keys, "user_id"])).join(merged, F.col("user_id") == F.col("old_user_id"))
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("long")
        return rows.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("id1"), second.alias("id2"), "old_user_id", "new_user_id")

    gone = merged.select(F.col("old_user_id").alias("user_id"))
    write_table(tables["users"].join(gone, "user_id", "left_anti").select(*SPECS["users"].column_names), table_path(out, "users"))
    for name in OWNED:
        rows = tables[name].join(merged, F.col("user_id") == F.col("old_user_id"), "left")
        rows = rows.withColumn("user_id", F.coalesce("new_user_id", "user_id"))
        write_table(rows.select(*SPECS[name].column_names), table_path(out, name))

    skills = tables["user_skills"]
    kept = skills.join(gone, "user_id", "left_anti")
    moved = skills.join(merged, F.col("user_id") == F.col("old_user_id")).groupBy(F.col("new_user_id").alias("user_id"), "skill_id")
    moved = moved.agg(F.min("date_enabled").alias("date_enabled")).join(kept, ["user_id", "skill_id"], "left_anti")
    write_table(kept.unionByName(moved).select(*SPECS["user_skills"].column_names), table_path(out, "user_skills"))
    return reduce(DataFrame.unionByName, [touched(name) for name in ("users", *OWNED, "user_skills")]).distinct()


def run_merge_accounts(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: read_raw(spark, root, name) for name in ("users", *OWNED, "user_skills")}
    return merge_accounts(tables, new_folder(spark, "merge_accounts"))


# --- the same result in plain SQL, for checking -------------------------------------

MERGE_ACCOUNTS_SQL = """
WITH e AS (SELECT user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM users),
m AS (
  SELECT user_id AS old_user_id, new_user_id
  FROM (SELECT user_id, min(user_id) OVER (PARTITION BY email) AS new_user_id FROM e WHERE email != '')
  WHERE user_id != new_user_id
)
SELECT 'users' AS table_name, old_user_id AS id1, CAST(NULL AS BIGINT) AS id2, old_user_id, new_user_id FROM m
UNION SELECT 'devices', device_id, NULL, old_user_id, new_user_id FROM devices JOIN m ON user_id = old_user_id
UNION SELECT 'voice_commands', command_id, NULL, old_user_id, new_user_id FROM voice_commands JOIN m ON user_id = old_user_id
UNION SELECT 'interactions', interaction_id, NULL, old_user_id, new_user_id FROM interactions JOIN m ON user_id = old_user_id
UNION SELECT 'user_skills', user_id, skill_id, old_user_id, new_user_id FROM user_skills JOIN m ON user_id = old_user_id
"""
