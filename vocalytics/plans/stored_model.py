"""Jobs on one stored model, each of which sees what the ones before it left.

Every function here is one step: it reads the current tables, writes what changes
and makes all of it current at once. Audit rows are added to the existing logs, with
ids that continue.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.functions.times import utc_now
from vocalytics.operators.constraints import cut_to_limits, over_limit
from vocalytics.operators.mutations import delete
from vocalytics.operators.scan import dense_number
from vocalytics.plans.business import models_by_location
from vocalytics.plans.change_logs import (
    DEVICE_VALUE_COLUMNS,
    USER_VALUE_COLUMNS,
    apply_device_changes,
    apply_user_changes,
    clean_changes,
    device_audit_rows,
    screen_change_logs,
    user_audit_rows,
)
from vocalytics.plans.loading import load, load_ctes
from vocalytics.plans.maintenance import delete_devices_by_name, touch_devices
from vocalytics.schema import DEVICES, LOAD_ORDER, SEQUENCE_START, SPECS, USERS, TableSpec
from vocalytics.sources.model import MODEL_TABLES, Snapshot, StoredModel
from vocalytics.sources.tables import cut_lineage, new_folder, read_raw, table_path, write_table


def adopt_tables(model: StoredModel, root: str, names: Iterable[str]) -> Snapshot:
    """Makes raw tables of ``root`` the stored ones, unchecked and without a copy."""
    step = model.step()
    for name in names:
        step.adopt(name, table_path(root, name))
    return step.commit()


def load_tables(model: StoredModel, root: str) -> Snapshot:
    """Replaces all data tables by the raw ones of ``root`` that keep the declared
    constraints, and empties the audit logs. Rejected rows are quarantined."""
    step, loaded = model.step(), {}
    for s in LOAD_ORDER:
        load(read_raw(model.spark, root, s), s, loaded, step.folder)
        loaded[s.name] = step.replace(s.name)
    for name in set(MODEL_TABLES) - set(loaded):
        step.clear(name)
    return step.commit()


def delete_devices(model: StoredModel, name: str) -> Snapshot:
    """Deletes the devices of this name and their links to commands."""
    step = model.step()
    delete_devices_by_name(step.before.read("devices"), step.before.read("device_commands"), name, step.folder)
    step.replace("devices")
    step.replace("device_commands")
    return step.commit()


def set_last_used(model: StoredModel, name: str, ts: dt.datetime, now: dt.datetime | None = None) -> Snapshot:
    """Sets ``last_used`` of the devices of this name, and logs each change."""
    step = model.step()
    first = step.before.next_id("device_usage_audit")
    touch_devices(step.before.read("devices"), name, ts, now or utc_now(), step.folder, first)
    step.replace("devices")
    step.append("device_usage_audit")
    return step.commit()


def apply_change_logs(
    model: StoredModel, user_changes: DataFrame | None = None, device_changes: DataFrame | None = None
) -> Snapshot:
    """Applies one or both change logs in arrival order, and logs each change."""
    step = model.step()
    if user_changes is not None:
        users = step.before.read("users")
        step.append("user_audit_log", user_audit_rows(users, user_changes, step.before.next_id("user_audit_log")))
        step.replace("users", apply_user_changes(users, user_changes))
    if device_changes is not None:
        devices = step.before.read("devices")
        step.append("device_usage_audit", device_audit_rows(devices, device_changes, step.before.next_id("device_usage_audit")))
        step.replace("devices", apply_device_changes(devices, device_changes))
    return step.commit()


def remove_users(model: StoredModel) -> Snapshot:
    """Removes all accounts and what depends on them. Tables that lose nothing keep
    their files, and keys go on after the largest ever given out."""
    step = model.step()
    deleted = delete({s.name: step.before.read(s.name) for s in LOAD_ORDER}, "users", F.lit(True), LOAD_ORDER)
    for name in deleted.changed:
        step.replace(name, deleted.tables[name])
    return step.commit()


def remove_all(model: StoredModel) -> Snapshot:
    """Empties every table. Keys go on after the largest ever given out."""
    step = model.step()
    for name in MODEL_TABLES:
        step.clear(name)
    return step.commit()


def insert_users(model: StoredModel, users: DataFrame) -> Snapshot:
    """Adds accounts under new ids, in the order of the ``user_id`` they come with."""
    step = model.step()
    old = users.withColumnRenamed("user_id", "_order")
    step.append("users", dense_number(old, ["_order"], "user_id", step.before.next_id("users")))
    return step.commit()


def _model_of(spark: SparkSession, root: str, *names: str) -> StoredModel:
    model = StoredModel(spark, new_folder(spark, "model"))
    adopt_tables(model, root, names)
    return model


def _apply_user_log(spark: SparkSession, root: str) -> Snapshot:
    return apply_change_logs(_model_of(spark, root, "users"), user_changes=read_raw(spark, root, "user_changes"))


def _apply_device_log(spark: SparkSession, root: str) -> Snapshot:
    return apply_change_logs(_model_of(spark, root, "devices"), device_changes=read_raw(spark, root, "device_changes"))


def run_apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """The accounts after all changes, which are logged in the same step."""
    return _apply_user_log(spark, root).read("users")


def run_apply_device_changes(spark: SparkSession, root: str) -> DataFrame:
    """The devices after all changes, which are logged in the same step."""
    return _apply_device_log(spark, root).read("devices")


def run_user_audit(spark: SparkSession, root: str) -> DataFrame:
    """The log of account updates after all changes were applied."""
    return _apply_user_log(spark, root).read("user_audit_log")


def run_device_audit(spark: SparkSession, root: str) -> DataFrame:
    """The log of device use after all changes were applied."""
    return _apply_device_log(spark, root).read("device_usage_audit")


def run_screen_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """The changes that break a rule. They are quarantined, and the others applied."""
    users, devices, user_changes, device_changes = (
        read_raw(spark, root, t) for t in ("users", "devices", "user_changes", "device_changes")
    )
    out = new_folder(spark, "screen_change_logs")
    flagged = write_table(screen_change_logs(user_changes, device_changes, users, devices), table_path(out, "quarantine"))
    clean = (
        clean_changes(user_changes, "user_changes", users, "user_id", USER_VALUE_COLUMNS),
        clean_changes(device_changes, "device_changes", devices, "device_id", DEVICE_VALUE_COLUMNS),
    )
    passed = (write_table(rows, table_path(out, name)) for name, rows in zip(("user_changes", "device_changes"), clean, strict=True))
    apply_change_logs(_model_of(spark, root, "users", "devices"), *passed)
    return flagged


def run_touch_device(
    spark: SparkSession,
    root: str,
    name: str = "Bedroom Display",
    ts: dt.datetime = dt.datetime(2026, 12, 2),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Marks the devices of this name as used at ``ts`` and returns the log of it."""
    return set_last_used(_model_of(spark, root, "devices"), name, ts, now).read("device_usage_audit")


def run_delete_all(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table before and after all accounts are removed."""
    names = [s.name for s in LOAD_ORDER]
    model = _model_of(spark, root, *names)
    before, after = model.snapshot(), remove_users(model)
    rows = [(n, before.tables[n].row_count, after.tables[n].row_count) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def run_script(spark: SparkSession, root: str) -> DataFrame:
    """Loads the raw tables, deletes the discontinued kitchen speakers, marks bedroom
    displays as used, applies the change logs, wipes all tables and inserts the
    accounts again. Returns each table's rows and next key after every step.

    Devices per city and model are written after the third step.
    """
    model = StoredModel(spark, new_folder(spark, "model"))
    loaded = load_tables(model, root)
    deleted = delete_devices(model, "Kitchen Speaker")
    touched = set_last_used(model, "Bedroom Display", dt.datetime(2026, 12, 2))
    write_table(models_by_location(touched.read("devices"), touched.read("users")), new_folder(spark, "models_by_location"))
    changed = apply_change_logs(model, *(read_raw(spark, root, t) for t in ("user_changes", "device_changes")))
    steps = [loaded, deleted, touched, changed, remove_all(model), insert_users(model, loaded.read("users"))]
    rows = [(k, n, s.tables[n].row_count, s.next_id(n)) for k, s in enumerate(steps, 1) for n in MODEL_TABLES]
    return spark.createDataFrame(rows, "step int, table_name string, row_count bigint, next_id bigint")


def _too_long(table: TableSpec) -> Column:
    return F.greatest(*(F.coalesce(over_limit(c, n), F.lit(False)) for c, n in table.lengths.items()))


def register_accounts(model: StoredModel, accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Inserts new accounts with their devices, each account whole or not at all.

    ``accounts`` and ``devices`` have the columns of the tables; their ids only tie
    devices to accounts and fix the order. Columns that are absent become null.
    Accounts come by ``user_id``, their devices by ``device_id``. An account is
    refused if a text in it or in one of its devices is too long, or if a stored
    account or one accepted before it has its email. A refused account keeps no
    email from the next one. Devices of no account are refused.

    Accepted rows get the next keys, without gaps, and are added to the stored
    tables. Refused ones are written to the step's quarantine with the rule that
    failed. Returns a row per row of the feed, with its new ids or null.
    """
    step = model.step()
    accounts, devices = (
        rows.select(*(F.col(c).cast(t) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in table.columns))
        for rows, table in ((accounts, USERS), (devices, DEVICES))
    )
    people = cut_to_limits(accounts.withColumn("_long", _too_long(USERS)), USERS)
    things = cut_to_limits(devices.withColumn("_long", _too_long(DEVICES)), DEVICES)
    long_things = things.groupBy("user_id").agg(F.bool_or("_long").alias("_long_device"))
    people = people.join(long_things, "user_id", "left").withColumn("_long", F.col("_long") | F.coalesce("_long_device", F.lit(False)))

    # Only accounts that pass the other rules can take an email from those after them.
    taken = step.before.read("users").where("email is not null").select("email").distinct().withColumn("_taken", F.lit(True))
    first = people.where(~F.col("_long") & F.col("email").isNotNull()).groupBy("email").agg(F.min("user_id").alias("_first"))
    people = people.join(first, "email", "left").join(taken, "email", "left")
    twice = F.col("_taken").isNotNull() | (F.col("_first") != F.col("user_id"))
    rule = F.when(F.col("_long"), "length").when(F.col("email").isNotNull() & twice, "unique")
    people = cut_lineage(people.select(*USERS.column_names, rule.alias("rule")))

    accepted = people.where("rule is null").withColumnRenamed("user_id", "source_id")
    accepted = cut_lineage(dense_number(accepted, ["source_id"], "user_id", step.before.next_id("users")))
    step.append("users", accepted)
    new_ids = accepted.select(F.col("source_id").alias("_account"), F.col("user_id").alias("_new_user"))
    owners = people.select(F.col("user_id").alias("_account"), F.coalesce("rule", F.lit("")).alias("_rule"))
    things = things.join(owners, things["user_id"] == owners["_account"], "left").drop("_account")
    things = things.join(new_ids, things["user_id"] == new_ids["_account"], "left").drop("_account")
    things = cut_lineage(things.withColumn("rule", F.when(F.col("_rule").isNull(), "foreign_key").when(F.col("_rule") != "", F.col("_rule"))))
    owned = things.where("rule is null").withColumnRenamed("device_id", "source_id")
    owned = dense_number(owned, ["user_id", "source_id"], "device_id", step.before.next_id("devices"))
    owned = cut_lineage(owned.drop("user_id").withColumnRenamed("_new_user", "user_id"))
    step.append("devices", owned)
    for name, refused in (("users", people), ("devices", things)):
        write_table(refused.where("rule is not null").select("rule", *SPECS[name].column_names), table_path(f"{step.folder}/quarantine", name))
    step.commit()

    def report(name: str, new: DataFrame, refused: DataFrame) -> DataFrame:
        key = SPECS[name].primary_key[0]
        none = F.lit(None).cast("long")
        old = refused.where("rule is not null").select(F.lit(name), F.col(key), none, none)
        return new.select(F.lit(name), "source_id", key, "user_id").union(old)

    rows = report("users", accepted, people).union(report("devices", owned, things))
    return rows.toDF("table_name", "source_id", "new_id", "new_user_id")


def run_register_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Registers all raw accounts and devices in a new model."""
    model = StoredModel(spark, new_folder(spark, "model"))
    return register_accounts(model, read_raw(spark, root, USERS), read_raw(spark, root, DEVICES))


# --- the same results in plain SQL, for checking ------------------------------------


def _script_sql() -> str:
    numbered = {s.name: s.primary_key[0] for s in LOAD_ORDER if len(s.primary_key) == 1}
    starts = {n: SEQUENCE_START.get(n, 1) for n in numbered}

    def rows(step: int, counts: dict[str, str], logs: tuple[str, str], after_users: str = "0") -> list[str]:
        out = []
        for s in LOAD_ORDER:
            n, key = counts.get(s.name, "0"), numbered.get(s.name)
            last = f"(SELECT max({key}) + 1 FROM {s.name}_ok)" if key else "NULL"
            if key:
                last = f"coalesce({last} + {after_users if s.name == 'users' else '0'}, {starts[s.name]})"
            out.append(f"SELECT {step} AS step, '{s.name}' AS table_name, CAST({n} AS BIGINT) AS row_count, CAST({last} AS BIGINT) AS next_id")
        for name, n in zip(("user_audit_log", "device_usage_audit"), logs, strict=True):
            kept = "0" if step > 4 else n
            out.append(f"SELECT {step}, '{name}', CAST({kept} AS BIGINT), CAST(1 + {n} AS BIGINT)")
        return out

    all_rows = {s.name: f"(SELECT count(*) FROM {s.name}_ok)" for s in LOAD_ORDER}
    left = all_rows | {
        "devices": "(SELECT count(*) FROM left_devices)",
        "device_commands": "(SELECT count(*) FROM device_commands_ok WHERE device_id IN (SELECT device_id FROM left_devices))",
    }
    touched = "(SELECT count(*) FROM left_devices WHERE device_name = 'Bedroom Display')"
    users = "(SELECT count(DISTINCT change_id) FROM user_changes WHERE user_id IN (SELECT user_id FROM users_ok))"
    used = (
        f"({touched} + (SELECT count(DISTINCT change_id) FROM device_changes WHERE list_contains(assigned, 'last_used') "
        "AND device_id IN (SELECT device_id FROM left_devices)))"
    )
    steps = rows(1, all_rows, ("0", "0")) + rows(2, left, ("0", "0")) + rows(3, left, ("0", touched))
    steps += rows(4, left, (users, used)) + rows(5, {}, (users, used))
    steps += rows(6, {"users": all_rows["users"]}, (users, used), all_rows["users"])
    kept = "left_devices AS (SELECT * FROM devices_ok WHERE device_name IS DISTINCT FROM 'Kitchen Speaker')"
    return load_ctes("skill_usage") + ",\n" + kept + "\n" + "\nUNION ALL\n".join(steps)


SCRIPT_SQL = _script_sql()


def _cut_sql(table: TableSpec) -> str:
    return ", ".join(
        f"CASE WHEN length(rtrim({c}, ' ')) <= {table.lengths[c]} THEN substr({c}, 1, {table.lengths[c]}) ELSE {c} END AS {c}"
        if c in table.lengths
        else c
        for c in table.column_names
    )


def _long_sql(table: TableSpec) -> str:
    return " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in table.lengths.items())


REGISTER_ACCOUNTS_SQL = f"""
WITH u AS (SELECT *, {_long_sql(USERS)} AS bad FROM (SELECT {_cut_sql(USERS)} FROM users)),
d AS (SELECT *, {_long_sql(DEVICES)} AS bad FROM (SELECT {_cut_sql(DEVICES)} FROM devices)),
e AS (SELECT * FROM u WHERE NOT bad AND user_id NOT IN (SELECT user_id FROM d WHERE bad)),
a AS (
  SELECT user_id, 99 + row_number() OVER (ORDER BY user_id) AS new_user_id FROM e
  WHERE email IS NULL OR user_id = (SELECT min(f.user_id) FROM e f WHERE f.email = e.email)
),
o AS (SELECT device_id, 299 + row_number() OVER (ORDER BY d.user_id, device_id) AS new_id, new_user_id FROM d JOIN a USING (user_id))
SELECT 'users' AS table_name, users.user_id AS source_id, new_user_id AS new_id, new_user_id FROM users LEFT JOIN a USING (user_id)
UNION ALL SELECT 'devices', devices.device_id, new_id, new_user_id FROM devices LEFT JOIN o USING (device_id)
"""
