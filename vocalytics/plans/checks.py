"""Constraint reports over the raw tables, and whole-batch validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.operators import constraints as C
from vocalytics.schema import LOAD_ORDER, SPECS, TableSpec
from vocalytics.sources.tables import TableStore, new_folder, read_raw, write_table

ENTITY_TABLES = ("users", "skills", "devices", "voice_commands", "interactions")
LINK_TABLES = ("user_skills", "device_commands", "skill_usage")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([C.check_primary_key(tables[t], SPECS[t]) for t in ENTITY_TABLES])


def composite_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([C.check_composite_key(tables[t], SPECS[t]) for t in LINK_TABLES])


def unique_email_report(users: DataFrame) -> DataFrame:
    return C.check_unique(users, "email").select("email", F.col("user_count").cast("long"))


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([C.check_not_null(tables[s.name], s) for s in LOAD_ORDER])


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for s in LOAD_ORDER:
        for fk in s.foreign_keys:
            out.append(
                C.check_foreign_key(tables[s.name], s.name, fk.column, tables[fk.parent], fk.parent_column)
            )
    return _union(out).withColumnRenamed("table_name", "child_table")


LENGTH_TABLES = ("users", "devices", "voice_commands", "skills")


def length_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([C.check_length(tables[t], SPECS[t]) for t in LENGTH_TABLES])


# --- whole-batch validation ----------------------------------------------------------


def _keys(spec: TableSpec):
    k = spec.primary_key
    key1 = F.col(k[0]).cast("long").alias("key1")
    key2 = (F.col(k[1]) if len(k) > 1 else F.lit(None)).cast("long").alias("key2")
    return key1, key2


def _violation(df: DataFrame, spec: TableSpec, rule: str, column: str) -> DataFrame:
    key1, key2 = _keys(spec)
    return df.select(
        F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"), key1, key2,
        F.lit(column).alias("column_name"),
    )


def batch_violations(tables: dict[str, DataFrame], specs=LOAD_ORDER) -> DataFrame:
    """Every distinct violation of the declared constraints in a batch.

    The batch is valid exactly when the result is empty.
    """
    by_name = {s.name: s for s in specs}
    out = []
    for s in specs:
        df = tables[s.name]
        key = list(s.primary_key)
        nonnull_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        dup = (
            df.where(nonnull_key).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        )
        out.append(_violation(dup, s, "primary_key", ",".join(key)))
        # Row-level rules (not-null and length) share one scan of the table.
        row_rules = [
            F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
            for c in s.not_null
        ] + [
            F.when(C.over_limit(c, n), F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column_name")))
            for c, n in s.lengths.items()
        ]
        key1, key2 = _keys(s)
        out.append(
            df.select(key1, key2, F.explode(F.array_compact(F.array(*row_rules))).alias("v")).select(
                F.lit(s.name).alias("table_name"), "v.rule", "key1", "key2", "v.column_name"
            )
        )
        for c in s.unique:
            clash = C.check_unique(df, c).select(c)
            out.append(_violation(df.join(clash, c, "left_semi"), s, "unique", c))
        for fk in s.foreign_keys:
            parent_spec = by_name.get(fk.parent, SPECS[fk.parent])
            parent = tables[fk.parent].select(F.col(parent_spec.primary_key[0]).alias("_pk"))
            orphans = df.where(F.col(fk.column).isNotNull()).join(
                parent, F.col(fk.column) == F.col("_pk"), "left_anti"
            )
            out.append(_violation(orphans, s, "foreign_key", fk.column))
    return _union(out).distinct()


class InvalidBatch(ValueError):
    """Raised when a batch breaks a declared constraint; nothing is applied."""


def require_valid(tables: dict[str, DataFrame], specs=LOAD_ORDER) -> None:
    """Refuses the whole batch when any violation exists."""
    v = batch_violations(tables, specs)
    if not v.isEmpty():
        raise InvalidBatch(f"batch breaks {v.count()} constraint(s)")


def commit_batch(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Makes ``tables`` the current version of ``store`` if they break no
    declared constraint, else leaves the store as it is.

    Returns the violations, which are kept in the folder of the version
    either way.
    """
    version = store.new_version()
    violations = write_table(batch_violations(tables), store.path("violations", version))
    if violations.isEmpty():
        for name, table in tables.items():
            write_table(table, store.path(name, version))
        store.switch_to(version)
    return violations


def append_checked(tables: dict[str, DataFrame], table: str, batch: DataFrame, path: str) -> DataFrame:
    """Appends ``batch`` to the stored ``table`` at ``path`` all or nothing.

    The table with the batch added is checked against every declared rule
    of the table (its parents are taken from ``tables``); any violation
    that involves a key of the batch refuses the whole batch and nothing
    is written. Returns the stored table after the append.
    """
    from vocalytics.operators.keys import append_rows, conform

    spec = SPECS[table]
    rows = conform(batch, spec)
    combined = dict(tables)
    combined[table] = tables[table].select(*spec.column_names).unionByName(rows)
    key1, key2 = _keys(spec)
    batch_keys = rows.select(key1, key2).distinct()
    found = batch_violations(combined, (spec,))
    hits = found.join(
        batch_keys,
        found["key1"].eqNullSafe(batch_keys["key1"]) & found["key2"].eqNullSafe(batch_keys["key2"]),
        "left_semi",
    )
    if not hits.isEmpty():
        raise InvalidBatch(f"batch for {table} breaks {hits.count()} constraint(s)")
    return append_rows(rows, path, spec)


def update_checked(
    tables: dict[str, DataFrame], table: str, assignments: dict, where
) -> dict[str, DataFrame]:
    """Applies an update all or nothing.

    The update is refused when it adds any violation to the table or to
    the tables that reference it (for example by changing a key that
    child rows still use, since no reference has an update action).
    Violations the tables already had do not refuse it. Returns the
    tables with the updated one replaced.
    """
    from vocalytics.operators.mutations import update

    affected = (SPECS[table],) + tuple(s for s in LOAD_ORDER if any(fk.parent == table for fk in s.foreign_keys))
    after = dict(tables)
    after[table] = update(tables[table], assignments, where)
    needed = {s.name for s in affected} | {fk.parent for s in affected for fk in s.foreign_keys}
    if not needed <= set(after):
        raise KeyError(f"update of {table} needs tables {sorted(needed - set(after))}")
    new = batch_violations(after, affected).exceptAll(batch_violations(tables, affected))
    if not new.isEmpty():
        raise InvalidBatch(f"update of {table} adds {new.count()} violation(s)")
    return after


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def run_primary_key_report(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_report(_tables(spark, root, ENTITY_TABLES))


def run_composite_key_report(spark: SparkSession, root: str) -> DataFrame:
    return composite_key_report(_tables(spark, root, LINK_TABLES))


def run_unique_email_report(spark: SparkSession, root: str) -> DataFrame:
    return unique_email_report(read_raw(spark, root, "users"))


def run_not_null_report(spark: SparkSession, root: str) -> DataFrame:
    return not_null_report(_tables(spark, root, [s.name for s in LOAD_ORDER]))


def run_foreign_key_report(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_report(_tables(spark, root, [s.name for s in LOAD_ORDER]))


def run_length_report(spark: SparkSession, root: str) -> DataFrame:
    return length_report(_tables(spark, root, LENGTH_TABLES))


def run_batch_violations(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root, [s.name for s in LOAD_ORDER])
    return commit_batch(tables, TableStore(spark, new_folder(spark, "batches")))


def _duplicate_key_sql(tables, key_cols) -> str:
    parts = []
    for t in tables:
        sp = SPECS[t]
        keys = ", ".join(f"{k} AS {a}" for k, a in zip(sp.primary_key, key_cols))
        parts.append(
            f"SELECT '{t}' AS table_name, {keys}, COUNT(*) AS c FROM {t} "
            f"GROUP BY {', '.join(sp.column_names)}"
        )
    nulls = " OR ".join(f"{a} IS NULL" for a in key_cols)
    return (
        f"SELECT table_name, {', '.join(key_cols)}, SUM(c) AS row_count, COUNT(*) AS distinct_rows "
        f"FROM ({' UNION ALL '.join(parts)}) GROUP BY table_name, {', '.join(key_cols)} "
        f"HAVING SUM(c) > 1 OR {nulls}"
    )


PRIMARY_KEY_REPORT_SQL = _duplicate_key_sql(ENTITY_TABLES, ["key_value"])

COMPOSITE_KEY_REPORT_SQL = _duplicate_key_sql(LINK_TABLES, ["key1", "key2"])

UNIQUE_EMAIL_SQL = """
SELECT email, COUNT(*) AS user_count FROM users
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

NOT_NULL_REPORT_SQL = """
SELECT 'users' AS table_name, 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM users
UNION ALL SELECT 'skills', 'skill_id', COUNT(*) FILTER (WHERE skill_id IS NULL) FROM skills
UNION ALL SELECT 'devices', 'device_id', COUNT(*) FILTER (WHERE device_id IS NULL) FROM devices
UNION ALL SELECT 'devices', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM devices
UNION ALL SELECT 'voice_commands', 'command_id', COUNT(*) FILTER (WHERE command_id IS NULL) FROM voice_commands
UNION ALL SELECT 'voice_commands', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM voice_commands
UNION ALL SELECT 'interactions', 'interaction_id', COUNT(*) FILTER (WHERE interaction_id IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'command_id', COUNT(*) FILTER (WHERE command_id IS NULL) FROM interactions
UNION ALL SELECT 'user_skills', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM user_skills
UNION ALL SELECT 'user_skills', 'skill_id', COUNT(*) FILTER (WHERE skill_id IS NULL) FROM user_skills
UNION ALL SELECT 'device_commands', 'device_id', COUNT(*) FILTER (WHERE device_id IS NULL) FROM device_commands
UNION ALL SELECT 'device_commands', 'command_id', COUNT(*) FILTER (WHERE command_id IS NULL) FROM device_commands
UNION ALL SELECT 'skill_usage', 'skill_id', COUNT(*) FILTER (WHERE skill_id IS NULL) FROM skill_usage
UNION ALL SELECT 'skill_usage', 'interaction_id', COUNT(*) FILTER (WHERE interaction_id IS NULL) FROM skill_usage
"""

FOREIGN_KEY_REPORT_SQL = """
SELECT 'devices' AS child_table, 'user_id' AS fk_column, user_id AS missing_id, COUNT(*) AS child_rows
FROM devices WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'voice_commands', 'user_id', user_id, COUNT(*) FROM voice_commands
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'interactions', 'user_id', user_id, COUNT(*) FROM interactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'interactions', 'command_id', command_id, COUNT(*) FROM interactions
WHERE command_id IS NOT NULL AND command_id NOT IN (SELECT command_id FROM voice_commands WHERE command_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'interactions', 'skill_id', skill_id, COUNT(*) FROM interactions
WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM skills WHERE skill_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'user_skills', 'user_id', user_id, COUNT(*) FROM user_skills
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'user_skills', 'skill_id', skill_id, COUNT(*) FROM user_skills
WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM skills WHERE skill_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'device_commands', 'device_id', device_id, COUNT(*) FROM device_commands
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'device_commands', 'command_id', command_id, COUNT(*) FROM device_commands
WHERE command_id IS NOT NULL AND command_id NOT IN (SELECT command_id FROM voice_commands WHERE command_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'skill_usage', 'skill_id', skill_id, COUNT(*) FROM skill_usage
WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM skills WHERE skill_id IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'skill_usage', 'interaction_id', interaction_id, COUNT(*) FROM skill_usage
WHERE interaction_id IS NOT NULL AND interaction_id NOT IN (SELECT interaction_id FROM interactions WHERE interaction_id IS NOT NULL) GROUP BY 3
"""


def _key_sql(spec: TableSpec) -> str:
    k = spec.primary_key
    return f"{k[0]} AS key1, " + (f"{k[1]} AS key2" if len(k) > 1 else "CAST(NULL AS BIGINT) AS key2")


def _violations_sql() -> str:
    parts = []
    for s in LOAD_ORDER:
        key = _key_sql(s)
        nonnull = " AND ".join(f"{c} IS NOT NULL" for c in s.primary_key)
        parts.append(
            f"SELECT '{s.name}' AS table_name, 'primary_key' AS rule, {key}, '{','.join(s.primary_key)}' AS column_name "
            f"FROM {s.name} WHERE {nonnull} GROUP BY {', '.join(s.primary_key)} HAVING COUNT(*) > 1"
        )
        for c in s.not_null:
            parts.append(f"SELECT '{s.name}', 'not_null', {key}, '{c}' FROM {s.name} WHERE {c} IS NULL")
        for c in s.unique:
            parts.append(
                f"SELECT '{s.name}', 'unique', {key}, '{c}' FROM {s.name} WHERE {c} IN "
                f"(SELECT {c} FROM {s.name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
            )
        for fk in s.foreign_keys:
            parts.append(
                f"SELECT '{s.name}', 'foreign_key', {key}, '{fk.column}' FROM {s.name} WHERE {fk.column} IS NOT NULL "
                f"AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
            )
        for c, n in s.lengths.items():
            parts.append(f"SELECT '{s.name}', 'length', {key}, '{c}' FROM {s.name} WHERE length(rtrim({c}, ' ')) > {n}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


BATCH_VIOLATIONS_SQL = _violations_sql()


def _length_sql() -> str:
    parts = []
    for t in LENGTH_TABLES:
        for c, n in SPECS[t].lengths.items():
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_chars, "
                f"COUNT(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS over_rows, "
                f"COUNT(*) FILTER (WHERE length({c}) > {n} AND length(rtrim({c}, ' ')) <= {n}) AS trimmed_rows FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


LENGTH_REPORT_SQL = _length_sql()
