"""Bulk loads under the declared constraints, and the full refresh.

A load collapses identical repeated rows, cuts values that are too long
only by trailing spaces, and judges every rule on all collapsed rows: key
uniqueness, required columns, unique columns, references to the rows the
parent load accepted, and text limits. A row failing any rule is
quarantined with the rules it failed; the rest are written to a new
folder with the declared column order and types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalytics.operators.constraints import cut_to_limits, over_limit
from vocalytics.schema import AUDIT_TABLES, LOAD_ORDER, SPECS, TableSpec
from vocalytics.sources.tables import (
    TableStore,
    empty_table,
    new_folder,
    read_raw,
    table_path,
    write_table,
)

RULES = ("length", "not_null", "primary_key", "unique", "foreign_key")


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _flag_join(df: DataFrame, keys: DataFrame, left: list[str], right: list[str], flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether the row's ``left`` columns match a row of ``keys``."""
    k = keys.select(*[F.col(r).alias(f"_fk{i}") for i, r in enumerate(right)]).distinct()
    k = k.withColumn(flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [df[c] == k[f"_fk{i}"] for i, c in enumerate(left)])
    return df.join(k, cond, "left").drop(*[f"_fk{i}" for i in range(len(right))]).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def judge(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Collapsed rows of ``raw`` with the cut applied and ``rules``: the
    names of the rules each row breaks (empty when it loads).

    Whole rows move once, to the others of their key. References are checked on
    their own column, and rows are joined only with the few that lead nowhere.
    """
    spark, cols, pk = raw.sparkSession, spec.column_names, list(spec.primary_key)
    rows = raw.select(*cols).repartition(*pk).distinct()
    rows = rows.withColumn(
        "_length", _any([F.coalesce(over_limit(c, n), F.lit(False)) for c, n in spec.lengths.items()])
    )
    rows = cut_to_limits(rows, spec)
    rows = rows.withColumn("_not_null", _any([F.col(c).isNull() for c in spec.not_null]))
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in pk])
    rows = rows.withColumn("_primary_key", keyed & (F.count(F.lit(1)).over(Window.partitionBy(*pk)) > 1))
    unique_flags = []
    if spec.unique:
        rows = write_table(rows, new_folder(spark, "collapsed_rows"))
    for i, c in enumerate(spec.unique):
        clash = rows.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        rows = _flag_join(rows, write_table(clash.select(c), new_folder(spark, "clashes")), [c], [c], f"_unique{i}")
        unique_flags.append(F.col(f"_unique{i}"))
    fk_flags = []
    for i, fk in enumerate(spec.foreign_keys):
        known = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        used = raw.select(fk.column).where(F.col(fk.column).isNotNull()).distinct()
        # Stored, their size is known, and Spark sends them to the rows and not the rows to them.
        unknown = write_table(used.join(known, fk.column, "left_anti"), new_folder(spark, "unknown_references"))
        rows = _flag_join(rows, unknown, [fk.column], [fk.column], f"_ref{i}")
        fk_flags.append(F.col(f"_ref{i}"))
    checks = {
        "length": F.col("_length"),
        "not_null": F.col("_not_null"),
        "primary_key": F.col("_primary_key"),
        "unique": _any(unique_flags),
        "foreign_key": _any(fk_flags),
    }
    rules = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return rows.select(*cols, rules.alias("rules"))


def load(
    raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], out: str, stats: dict | None = None
) -> tuple[DataFrame, DataFrame]:
    """Loads ``raw`` into ``<out>/<table>.parquet``; rejected rows go to
    ``<out>/quarantine/<table>.parquet``. Returns both, read back; when
    ``stats`` is given it receives the distinct, loaded and quarantined
    row counts from one aggregate over the judged rows."""
    judged = write_table(judge(raw, spec, parents), new_folder(raw.sparkSession, "judged_rows"))
    if stats is not None:
        r = judged.agg(
            F.count(F.lit(1)).alias("distinct"),
            F.count(F.when(F.size("rules") == 0, 1)).alias("loaded"),
        ).first()
        stats.update(distinct=r["distinct"], loaded=r["loaded"], quarantined=r["distinct"] - r["loaded"])
    cols = spec.column_names
    loaded = write_table(
        judged.where(F.size("rules") == 0).select(*[F.col(c).cast(t) for c, t in spec.columns]),
        table_path(out, spec.name),
    )
    quarantined = write_table(
        judged.where(F.size("rules") > 0).select(
            F.lit(spec.name).alias("table_name"), F.col("rules")[0].alias("rule"), "rules", *cols
        ),
        table_path(f"{out}/quarantine", spec.name),
    )
    return loaded, quarantined


def _ancestors(name: str) -> set[str]:
    out = set()
    for fk in SPECS[name].foreign_keys:
        out.add(fk.parent)
        out |= _ancestors(fk.parent)
    return out


def load_with_parents(spark: SparkSession, root: str, table: str, out: str) -> dict[str, DataFrame]:
    """Loads ``table`` and, first, every table it references, parents first."""
    need = _ancestors(table) | {table}
    loaded: dict[str, DataFrame] = {}
    for s in LOAD_ORDER:
        if s.name in need:
            loaded[s.name], _ = load(read_raw(spark, root, s), s, loaded, out)
    return loaded


def reload_tables(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Full refresh of all eight tables into a new version of ``store_root``.

    Tables are loaded parents first, so a child whose parent was rejected
    is rejected too; empty audit tables are created; readers are switched
    to the new version only after every table is written. Returns one
    report row per table.
    """
    store = TableStore(spark, store_root)
    version = store.new_version()
    out = f"{store.root}/{version}"
    loaded: dict[str, DataFrame] = {}
    report = []
    for s in LOAD_ORDER:
        raw = read_raw(spark, root, s)
        stats: dict = {}
        loaded[s.name], _ = load(raw, s, loaded, out, stats)
        read = raw.count()
        report.append((s.name, read, stats["loaded"], read - stats["distinct"], stats["quarantined"]))
    for s in AUDIT_TABLES:
        empty_table(spark, s).write.parquet(table_path(out, s.name))
    store.switch_to(version)
    return spark.createDataFrame(
        report,
        "table_name string, rows_read bigint, rows_loaded bigint, rows_repeated bigint, rows_quarantined bigint",
    )


def run_reload_tables(spark: SparkSession, root: str) -> DataFrame:
    return reload_tables(spark, root, new_folder(spark, "tables"))


def _run_load(table: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return load_with_parents(spark, root, table, new_folder(spark, f"load_{table}"))[table]

    run.__name__ = f"run_load_{table}"
    run.__doc__ = f"Loads raw {table} (and the tables it references) into a new folder."
    return run


LOADED_TABLES = tuple(s.name for s in LOAD_ORDER)

run_load_users = _run_load("users")
run_load_skills = _run_load("skills")
run_load_devices = _run_load("devices")
run_load_voice_commands = _run_load("voice_commands")
run_load_interactions = _run_load("interactions")
run_load_user_skills = _run_load("user_skills")
run_load_device_commands = _run_load("device_commands")
run_load_skill_usage = _run_load("skill_usage")


# --- the same results in plain SQL, for checking ------------------------------------


def load_ctes(upto: str) -> str:
    """One CTE ``<table>_ok`` of loaded rows per table, parents first."""
    ctes = []
    for s in LOAD_ORDER:
        cols = s.column_names
        cut = ", ".join(
            f"CASE WHEN length({c}) > {s.lengths[c]} AND length(rtrim({c}, ' ')) <= {s.lengths[c]} "
            f"THEN substr({c}, 1, {s.lengths[c]}) ELSE {c} END AS {c}" if c in s.lengths else c
            for c in cols
        )
        too_long = " OR ".join(f"coalesce(length(rtrim({c}, ' ')) > {n}, false)" for c, n in s.lengths.items()) or "false"
        pk = ", ".join(s.primary_key)
        uniq = [f"(SELECT COUNT(*) FROM {s.name}_c y WHERE y.{c} = x.{c}) <= 1" for c in s.unique]
        refs = [
            f"(x.{fk.column} IS NULL OR x.{fk.column} IN (SELECT {fk.parent_column} FROM {fk.parent}_ok))"
            for fk in s.foreign_keys
        ]
        ctes.append(f"{s.name}_c AS (SELECT {cut}, {too_long} AS _too_long FROM (SELECT DISTINCT * FROM {s.name}))")
        window_ok = " AND ".join(
            ["NOT _too_long"] + [f"{c} IS NOT NULL" for c in s.not_null] + [f"COUNT(*) OVER (PARTITION BY {pk}) = 1"]
        )
        ctes.append(f"{s.name}_w AS (SELECT *, {window_ok} AS _ok FROM {s.name}_c)")
        extra = " AND ".join(["x._ok"] + uniq + refs)
        ctes.append(f"{s.name}_ok AS (SELECT {', '.join(cols)} FROM {s.name}_w x WHERE {extra})")
        if s.name == upto:
            break
    return "WITH " + ",\n".join(ctes)


def load_sql(table: str) -> str:
    return load_ctes(table) + f"\nSELECT * FROM {table}_ok"


RELOAD_REPORT_SQL = load_ctes("skill_usage") + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, (SELECT COUNT(*) FROM {s.name}) AS rows_read, "
    f"(SELECT COUNT(*) FROM {s.name}_ok) AS rows_loaded, "
    f"(SELECT COUNT(*) FROM {s.name}) - (SELECT COUNT(*) FROM {s.name}_c) AS rows_repeated, "
    f"(SELECT COUNT(*) FROM {s.name}_c) - (SELECT COUNT(*) FROM {s.name}_ok) AS rows_quarantined"
    for s in LOAD_ORDER
)
