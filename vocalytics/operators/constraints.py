"""Declared-constraint checks that return the offending rows.

Each check is one or two aggregations: keys are counted first (a small
shuffle of key columns only) and full rows are read again only for the
keys that break a rule, with a join that adaptive execution broadcasts
when the offending set turns out small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalytics.schema import TableSpec


def duplicate_keys(df: DataFrame, key: list[str], include_null: bool = True) -> DataFrame:
    """Key values on two or more rows (and null-keyed groups), with
    ``row_count`` and ``distinct_rows`` (distinct full rows among them)."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    bad = counts.where((F.col("row_count") > 1) | (has_null if include_null else F.lit(False)))
    cols = df.columns
    # Distinct rows per offending key: only rows of those keys are reshuffled.
    on = reduce(lambda a, b: a & b, [df[k].eqNullSafe(bad[k]) for k in key])
    rows = df.join(bad.select(*[F.col(k) for k in key]), on, "left_semi")
    distinct_rows = (
        rows.groupBy(*cols).agg(F.lit(1).alias("_one"))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    on2 = reduce(lambda a, b: a & b, [bad[k].eqNullSafe(distinct_rows[k]) for k in key])
    return bad.join(distinct_rows, on2, "left").select(
        *[bad[k] for k in key], "row_count", F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows")
    )


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per duplicated or null key value of a one-column key."""
    (k,) = spec.primary_key
    return duplicate_keys(df.select(*spec.column_names), [k]).select(
        F.lit(spec.name).alias("table_name"),
        F.col(k).cast("long").alias("key_value"),
        "row_count",
        "distinct_rows",
    )


def check_composite_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per duplicated pair of a two-column key, or pair with a null part."""
    a, b = spec.primary_key
    return duplicate_keys(df.select(*spec.column_names), [a, b]).select(
        F.lit(spec.name).alias("table_name"),
        F.col(a).cast("long").alias("key1"),
        F.col(b).cast("long").alias("key2"),
        "row_count",
        "distinct_rows",
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values found on two or more rows; nulls never clash."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("user_count"))
        .where(F.col("user_count") > 1)
    )


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Null counts of every required column, also when zero (one scan)."""
    agg = df.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in spec.not_null]
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                    for c in spec.not_null
                ]
            )
        ).alias("r")
    ).select(F.lit(spec.name).alias("table_name"), "r.column_name", "r.null_rows")


def check_foreign_key(
    child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Referenced values that match no parent row, with the child rows
    holding each. Child rows are counted per value before the anti join."""
    refs = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.select(F.col(parent_column).alias("missing_id")).where(F.col("missing_id").isNotNull())
    return refs.join(keys, "missing_id", "left_anti").select(
        F.lit(child_name).alias("table_name"),
        F.lit(column).alias("fk_column"),
        F.col("missing_id").cast("long").alias("missing_id"),
        "child_rows",
    )


def over_limit(c: str, n: int) -> Column:
    """Longer than ``n`` characters even without trailing spaces: rejected."""
    return F.char_length(F.rtrim(F.col(c))) > F.lit(n)


def only_spaces_over(c: str, n: int) -> Column:
    """Longer than ``n`` only by trailing spaces: stored cut to ``n``."""
    return (F.char_length(F.col(c)) > F.lit(n)) & (F.char_length(F.rtrim(F.col(c))) <= F.lit(n))


def check_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per limited column: rows over the limit, and rows over it only by
    trailing spaces (one scan of the table)."""
    aggs = []
    for c, n in spec.lengths.items():
        aggs.append(F.count(F.when(over_limit(c, n), 1)).alias(f"o_{c}"))
        aggs.append(F.count(F.when(only_spaces_over(c, n), 1)).alias(f"t_{c}"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(n).cast("int").alias("max_chars"),
            F.col(f"o_{c}").cast("long").alias("over_rows"),
            F.col(f"t_{c}").cast("long").alias("trimmed_rows"),
        )
        for c, n in spec.lengths.items()
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(spec.name).alias("table_name"), "r.*"
    )


def cut_to_limits(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cuts values that exceed their limit only by trailing spaces."""
    return df.withColumns(
        {
            c: F.when(only_spaces_over(c, n), F.substring(F.col(c), 1, n)).otherwise(F.col(c))
            for c, n in spec.lengths.items()
        }
    )
