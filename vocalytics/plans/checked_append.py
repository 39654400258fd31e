"""Takes new activity into stored tables after checking it against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalytics.operators.constraints import cut_to_limits, over_limit
from vocalytics.schema import LOAD_ORDER, TableSpec, spec
from vocalytics.sources.bucketed import BucketedTables
from vocalytics.sources.tables import cut_lineage, new_folder, table_path, write_table


def beside_stored(rows: DataFrame, table: TableSpec, stored: DataFrame) -> DataFrame:
    """``rows`` with the stored row of their key as ``_stored``, or null. Repeated
    stored rows count once. Only ``rows`` have to move."""
    key = table.primary_key[0]
    same = stored.select(key, F.struct(*table.column_names).alias("_stored")).distinct()
    return rows.join(same, key, "left")


def judged_rows(batch: DataFrame, table: TableSpec, stored: DataFrame, parents: dict[str, list[DataFrame]]) -> DataFrame:
    """Distinct rows of ``batch`` with their ``outcome``: the first that applies of
    'repeated' (a stored row is equal), 'primary_key' (another row, stored or in the
    batch, has its key), 'length', 'foreign_key' and 'accepted'.

    ``parents`` has the rows that count as targets of references, by table. The batch
    is joined to ``stored`` by the key alone.
    """
    (key,), names = table.primary_key, table.column_names
    rows = cut_to_limits(batch.select(*names, *(over_limit(c, n).alias(f"_{c}") for c, n in table.lengths.items())), table).distinct()
    twice = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = beside_stored(rows.join(twice, key), table, stored)
    equal = F.col("_stored").isNotNull() & F.struct(*names).eqNullSafe(F.col("_stored"))
    long = reduce(lambda a, b: a | b, (F.coalesce(F.col(f"_{c}"), F.lit(False)) for c in table.lengths), F.lit(False))
    lost = F.lit(False)
    rows = cut_lineage(rows)
    for i, fk in enumerate(table.foreign_keys):
        # Distinct values first: many rows may have the same parent.
        asked = rows.where(F.col(fk.column).isNotNull()).select(F.col(fk.column).alias(fk.parent_column)).distinct()
        missing = reduce(lambda a, b: a.join(b, fk.parent_column, "left_anti"), parents[fk.parent], asked)
        missing = missing.select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(f"_lost{i}"))
        rows = rows.join(missing, fk.column, "left")
        lost |= F.col(f"_lost{i}").isNotNull()
    outcome = (
        F.when(equal, "repeated")
        .when(F.col("_stored").isNotNull() | (F.col("_n") > 1), "primary_key")
        .when(long, "length")
        .when(lost, "foreign_key")
        .otherwise("accepted")
    )
    return rows.select(*names, outcome.alias("outcome"))


def append_checked(tables: BucketedTables, batch: dict[str, DataFrame]) -> DataFrame:
    """Adds the rows of ``batch`` that keep the declared rules to the stored tables.

    Tables are judged parents first, so rows may refer to others accepted with them.
    All tables gain their rows at once; stored rows are neither judged nor moved, and
    a batch that comes again adds nothing. Refused rows are quarantined with the rule
    that failed. Returns the outcome of every row: ``table_name``, ``id``, ``outcome``.
    """
    spark, accepted, outcomes = tables.spark, {}, []
    quarantine = new_folder(spark, "refused-activity")
    for table in LOAD_ORDER:
        if table.name not in batch:
            continue
        parents = {}
        for fk in table.foreign_keys:
            parents[fk.parent] = [rows.select(fk.parent_column) for rows in (tables.read(fk.parent), accepted.get(fk.parent)) if rows is not None]
        rows = cut_lineage(judged_rows(batch[table.name], table, tables.read(table.name), parents))
        accepted[table.name] = rows.where("outcome = 'accepted'").select(*table.column_names)
        write_table(rows.where("outcome not in ('accepted', 'repeated')"), table_path(quarantine, table.name))
        outcomes.append(rows.select(F.lit(table.name).alias("table_name"), F.col(spec(table.name).primary_key[0]).alias("id"), "outcome"))
    tables.add(accepted)
    return reduce(DataFrame.unionByName, outcomes)
