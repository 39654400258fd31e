"""Cuts documents into shards of nearly equal bytes.

Equal texts form one atomic group. Groups are ordered by a digest of the text,
and shards are contiguous ranges of that order. The smallest capacity that lets
them all fit is found by binary search, filling shards greedily to check each.

The driver sees the order as cells, ranges of digests with their bytes. Cells in
which a cut might fall are split into finer ones until the capacity is exact, so
it holds some ten thousand sums however many documents there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalytics.llm.numbering import numbered
from vocalytics.sources.tables import new_folder, write_table

#: Bytes that a document takes besides its text.
OVERHEAD = 16
KEY_BITS, FIRST_BITS, MORE_BITS = 60, 13, 4


@dataclass
class Cells:
    """Ranges of keys in order; ``low`` and ``high`` are their smallest and
    largest keys, equal where a cell is a single group."""

    low: np.ndarray
    high: np.ndarray
    bits: np.ndarray
    size: np.ndarray


def text_key(text: Column) -> Column:
    """The first 60 bits of the text's digest; null counts as empty."""
    return F.conv(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 15), 16, 10).cast("long")


def _collect(groups: DataFrame, bits: int) -> Cells:
    cell = F.shiftright("key", KEY_BITS - bits)
    rows = groups.groupBy(cell.alias("cell")).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    table = np.array(sorted((r[1], r[2], bits, r[3]) for r in rows), np.int64).reshape(-1, 4)
    return Cells(*(table[:, k] for k in range(4)))


def _fill(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Bytes before each cut if shards take whole cells up to ``capacity``."""
    cuts = [0]
    for _ in range(shards):
        at = int(np.searchsorted(ends, cuts[-1] + capacity, "right"))
        cuts.append(int(ends[at - 1]) if at else 0)
    return np.array(cuts[1:])


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity of contiguous shards that hold all of ``sizes``."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _open_cells(cells: Cells, capacity: int, shards: int) -> np.ndarray:
    """Cells of several groups that may hold a cut of a smaller capacity."""
    several = cells.low < cells.high
    ends = np.cumsum(cells.size)
    single = cells.size[~several]
    least = max(-(-int(ends[-1]) // shards), int(single.max()) if len(single) else 0)
    large = several & (cells.size > least)
    if large.any() or capacity == least:
        return large & (capacity > least)
    near = np.zeros(len(ends), bool)
    for i, start in enumerate(_fill(ends, least, shards - 1)):
        near |= (ends > start) & (ends - cells.size < (i + 1) * capacity)
    return several & near


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """Smallest keys of all shards but the first. ``groups`` has ``key`` and
    ``size``, and may have several rows per key."""
    cells = _collect(groups, FIRST_BITS)
    if not len(cells.size):
        return []
    while True:
        capacity = smallest_capacity(cells.size, shards)
        split = _open_cells(cells, capacity, shards)
        if not split.any():
            return _balanced_cuts(cells, capacity, shards)
        parts = [Cells(*(getattr(cells, f)[~split] for f in ("low", "high", "bits", "size")))]
        for bits in np.unique(cells.bits[split]).tolist():
            own = (cells.low[split & (cells.bits == bits)] >> (KEY_BITS - bits)).tolist()
            chosen = groups.sparkSession.createDataFrame([(c,) for c in own], "cell long")
            inside = groups.withColumn("cell", F.shiftright("key", KEY_BITS - bits)).join(F.broadcast(chosen), "cell", "left_semi")
            parts.append(_collect(inside, min(KEY_BITS, bits + MORE_BITS)))
        order = np.argsort(np.concatenate([p.low for p in parts]))
        cells = Cells(*(np.concatenate([getattr(p, f) for p in parts])[order] for f in ("low", "high", "bits", "size")))


def _balanced_cuts(cells: Cells, capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity``, each as near to an equal share of what is left
    as lets the rest fit, so that the last shards don't stay empty."""
    ends = np.concatenate([[0], np.cumsum(cells.size)])
    total = int(ends[-1])
    latest = total - np.concatenate([_fill(np.cumsum(cells.size[::-1]), capacity, shards - 1)[::-1], [0]])
    cut, bounds = 0, []
    for i in range(shards - 1):
        wanted = ends[cut] + (total - ends[cut]) / (shards - i)
        first = int(np.searchsorted(ends, latest[i], "left"))
        last = int(np.searchsorted(ends, ends[cut] + capacity, "right")) - 1
        near = int(np.searchsorted(ends, wanted, "left"))
        if near > 0 and near < len(ends) and wanted - ends[near - 1] < ends[near] - wanted:
            near -= 1
        cut = min(max(near, first, cut), last)
        bounds.append(int(cells.low[cut]) if cut < len(cells.low) else 1 << KEY_BITS)
    return bounds


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Adds ``size``, ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    A document's size is its UTF-8 bytes plus ``OVERHEAD``; a null text has no
    bytes and goes with the empty ones. Equal texts share a shard, so a group of
    copies larger than an equal share makes its shard that much larger. Repeated
    rows take a slot each. Other columns stay, but for those three names. No rows
    give no rows.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")
    docs = docs.drop("size", "shard", "slot")
    groups = docs.select(text_key(F.col("text")).alias("key"), size.alias("size"))
    groups = write_table(groups.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), new_folder(docs.sparkSession, "text-groups"))
    bounds = shard_bounds(groups, shards)
    rows = groups.agg(F.sum("n")).first()[0] or 0
    # The digest is the argument of a lambda, so that it is computed once.
    before = F.transform(F.array(text_key(F.col("text"))), lambda key: F.size(F.filter(F.lit(bounds), lambda b: b <= key)))
    placed = docs.withColumns({"size": size, "shard": before[0] if bounds else F.lit(0)})
    return numbered(placed, "shard", ["doc_id", "size"], rows, "slot")
