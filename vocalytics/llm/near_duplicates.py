"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's set holds its distinct word shingles. ``HASHES`` minimum
hashes, each cut to 16 bits, form its signature. Signatures are split into
chunks of ``CHUNK`` symbols. Two signatures that differ in fewer than twice
as many symbols as there are chunks have, by the pigeonhole principle, a
chunk with at most one difference; leaving out each symbol of a chunk in
turn enumerates these errors as join keys. At a similarity of 0.8 the
chance that no chunk has at most one error is about two in a million.

Keys only gather candidates. Documents that share one are linked to the
smallest id with that key, never to each other, which gives groups that hold
every pair worth comparing. Within a group every pair whose sizes allow the
similarity is compared on its full sets. A large group is cut into blocks of
bounded size, and each pair of blocks is a task of its own. Only links that
join two parts of a group leave the task, so no list of pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalytics.llm import texts as T
from vocalytics.plans.analytics import connected_components
from vocalytics.sources.tables import new_folder, write_table

HASHES, CHUNK = 50, 5
#: Shingles of the documents that one task compares with each other.
BLOCK_SHINGLES = 1_000_000
_FACTORS = np.random.default_rng(3).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FEATURES = pa.struct(
    [("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("keys", pa.list_(pa.int64()))]
)


def _chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each chunk and each symbol of it left out."""
    keys = []
    for chunk in range(HASHES // CHUNK):
        part = signatures[:, chunk * CHUNK : (chunk + 1) * CHUNK] * _FACTORS[:CHUNK]
        whole = part.sum(axis=1, dtype=np.uint64)
        keys += [T.mix(whole - part[:, left] + np.uint64(chunk * CHUNK + left + 1)) for left in range(CHUNK)]
    return np.stack(keys, axis=1)


def _features(texts: pa.Array, size: int) -> pa.Array:
    parts = []
    for data, offsets in T.slices(texts):
        sets, bounds = T.row_sets(*T.shingles(T.split_words(data, offsets), size))
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        keys = np.empty((0, HASHES), np.uint64)
        digests = np.zeros((2, len(n)), np.uint64)
        if len(full):
            at = bounds[:-1][full]
            lowest = np.stack([np.minimum.reduceat(sets * f, at) for f in _FACTORS], axis=1)
            keys = _chunk_keys(T.mix(lowest) & np.uint64(0xFFFF))
            digests[0, full] = np.add.reduceat(T.mix(sets + np.uint64(1)), at)
            digests[1, full] = np.add.reduceat(T.mix(sets ^ np.uint64(0x5555)), at)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.where(n > 0, HASHES, 0))]).astype(np.int32)),
            pa.array(keys.reshape(-1).view(np.int64)),
        )
        ints = [pa.array(x) for x in (n.astype(np.int64), digests[0].view(np.int64), digests[1].view(np.int64))]
        parts.append(pa.StructArray.from_arrays([*ints, lists], fields=list(_FEATURES)))
    return pa.concat_arrays(parts) if parts else pa.array([], _FEATURES)


def _links(ids: np.ndarray, blocks: np.ndarray, texts: pa.Array, size: int, percent: int) -> list[tuple[int, int]]:
    """Links that join the documents of one group into its components.

    Where ``blocks`` holds two values, only pairs across them are compared.
    """
    sets, bounds = [], [np.zeros(1, np.int64)]
    for data, offsets in T.slices(texts):
        values, ends = T.row_sets(*T.shingles(T.split_words(data, offsets), size))
        sets.append(values)
        bounds.append(ends[1:] + bounds[-1][-1])
    bounds = np.concatenate(bounds)
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    n = np.diff(bounds)
    order = np.argsort(n, kind="stable")
    n, ids, blocks = n[order], ids[order], blocks[order]
    starts = np.concatenate([[0], np.cumsum(n)])
    dense = dense[np.repeat(bounds[:-1][order] - starts[:-1], n) + np.arange(len(dense))]
    across = blocks.min() != blocks.max()
    present = np.zeros(int(dense.max()) + 1 if len(dense) else 1, bool)
    part, found = np.arange(len(n)), []
    for i in range(len(n) - 1):
        # Larger sets come later; from some size on none can be similar enough.
        end = int(np.searchsorted(n, 100 * n[i] // percent, "right"))
        if end <= i + 1 or (part[i + 1 : end] == part[i]).all():
            continue
        own = dense[starts[i] : starts[i + 1]]
        present[own] = True
        common = np.add.reduceat(present[dense[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1], dtype=np.int64)
        present[own] = False
        alike = 100 * common >= percent * (n[i] + n[i + 1 : end] - common)
        if across:
            alike &= blocks[i + 1 : end] != blocks[i]
        for j in (np.flatnonzero(alike) + i + 1).tolist():
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                found.append((int(ids[i]), int(ids[j])))
    return found


def near_duplicate_groups(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked by similar word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` percent of the union. Returns a row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (that id is the row's own).

    A text with fewer words than a shingle has one shingle of all its words.
    A null, empty or blank text has none and is alone in its component. A row
    without an id joins the component of an equal set, and is its own, with
    a null ``component_id``, where there is none. Rows that repeat an id get
    the same component if their texts do. Other columns are ignored.
    """
    spark = docs.sparkSession
    features = F.arrow_udf(lambda texts: _features(texts, shingle_size), "struct<n:long,d1:long,d2:long,keys:array<long>>")
    signed = write_table(
        docs.select("doc_id", features("text").alias("f")).select("doc_id", "f.*"), new_folder(spark, "signatures")
    )
    # Documents with equal sets count as one from here on.
    equal = signed.where("n > 0 and doc_id is not null").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("first_id"))
    equal = write_table(equal, new_folder(spark, "equal-sets"))
    firsts = equal.select(F.col("first_id").alias("doc_id"))
    keyed = signed.select("doc_id", "keys").join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub <> other")
    stars = keyed.join(hubs.select("key", "hub"), "key").where("doc_id <> hub")
    groups = connected_components(stars.select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct())
    links = _verified_links(docs, groups, equal, shingle_size, percent)
    components = connected_components(links)
    found = equal.join(components, F.col("first_id") == F.col("node"), "left").select(
        "n", "d1", "d2", F.coalesce("label", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("keys").join(found, ["n", "d1", "d2"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def _verified_links(docs: DataFrame, groups: DataFrame, equal: DataFrame, size: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    members = groups.join(equal.select(F.col("first_id").alias("node"), "n"), "node")
    sizes = members.groupBy("label").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("all"))
    sizes = write_table(sizes, new_folder(spark, "candidate-groups"))
    # Small groups share tasks; this many hold about a block each.
    tasks = max(1, -(-(sizes.agg(F.sum("all")).first()[0] or 0) // BLOCK_SHINGLES))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "label").select("node", "label", "blocks", block.alias("block"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node",
        "label",
        "block",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("label"), F.lit(tasks))).otherwise(F.col("label")).alias("task"),
        F.when(F.col("blocks") > 1, F.least("block", "other")).alias("low"),
        F.when(F.col("blocks") > 1, F.greatest("block", "other")).alias("high"),
    )
    texts = docs.select(F.col("doc_id").alias("node"), "text")

    def compare(table: pa.Table) -> pa.Table:
        # Rows of one group next to each other; equal ids once.
        frame = table.select(["label", "node", "block"]).to_pandas()
        frame["row"] = np.arange(len(frame))
        frame = frame.drop_duplicates(["label", "node"]).sort_values(["label", "node"])
        column, found = table.column("text"), []
        for _, group in frame.groupby("label", sort=False):
            if len(group) > 1:
                part = column.take(pa.array(group["row"].to_numpy()))
                found += _links(group["node"].to_numpy(), group["block"].to_numpy(), part, size, percent)
        return pa.Table.from_pandas(pd.DataFrame(found, columns=["src", "dst"], dtype="int64"), preserve_index=False)

    grouped = texts.join(placed, "node").groupBy("task", "low", "high")
    return write_table(grouped.applyInArrow(compare, "src long, dst long"), new_folder(spark, "links"))
