"""Nearest neighbours from a forest of random-projection trees.

Each tree splits space by planes halfway along random projections. The planes are
fitted to a bounded sample, and then every vector is filed under its leaf in each
tree. A query walks all trees through one priority queue, so it opens the leaves
that lie nearest over the whole forest, and its candidates are ranked by their
exact distance.

Vectors never move to queries: a bounded block of queries goes to every part of
the index, which keeps the nearest of its own candidates for each of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocalytics.sources.tables import new_folder, write_table

SAMPLE_ROWS = 50_000
TREES, LEAF_ROWS = 32, 64
#: Leaves that a query opens over the whole forest. Vectors spread evenly over
#: 64 dimensions need that many for nine of ten true neighbours.
OPENED = 400
#: Queries that go to every part of the index at a time, and those compared at once.
BLOCK_QUERIES, TILE_QUERIES = 10_000, 256
_SAMPLE_STEPS = 1 << 40
_FOUND = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Nodes of all trees. ``children`` of a leaf are below zero."""

    planes: np.ndarray
    middles: np.ndarray
    children: np.ndarray
    roots: list[int]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while True:
                inner = np.flatnonzero(self.children[at, 0] >= 0)
                if not len(inner):
                    break
                nodes = at[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.planes[nodes]) > self.middles[nodes]
                at[inner] = self.children[nodes, side.astype(int)]
            out[:, t] = at
        return out

    def search(self, vector: np.ndarray, opened: int) -> list[int]:
        """The ``opened`` leaves nearest over all trees, by the squared distances
        to the planes in between."""
        margins = self.planes @ vector - self.middles
        queue, found = [(0.0, root) for root in self.roots], []
        while queue and len(found) < opened:
            far, node = heapq.heappop(queue)
            low, high = self.children[node].tolist()
            if low < 0:
                found.append(node)
                continue
            own, other = (high, low) if margins[node] > 0 else (low, high)
            heapq.heappush(queue, (far, own))
            heapq.heappush(queue, (far + float(margins[node]) ** 2, other))
        return found


def grow_forest(sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 5) -> Forest:
    rng = np.random.default_rng(seed)
    planes, middles, children, roots = [], [], [], []

    def node() -> int:
        planes.append(np.zeros(sample.shape[1]))
        middles.append(0.0)
        children.append([-1, -1])
        return len(planes) - 1

    for _ in range(trees):
        roots.append(node())
        todo = [(roots[-1], np.arange(len(sample)))]
        while todo:
            at, rows = todo.pop()
            if len(rows) <= leaf_rows:
                continue
            # Along the line between two of the vectors, if they differ.
            a, b = sample[rng.choice(rows, 2, replace=False)]
            direction = a - b if (a != b).any() else rng.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample[rows] @ direction
            middle = float(np.median(along))
            right = along > middle
            if not right.any():
                right = along >= middle
                if right.all():
                    continue
                middle = float(along[~right].max())
            planes[at], middles[at] = direction, middle
            children[at] = [node(), node()]
            todo += [(children[at][0], rows[~right]), (children[at][1], rows[right])]
    return Forest(np.array(planes), np.array(middles), np.array(children), roots)


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Queries:
    """A block of queries with the leaves that each has opened."""

    def __init__(self, asked: pa.Table, width: int, nodes: int, k: int):
        self.ids = asked["query_id"].to_numpy()
        self.vectors = _matrix(asked["v"], width).astype(np.float64)
        opened = asked["opened"].combine_chunks()
        self.opened, self.ends = opened.flatten().to_numpy(), np.cumsum([0, *opened.value_lengths().to_pylist()])
        self.nodes, self.k = nodes, k

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``k`` nearest candidates of each query among all ``batches``."""
        place, score, vec_id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["vec_id"].to_numpy()
            vectors = _matrix(batch["v"], self.vectors.shape[1]).astype(np.float64)
            leaves = _matrix(batch["leaves"], len(batch["leaves"][0]))
            near = [self._near(first, ids, vectors, leaves) for first in range(0, len(self.ids), TILE_QUERIES)]
            place, score, vec_id = (np.concatenate(c) for c in zip((place, score, vec_id), *near, strict=True))
            order = np.lexsort((vec_id, score, place))
            place, score, vec_id = place[order], score[order], vec_id[order]
            best = np.arange(len(place)) - np.searchsorted(place, place) < self.k
            place, score, vec_id = place[best], score[best], vec_id[best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[place]), pa.array(vec_id), pa.array(score)], names=["query_id", "vec_id", "score"]
        )

    def _near(
        self, first: int, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, distances and ids of all that may be among the ``k`` nearest."""
        last = min(first + TILE_QUERIES, len(self.ids))
        queries = self.vectors[first:last]
        opened = np.zeros((self.nodes, last - first), bool)
        opened[self.opened[self.ends[first] : self.ends[last]], np.repeat(np.arange(last - first), np.diff(self.ends[first : last + 1]))] = True
        candidate = opened[leaves[:, 0]]
        for tree in range(1, leaves.shape[1]):
            candidate |= opened[leaves[:, tree]]
        candidate &= ids[:, None] != self.ids[first:last]
        with np.errstate(over="ignore", invalid="ignore"):
            # Never above the true square, so that rounding loses no neighbour.
            squares = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
            least = np.where(candidate.T, squares * (1 - 1e-12) - 2 * (queries @ vectors.T), np.inf)
            k = min(self.k, len(ids))
            some = np.argpartition(least, k - 1, axis=1)[:, :k]
            far = ((queries[:, None] - vectors[some]) ** 2).sum(axis=2).max(axis=1)
            q, v = np.nonzero(candidate.T & ~(least > far[:, None]))
            parts = [slice(at, at + 50_000) for at in range(0, len(q), 50_000)]
            scores = [np.sqrt(((queries[q[p]] - vectors[v[p]]) ** 2).sum(axis=1)) for p in parts]
        return q + first, np.concatenate([np.empty(0), *scores]), ids[v]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go to
    the smaller id, and a row with the query's own id is no neighbour. Vectors that
    are null or zero, or hold a null or non-finite component, take no part, and
    neither do those whose length is not the most frequent one. Repeated rows
    count once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    widths = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, rows = widths["width"], widths["count"]
    usable = usable.where(F.size("v") == width)
    share = int(min(1.0, SAMPLE_ROWS / rows) * _SAMPLE_STEPS)
    drawn = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(_SAMPLE_STEPS)) < share).select("v").limit(2 * SAMPLE_ROWS)
    forest = grow_forest(np.unique(_matrix(drawn.toArrow()["v"], width).astype(np.float64), axis=0))
    file = F.arrow_udf(
        lambda v: pa.array(list(forest.leaves(_matrix(v, width).astype(np.float64)).astype(np.int32)), pa.list_(pa.int32())),
        "array<int>",
    )
    search = F.arrow_udf(
        lambda v: pa.array([forest.search(x, OPENED) for x in _matrix(v, width).astype(np.float64)], pa.list_(pa.int32())),
        "array<int>",
    )
    index = write_table(usable.distinct().withColumn("leaves", file("v")), new_folder(spark, "vectors"))
    asked = _usable(queries).where(F.size("v") == width).distinct().withColumnRenamed("vec_id", "query_id")
    asked = write_table(asked.withColumn("opened", search("v")), new_folder(spark, "queries"))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    found = new_folder(spark, "neighbours")
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    for block in range(blocks):
        own = Queries(
            asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow(), width, len(forest.planes), k
        )
        near = index.mapInArrow(own.nearest, _FOUND).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        ranked = write_table(near.select("query_id", "rank", "vec_id", "score"), found, mode="append")
    return ranked


def _usable(vectors: DataFrame) -> DataFrame:
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("v", lambda x: x != 0))
