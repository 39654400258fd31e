"""Finds benchmark passages in documents by greedy string tiling.

Runs of ``MIN_TILE`` words shared with a benchmark item are seeds. Seeds that
follow each other in both texts join to matches, found by rolling hashes and
then compared word by word. The longest match that overlaps none before it
becomes a tile, again and again. The share of the item's words under tiles
tells whether the document holds it, whatever the order of its parts.

Documents never move: each task looks its words up in the seeds of a block of
the benchmark. Blocks are of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalytics.llm import texts as T

MIN_TILE = 5
COVERAGE = 0.5
#: Bytes of benchmark text that every task holds at a time.
BLOCK_BYTES = 16_000_000
_TILE = pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])
_MATCH = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))])
_MATCH_DDL = (
    "array<struct<item_id:long,coverage:double,tiles:array<struct<doc_word:long,item_word:long,words:long>>>>"
)


class Seeds:
    """The words and seeds of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], min_tile: int):
        self.ids, self.min_tile = ids, min_tile
        self.items: list[np.ndarray] = []
        hashes, places = [], []
        for data, offsets in T.slices(pa.array(texts, pa.string())):
            words = T.split_words(data, offsets, T.NOT_ALPHANUMERIC)
            runs, ends = T.shingles(words, min_tile)
            for i in range(len(offsets) - 1):
                item = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                if len(item) >= min_tile:
                    own = runs[ends[i] : ends[i + 1]]
                    hashes.append(own)
                    places.append(np.stack([np.full(len(own), len(self.items)), np.arange(len(own))], axis=1))
                self.items.append(item)
        found = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(found, kind="stable")
        self.hashes = found[order]
        self.places = np.concatenate(places)[order] if places else np.empty((0, 2), np.int64)
        # A small table of hash ends sorts out most words of most documents.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64(0xFFFFF)] = True

    def matches(self, texts: pa.Array, coverage: float) -> pa.Array:
        out: list[list[dict]] = []
        for data, offsets in T.slices(texts):
            words = T.split_words(data, offsets, T.NOT_ALPHANUMERIC)
            runs, ends = T.shingles(words, self.min_tile)
            at = np.flatnonzero(self.maybe[runs & np.uint64(0xFFFFF)])
            first = np.searchsorted(self.hashes, runs[at], "left")
            count = np.searchsorted(self.hashes, runs[at], "right") - first
            at, first, count = at[count > 0], first[count > 0], count[count > 0]
            bounds = np.searchsorted(at, ends)
            for i in range(len(offsets) - 1):
                a, b = bounds[i], bounds[i + 1]
                own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                found = self._document(own, at[a:b] - ends[i], first[a:b], count[a:b]) if b > a else []
                out.append([m for m in found if m["coverage"] >= coverage])
        return pa.array(out, pa.list_(_MATCH))

    def _document(self, words: np.ndarray, at: np.ndarray, first: np.ndarray, count: np.ndarray) -> list[dict]:
        if len(words) < self.min_tile:
            return []
        seeds = self.places[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at, out = np.repeat(at, count), []
        for item in np.unique(seeds[:, 0]).tolist():
            own = seeds[:, 0] == item
            tiles = greedy_tiles(words, self.items[item], at[own], seeds[own, 1], self.min_tile)
            covered = sum(n for _, _, n in tiles) / len(self.items[item])
            shown = [{"doc_word": d, "item_word": i, "words": n} for d, i, n in tiles]
            out.append({"item_id": self.ids[item], "coverage": covered, "tiles": shown})
        return out


def greedy_tiles(
    doc: np.ndarray, item: np.ndarray, doc_at: np.ndarray, item_at: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Longest matches first, none overlapping another in either text.

    ``doc_at`` and ``item_at`` are the places of shared seeds. Returns places
    in both texts and the number of words.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    d, i = doc_at[order], item_at[order]
    new = np.ones(len(d), bool)
    new[1:] = (np.diff(d) != 1) | (np.diff(i) != 1)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(d))) + min_tile - 1
    heap = [(-n, a, b) for n, a, b in zip(sizes.tolist(), i[starts].tolist(), d[starts].tolist(), strict=True)]
    heapify(heap)
    doc_free, item_free, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), []
    free = len(item)
    while heap and free >= min_tile:
        n, a, b = heappop(heap)
        n = -n
        open_ = item_free[a : a + n] & doc_free[b : b + n] & (item[a : a + n] == doc[b : b + n])
        if open_.all():
            item_free[a : a + n] = doc_free[b : b + n] = False
            tiles.append((b, a, n))
            free -= n
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]])))
        for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if e - s >= min_tile:
                heappush(heap, (s - e, a + s, b + s))
    return tiles


def _blocks(benchmark: DataFrame, min_tile: int) -> list[Seeds]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    out = []
    for b in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).distinct().collect()
        out.append(Seeds([r["item_id"] for r in own], [r["text"] for r in own], min_tile))
    return out


def _found(seeds: Seeds, coverage: float) -> Column:
    shared = seeds
    return F.arrow_udf(lambda texts: shared.matches(texts, coverage), _MATCH_DDL)(F.col("text"))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_tile: int = MIN_TILE
) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words.

    Words are runs of letters and digits, with A-Z lower-cased. Returns a row
    per document and item: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``
    (word places in both texts, and words). Clean documents have no row.
    Null and empty texts match nothing. An item of fewer than ``min_tile`` words
    can't be told from chance and matches nothing. Repeated documents are
    reported each time, repeated items once. Other columns are ignored.
    """
    parts = [
        docs.select("doc_id", F.explode(_found(seeds, coverage)).alias("match")).select("doc_id", "match.*")
        for seeds in _blocks(benchmark, min_tile)
    ]
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return docs.sparkSession.createDataFrame([], f"doc_id long, {_MATCH_DDL[13:-2]}")


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_tile: int = MIN_TILE
) -> DataFrame:
    """The documents that ``benchmark_matches`` does not report, unchanged."""
    for seeds in _blocks(benchmark, min_tile):
        docs = docs.where(F.size(_found(seeds, coverage)) == 0)
    return docs
