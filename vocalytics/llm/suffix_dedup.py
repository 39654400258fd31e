"""Finds every long string that occurs twice, with suffix arrays of bounded shards.

A window of ``length`` bytes is filed under the least hash of the short grams in it,
its anchor. Equal windows have the same anchor, so only texts around one anchor need
to be compared. Neighbouring windows with the same anchor make up a stretch of text.
Stretches that are copies of each other are found by their digests, and one of each
is left. Where an anchor has several different ones, or one that holds it more than
once, they go to the same group, which is cut into shards, each with a suffix array of
its own.

Grams that very many documents hold are anchors only of windows that have no other,
so that a common line doesn't draw all text around it into one group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalytics.llm import texts as T
from vocalytics.sources.tables import new_folder, write_table

GRAM_BYTES = 32
#: Bytes of stretches in a suffix array, and in the groups that the stretches are dealt to.
SHARD_BYTES, GROUP_BYTES = 4_000_000, 12_000_000
#: Places that are compared at a time.
BLOCK = 250_000
#: One of so many documents shows which grams are common, those with so many places there.
SAMPLED, COMMON, MOST_COMMON = 64, 50, 500_000
#: Never part of UTF-8.
_END = 255
_STRETCHES = "array<struct<anchor:long,digest:long,start:long,end:long,again:boolean>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` bytes.

    Larsson and Sadakane's refinement: suffixes that share their first h bytes are a
    group, whose order by 2h bytes is that of the ranks h places further on. Only
    groups of several are sorted again. Places take 32 bits, as most of the memory is
    theirs.
    """
    n = len(data)
    eights = _eights(data).astype(np.uint64)
    order = np.argsort(eights, kind="stable").astype(np.int32)
    eights = eights[order]
    first = np.ones(n, bool)
    first[1:] = eights[1:] != eights[:-1]
    del eights
    rank, h = np.empty(n + 1, np.int32), 8
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n, dtype=np.int32), 0))
    alone = first & np.append(first[1:], True)
    tied = np.flatnonzero(~alone).astype(np.int32)
    while len(tied) and h < depth:
        suffixes = order[tied]
        own, after = rank[suffixes], rank[np.minimum(suffixes + h, n)]
        by = np.argsort(own.astype(np.int64) << 32 | (after + 1), kind="stable").astype(np.int32)
        suffixes, own, after = suffixes[by], own[by], after[by]
        order[tied] = suffixes
        new = np.ones(len(tied), bool)
        new[1:] = (own[1:] != own[:-1]) | (after[1:] != after[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        h *= 2
    return order


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number; a view of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def _shared(a: np.ndarray, at: np.ndarray, b: np.ndarray, there: np.ndarray, most: int | None = None) -> np.ndarray:
    """How many bytes, up to ``most``, the ``_eights`` ``a`` from ``at`` on share with ``b`` from ``there`` on."""
    out, todo, done = np.zeros(len(at), np.int64), np.arange(len(at)), 0
    while len(todo) and (most is None or done < most):
        x, y = at[todo] + done, there[todo] + done
        inside = (x < len(a)) & (y < len(b))
        todo, x, y = todo[inside], x[inside], y[inside]
        differ = a[x] ^ b[y]
        equal = sum((differ >> np.uint64(8 * k) == 0).astype(np.int8) for k in range(8))
        out[todo] += np.minimum(equal, np.minimum(len(a) - x, len(b) - y))
        todo = todo[differ == 0]
        done += 8
    return out if most is None else np.minimum(out, most)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix, by its place in ``data``, shares with the one before it in ``order``.

    Kasai's rule: if the suffix one place on has the neighbour one place on, they
    share one byte less. So only the first of such a run is compared.
    """
    n = len(order)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    follows = (before[:-1] >= 0) & (before[1:] == before[:-1] + 1)
    compared[1:] = ~(follows & (data[:-1] == data[before[:-1]]))
    starts, eights, lengths = np.flatnonzero(compared).astype(np.int32), _eights(data), []
    for at in np.split(starts, range(BLOCK, len(starts), BLOCK)):
        lengths.append(np.where(before[at] >= 0, _shared(eights, at, eights, np.maximum(before[at], 0)), 0))
    # Where what is shared ends, by the run that a place is in.
    ends = starts + np.concatenate(lengths).astype(np.int32)
    return np.maximum(np.repeat(ends, np.diff(starts, append=n)) - np.arange(n, dtype=np.int32), 0)


class _Shard:
    """The suffix array of some stretches, and which windows in them repeat."""

    def __init__(self, stretches: list[bytes], length: int):
        self.length = length
        sizes = np.array([len(s) + 1 for s in stretches])
        self.starts = np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(s + bytes([_END]) for s in stretches), np.uint8)
        self.order = suffix_array(self.data, length)
        shared = common_prefixes(self.data, self.order)
        left = np.repeat((self.starts + sizes - 1).astype(np.int32), sizes) - np.arange(len(self.data), dtype=np.int32)
        #: Windows lie in one stretch. A string without an end in it has equals without one.
        self.window = left >= length
        long = shared[self.order] >= length
        self.repeated = np.zeros(len(self.data), bool)
        self.repeated[self.order] = long | np.append(long[1:], False)
        self.repeated &= self.window

    def merge(self, other: _Shard) -> None:
        """Marks the windows that ``other`` has too, by binary search in its suffix array."""
        own, theirs = _eights(self.data), _eights(other.data)
        windows = np.flatnonzero(self.window & ~self.repeated)
        for open_ in np.split(windows, range(BLOCK, len(windows), BLOCK)):
            low, high = np.zeros(len(open_), np.int64), np.full(len(open_), len(other.order))
            while len(open_):
                middle = (low + high) // 2
                at = other.order[middle]
                same = _shared(own, open_, theirs, at, self.length)
                self.repeated[open_[same == self.length]] = True
                past = np.minimum(at + same, len(other.data) - 1)
                # A suffix that ends first is the smaller one.
                less = (at + same >= len(other.data)) | (other.data[past] < self.data[open_ + np.minimum(same, self.length - 1)])
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
                more = (same < self.length) & (low < high)
                open_, low, high = open_[more], low[more], high[more]

    def spans(self, k: int) -> list[dict]:
        """Repeated bytes of stretch ``k``."""
        end = self.starts[k + 1] if k + 1 < len(self.starts) else len(self.data)
        return _covered(np.flatnonzero(self.repeated[self.starts[k] : end]), self.length)


def _covered(windows: np.ndarray, length: int) -> list[dict]:
    """The bytes that windows at these ordered places cover, as spans."""
    if not len(windows):
        return []
    gaps = np.flatnonzero(np.diff(windows) > length)
    starts, ends = windows[np.append(0, gaps + 1)], windows[np.append(gaps, len(windows) - 1)] + length
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends, strict=True)]


def repeated_spans(anchors: np.ndarray, stretches: list[bytes], length: int, shard_bytes: int = SHARD_BYTES) -> list[list[dict]]:
    """The spans of each stretch that any of them has twice, or two of them have.

    Stretches with equal ``anchors`` follow each other; others have nothing in common.
    So a shard holds whole anchors and is done with before the next. Only those of an
    anchor too large for one are kept together, to be merged.
    """
    ends = np.cumsum([len(s) for s in stretches])
    spans = []
    for first, end in _whole_anchors(anchors, ends, shard_bytes):
        number = (ends[first:end] - ends[first]) // shard_bytes
        cuts = [*(first + np.flatnonzero(np.diff(number, prepend=-1))).tolist(), end]
        shards = [_Shard(stretches[a:b], length) for a, b in itertools.pairwise(cuts)]
        for shard in shards:
            for other in shards:
                if other is not shard:
                    shard.merge(other)
        spans += [shard.spans(k) for shard in shards for k in range(len(shard.starts))]
    return spans


def _whole_anchors(anchors: np.ndarray, ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First stretches and ends of runs of whole anchors with up to ``most`` bytes, or of one anchor with more."""
    first, before = 0, 0
    bounds = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)).tolist()
    for start, end in itertools.pairwise([0, *bounds]):
        if start > first and ends[end - 1] - before > most:
            yield first, start
            first, before = start, ends[start - 1]
    if len(anchors):
        yield first, len(anchors)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM_BYTES`` bytes from each place on."""
    hashes, base, width = T.mix(data.astype(np.uint64) + np.uint64(1)), 0x9E3779B97F4A7C15, 1
    while width < GRAM_BYTES:
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        base, width = base * base % (1 << 64), width * 2
    return T.mix(hashes)


class _Anchors:
    """Cuts texts into stretches of windows with the same anchor."""

    def __init__(self, length: int, common: np.ndarray):
        self.length, self.common = length, np.sort(common)

    def stretches(self, texts: pa.Array) -> pa.Array:
        parts, half = [], np.uint64(1 << 63)
        for data, offsets in T.slices(texts):
            starts, row = T.windows(offsets, self.length)
            if not len(starts):
                parts.append(pa.array([[]] * (len(offsets) - 1), _LISTS))
                continue
            grams = _grams(data) >> np.uint64(1)
            if len(self.common):
                at = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
                grams[self.common[at] == grams] |= half
            span = self.length - GRAM_BYTES + 1
            anchors = T.sliding(grams, span, np.minimum)[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            begin, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + self.length
            digests = T.digests(data, begin, end)
            # Places of anchors, to see which stretches hold their own more than once.
            least = np.zeros(len(grams) + span - 1, np.uint64)
            least[starts + span - 1] = anchors
            places = np.flatnonzero(T.sliding(least, span, np.maximum) == grams)
            low, high = np.searchsorted(places, begin), np.searchsorted(places, end - GRAM_BYTES, "right")
            held = np.repeat(np.arange(len(first)), high - low)
            near = places[np.arange(len(held)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            again = np.bincount(held[grams[near] == anchors[first][held]], minlength=len(first)) > 1
            own = offsets[row[first]]
            rows = pa.StructArray.from_arrays(
                [pa.array(c) for c in (anchors[first].view(np.int64), digests.view(np.int64), begin - own, end - own, again)],
                fields=list(_LISTS.value_type),
            )
            bounds = np.searchsorted(row[first], np.arange(len(offsets)))
            parts.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), rows))
        return pa.concat_arrays(parts) if parts else pa.array([], _LISTS)


_LISTS = pa.list_(pa.struct([(name, pa.int64()) for name in ("anchor", "digest", "start", "end")] + [("again", pa.bool_())]))


def _common_grams(docs: DataFrame) -> np.ndarray:
    """Grams that a share of the documents holds very often, at most ``MOST_COMMON`` of them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in T.slices(batch["text"]):
                starts, _ = T.windows(offsets, GRAM_BYTES)
                if len(starts):
                    grams, n = np.unique(_grams(data)[starts] >> np.uint64(1), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(SAMPLED)) == 0)
    grams = drawn.select("text").mapInArrow(found, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    most = grams.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "gram").limit(MOST_COMMON)
    return most.select("gram").toArrow()["gram"].to_numpy().view(np.uint64)


def _pieces(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, start, end in zip(texts, starts, ends, strict=True):
        raw = memoryview((text.as_py() or "").encode())
        out.append([bytes(raw[a:b]) for a, b in zip(start.as_py(), end.as_py(), strict=True)])
    return pa.array(out, pa.list_(pa.binary()))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans, strict=True):
        raw, kept, removed, at = (text.as_py() or "").encode(), [], [], 0
        for span in sorted(found.as_py() or [], key=lambda s: s["start"]):
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(dict(span))
        for span in removed:
            kept.append(raw[at : span["start"]])
            at = span["end"]
        out.append({"kept": b"".join([*kept, raw[at:]]), "removed": removed})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", _SPANS)]))


def without_repeated_bytes(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Documents without the bytes of any string of ``length`` bytes that occurs twice.

    All of its places lose it, also those in one document, and they may overlap.
    Strings are those of the texts as given and lie within one document. Returns a
    row per row of ``docs``: ``doc_id``, ``kept``, the remaining bytes, which need
    not be valid UTF-8, and ``removed``, the spans taken out, as byte offsets.

    A null text is empty. A repeated row, with or without an id, is another place of
    its strings. Other columns are ignored. ``length`` must exceed ``GRAM_BYTES``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").withColumn("version", F.xxhash64("text"))
    anchors = _Anchors(length, _common_grams(docs))
    cut = F.arrow_udf(anchors.stretches, _STRETCHES)
    stretches = docs.select("doc_id", "version", F.explode(cut("text")).alias("s")).select("doc_id", "version", "s.*")
    stretches = write_table(stretches, new_folder(spark, "stretches"))

    place = F.struct("doc_id", "version", "start", "end")
    kinds = stretches.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.bool_or("again").alias("again"))
    kinds = write_table(kinds, new_folder(spark, "kinds"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.bool_or("again").alias("again"))
    several = several.where("kinds > 1 or again").select("anchor")
    compared = write_table(kinds.join(several, "anchor", "left_semi").select("anchor", "digest", "place.*"), new_folder(spark, "compared"))

    # One stretch of each kind, with its text.
    wanted = compared.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end", "anchor", "digest")).alias("w"))
    pieces = F.arrow_udf(_pieces, "array<binary>")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & F.col("d.version").eqNullSafe(F.col("w.version"))
    texts = docs.alias("d").join(wanted.alias("w"), same).select("w", pieces("text", "w.start", "w.end").alias("text"))
    texts = texts.select(F.explode(F.arrays_zip("w", "text")).alias("s")).select("s.w.anchor", "s.w.digest", "s.text")
    total = compared.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    groups = texts.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(total // group_bytes + 1)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "ascending"), ("digest", "ascending")])
        spans = repeated_spans(table["anchor"].to_numpy(), table["text"].to_pylist(), length, shard_bytes)
        return pa.table({"anchor": table["anchor"], "digest": table["digest"], "spans": pa.array(spans, _SPANS)})

    partly = groups.groupBy("group").applyInArrow(compare, "anchor long, digest long, spans array<struct<start:long,end:long>>")
    partly = partly.where(F.size("spans") > 0)
    # What has copies repeats as a whole.
    copied = kinds.where("n > 1").select("anchor", "digest", F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"))
    repeated = write_table(copied.unionByName(partly.join(copied, ["anchor", "digest"], "left_anti")), new_folder(spark, "repeated"))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("end") - F.col("start")).alias("end")))
    found = stretches.join(repeated, ["anchor", "digest"]).withColumn("s", F.explode(F.coalesce("spans", whole)))
    span = F.struct((F.col("start") + F.col("s.start")).alias("start"), (F.col("start") + F.col("s.end")).alias("end"))
    found = found.groupBy("doc_id", "version").agg(F.collect_set(span).alias("w"))
    done = docs.alias("d").join(found.alias("w"), same, "left")
    without = F.arrow_udf(_without, "kept binary, removed array<struct<start:long,end:long>>")
    return done.select("d.doc_id", without("text", "w.w").alias("o")).select("doc_id", "o.kept", "o.removed")
