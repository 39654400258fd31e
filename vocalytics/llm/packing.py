"""Packs token pieces into fixed windows by non-negative least squares.

Only the histogram of piece lengths, at most one count for each length up to
the window, reaches the driver. There, combinations of up to three length
classes that fill a window are enumerated, non-negative least squares finds
how often to repeat each so that the histogram is met, and the counts are
rounded down. What is left goes greedily, longest first, into the fullest
window that still has room. The plan then says for the n-th piece of each
length which sequence it joins, and Spark numbers the pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vocalytics.llm.encoding import encoder
from vocalytics.llm.numbering import numbered
from vocalytics.sources.tables import new_folder, write_table

WINDOW = 4096
#: Length classes of the least-squares problem.
CLASSES = 64
PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens"]
#: Bytes of ids that a task holds before it passes them on.
SENT_BYTES = 4_000_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Encodes documents, each closed by ``end_id``, and cuts off whole windows.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids``
    (little-endian unsigned 32-bit) and ``doc_tokens``. A null or empty text is
    one piece that holds ``end_id`` alone. Other columns are ignored.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting = [], 0
            for row, coded in enumerate(encoder(tokenizer).encode(batch.column("text"))):
                ids = coded.tobytes() + end
                rows += [(row, i // 4, ids[i : i + step], len(ids) // 4) for i in range(0, len(ids), step)]
                waiting += len(ids)
                if waiting > SENT_BYTES:
                    yield table(batch, rows)
                    rows, waiting = [], 0
            yield table(batch, rows)

    def table(batch: pa.RecordBatch, rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        row, start, ids, total = ([r[k] for r in rows] for k in range(4))
        doc_id = batch.column("doc_id").take(pa.array(row, pa.int64()))
        columns = [pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
        return pa.RecordBatch.from_arrays([doc_id, *columns, pa.array(total, pa.int64())], PIECE_COLUMNS)

    kinds = ("long", "long", "binary", "long")
    schema = StructType([docs.schema["doc_id"]])
    for name, kind in zip(PIECE_COLUMNS[1:], kinds, strict=True):
        schema = schema.add(name, kind)
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        free[best] = True
        while True:
            step = np.zeros_like(x)
            step[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (step <= 0)
            if not low.any():
                x = step
                break
            share = (x[low] / np.maximum(x[low] - step[low], 1e-300)).min()
            x = x + share * (step - x)
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                break
    return x


def _combinations() -> list[tuple[int, ...]]:
    """Up to three length classes, longest first, whose upper ends fill a window."""
    out: list[tuple[int, ...]] = [(CLASSES,)]
    for first in range(1, CLASSES):
        for second in range(1, min(first, CLASSES - first) + 1):
            third = CLASSES - first - second
            if third <= second:
                out.append((first, second, third) if third else (first, second))
    return out


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a window, and how many windows repeat them.

    Every piece of ``histogram`` (count by length) is in exactly one window.
    """
    left = {n: c for n, c in sorted(histogram.items(), reverse=True) if c > 0}
    classes: list[list[int]] = [[] for _ in range(CLASSES + 1)]
    for n in left:
        classes[-(-n * CLASSES // window)].append(n)
    combinations = _combinations()
    uses = np.zeros((CLASSES, len(combinations)))
    for k, combination in enumerate(combinations):
        for c in combination:
            uses[c - 1, k] += 1
    wanted = np.array([sum(left[n] for n in c) for c in classes[1:]], float)
    repeats = np.floor(non_negative_least_squares(uses, wanted) + 1e-6).astype(int)
    plans: list[tuple[tuple[int, ...], int]] = []
    for k in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[k])
        while todo > 0:
            lengths: list[int] = []
            for c in combinations[k]:
                fit = next((n for n in classes[c] if left[n] > lengths.count(n)), None)
                if fit is None:
                    break
                lengths.append(fit)
            if len(lengths) < len(combinations[k]):
                break
            n = min([todo, *(left[x] // lengths.count(x) for x in lengths)])
            for x in lengths:
                left[x] -= n
            plans.append((tuple(lengths), n))
            todo -= n
    return _fill(plans, left, window)


def _fill(
    plans: list[tuple[tuple[int, ...], int]], left: dict[int, int], window: int
) -> list[tuple[tuple[int, ...], int]]:
    """Puts the pieces left over into the fullest windows with room for them."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for lengths, count in plans:
        rooms.setdefault(window - sum(lengths), []).append((lengths, count))
    spaces = sorted(rooms)
    for n, todo in sorted(left.items(), reverse=True):
        while todo > 0:
            at = bisect_left(spaces, n)
            if at == len(spaces):
                # New windows take as many of these pieces as fit.
                each = min(window // n, todo)
                added, taken, space = ((n,) * each, todo // each), todo // each * each, window - each * n
            else:
                lengths, count = rooms[spaces[at]].pop()
                each = min(spaces[at] // n, todo)
                used = min(count, todo // each)
                if count > used:
                    rooms[spaces[at]].append((lengths, count - used))
                added, taken, space = (lengths + (n,) * each, used), used * each, spaces[at] - each * n
                if not rooms[spaces[at]]:
                    del rooms[spaces[at]], spaces[at]
            if space not in rooms:
                insort(spaces, space)
            rooms.setdefault(space, []).append(added)
            todo -= taken
    return [p for space in spaces for p in rooms[space]]


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assigns each piece of ``length`` 1 to ``window`` to a sequence.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` and keeps its other
    columns, but for ``sequence_id`` and ``offset``, which are set anew:
    sequences count from 0, and pieces lie in them without gaps from offset 0.
    Repeated rows are pieces of their own. No pieces give no rows.
    """
    spark = pieces.sparkSession
    pieces = write_table(pieces.drop("sequence_id", "offset"), new_folder(spark, "pieces"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths, firsts, bases, offsets = _slots(plan_windows(histogram, window))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (n << 44) + r, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(bases[at] + r - firsts[at]), pa.array(offsets[at])], ["sequence_id", "offset"]
        )

    keys = (lengths << 44) + firsts
    ranked = numbered(pieces, "length", ["doc_id", "start"], sum(histogram.values()), "_rank")
    slot = F.arrow_udf(place, "sequence_id long, offset long")("length", "_rank")
    return ranked.select(*pieces.columns, slot.alias("_slot")).select(*pieces.columns, "_slot.*")


def _slots(plans: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Where pieces go, by length and number: from number ``first`` on, one in
    each sequence from ``base`` on, at ``offset``."""
    slots, taken, base = [], {}, 0
    for lengths, count in plans:
        offset = 0
        for n in lengths:
            slots.append((n, taken.get(n, 0), base, offset))
            taken[n] = taken.get(n, 0) + count
            offset += n
        base += count
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return tuple(np.ascontiguousarray(table[:, k]) for k in range(4))
