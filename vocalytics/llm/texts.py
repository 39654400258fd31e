"""Word hashing over whole Arrow columns of text.

Texts are handled as one UTF-8 buffer with row offsets, in slices of
bounded size, so the work per word is a few numpy operations and memory
does not grow with the batch. A single text longer than a slice is a slice
of its own. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_BYTES = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.isin(
    _BYTES, [ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]
)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT_VALUES = _BYTE_VALUES.copy()
# A-Z count as a-z.
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    n = 1 << bits
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """The words of some consecutive rows: ``hashes[bounds[i]:bounds[i + 1]]``
    are those of row ``i``, in order. ``starts`` and ``ends`` are byte
    positions in ``data``, the rows' UTF-8 bytes; row ``i`` begins at
    ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of consecutive rows; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, content = filled.buffers()
    offsets = np.frombuffer(places, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(filled):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, cuts: np.ndarray | None = None
) -> Words:
    """Splits rows at the separator bytes, and before the byte positions
    ``cuts``, and hashes each word, ignoring the case of A-Z."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(data, offsets, none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    gap = separators[data]
    inner = offsets[(offsets > 0) & (offsets < n)]
    if cuts is not None:
        inner = np.concatenate([inner, cuts])
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    up, down = _powers(max(19, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the rows' bounds in them. A
    row with fewer words has one run of all its words; one without words
    has none."""
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(int(runs.sum()), np.uint64)
    ends = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(out)) - ends[row] + bounds[row]
    last = bounds[row + 1]
    for k in range(size):
        at = first + k
        inside = at < last
        if inside.all():
            out += h[at] * _PLACES[k]
        else:
            out[inside] += h[at[inside]] * _PLACES[k]
    return mix(out), ends


def row_sets(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, and the rows' new bounds."""
    out = values.copy()
    keep = np.ones(len(out), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        out[a:b].sort()
    keep[1:] = out[1:] != out[:-1]
    keep[bounds[:-1][bounds[:-1] < len(out)]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def windows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` bytes that lie within a row, and their rows."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(row)) + (offsets[:-1] - np.cumsum(counts) + counts)[row], row


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; case counts."""
    up, down = _powers(max(19, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
