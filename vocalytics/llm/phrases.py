"""Toivonen mining of frequent phrases, exact over all texts.

A sample of the word positions proposes phrases that may be frequent. A pass over
the whole texts then counts these together with their negative border: every
phrase that isn't proposed but whose two shorter parts are. A phrase of the border
that turns out frequent may be part of longer ones, so the next pass also counts
what can be built on it, up to the greatest length, and nothing is left open.

The first pass counts hashes, which may count too much but never too little. The
second counts the texts of those that reach the threshold. Sets of phrases are
tables of bits, of bounded size, that every task gets. Chance hits in them only make
a pass count more phrases than it has to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocalytics.llm import texts as T
from vocalytics.llm.key_bits import KeyBits
from vocalytics.sources.tables import new_folder, write_table

#: One of so many word positions is in the sample, and a phrase found there so often is proposed.
SAMPLED, PROPOSED = 16, 2
#: Rows that are ranked together, before the best of all are.
RANKED_PARTS = 64

_BYTES = np.arange(256)
#: Full stop, comma, semicolon, colon, exclamation and question mark, and line ends.
_PIECE_ENDS = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\v\f\r"])
_SEPARATORS = _PIECE_ENDS | (_BYTES == 32) | (_BYTES == 9)
_LOWER = _BYTES.astype(np.uint8)
_LOWER[65:91] += 32
_PLACE = np.uint64(0x9E3779B97F4A7C15)


class _Phrases:
    """All phrases of up to ``longest`` words in some consecutive rows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, longest: int):
        self.raw, self.words = data, T.split_words(data, offsets, _SEPARATORS)
        words, bounds = self.words, self.words.bounds
        self.n = len(words.hashes)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        piece = np.cumsum(_PIECE_ENDS[data])[words.starts] if self.n else np.empty(0, np.int64)
        breaks = np.zeros(self.n, np.int64)
        breaks[1:] = piece[1:] != piece[:-1]
        breaks[bounds[bounds < self.n]] = 1
        piece = np.cumsum(breaks)
        #: Keys of the phrases of 1, 2, ... words from each position, and whether they lie
        #: in one piece. Languages share words, so each has its own keys.
        self.keys, self.whole = [], []
        sums, lang = np.zeros(self.n, np.uint64), T.mix(langs)[self.row]
        for k in range(longest):
            size = max(0, self.n - k)
            sums = sums[:size] * _PLACE + words.hashes[k:]
            self.keys.append(T.mix(sums + lang[:size]))
            self.whole.append(piece[:size] == piece[k:])

    @cached_property
    def _spaced(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with one space after each, so that a phrase is one run of
        bytes, and where each starts and ends."""
        words, lengths = self.words, self.words.ends - self.words.starts
        ends = np.cumsum(lengths + 1)
        spaced = np.full(int(ends[-1]) if self.n else 0, 32, np.uint8)
        inside = np.ones(len(spaced), bool)
        inside[ends - 1] = False
        change = np.zeros(len(self.raw) + 1, np.int8)
        change[words.starts] += 1
        change[words.ends] -= 1
        spaced[inside] = _LOWER[self.raw[np.cumsum(change[:-1], dtype=np.int8) > 0]]
        return spaced, ends - lengths - 1, ends - 1

    def texts(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """The phrases of ``size`` words from the positions ``first``."""
        spaced, starts, ends = self._spaced
        length = ends[first + size - 1] - starts[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        at = np.arange(offsets[-1]) + np.repeat(starts[first] - offsets[:-1], length)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(spaced[at])).cast(pa.string())


def _both(parts: np.ndarray) -> np.ndarray:
    """Whether the phrases one word longer have both of their parts among ``parts``."""
    return parts[:-1] & parts[1:]


def _slices(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[pa.Array, _Phrases]]:
    """Phrases of slices of the batches, and the rows' languages."""
    for batch in batches:
        row = 0
        for data, offsets in T.slices(batch["text"]):
            own = batch.slice(row, len(offsets) - 1)
            row += own.num_rows
            yield own["lang"], _Phrases(data, offsets, own["lang_key"].to_numpy().view(np.uint64), longest)


def _counts(docs: DataFrame, longest: int, chosen: Callable[[_Phrases], list[np.ndarray]]) -> DataFrame:
    """How often each key of the ``chosen`` positions occurs, by phrase length."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _slices(batches, longest):
            keys = np.concatenate([own[at] for own, at in zip(phrases.keys, chosen(phrases), strict=True)])
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.mapInArrow(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a
    language, with their exact number ``n`` of occurrences, and the number of all
    words of each language.

    Words are separated by spaces and tabs and compared without the case of A-Z.
    A phrase doesn't reach over punctuation or a line end, and its occurrences
    may overlap. A null text is empty, a null ``lang`` is ``und``.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("lang_key", F.xxhash64("lang"))

    def sampled(phrases: _Phrases) -> list[np.ndarray]:
        # Drawn by what the slice holds, so that a task that runs again draws the same.
        drawn = np.random.default_rng(int(phrases.words.hashes.sum())).integers(0, SAMPLED, phrases.n) == 0
        return [drawn[: len(whole)] & whole for whole in phrases.whole]

    sample = _counts(docs, longest, sampled).where(F.col("n") >= PROPOSED).select("key")
    proposed = KeyBits(write_table(sample, new_folder(spark, "proposed-phrases")))

    def with_border(phrases: _Phrases) -> list[np.ndarray]:
        shorter = zip(phrases.keys[:-1], phrases.whole[1:], strict=True)
        return [phrases.whole[0], *(whole & _both(proposed.has(keys)) for keys, whole in shorter)]

    counted = _counts(docs, longest, with_border).where(F.col("n") >= least).select("key")
    frequent = KeyBits(write_table(counted, new_folder(spark, "frequent-keys")))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases in _slices(batches, longest):
            first, size, own = [], [], []
            # The first pass has counted all words. Of longer phrases it has left out
            # those that hold a frequent one which was not proposed.
            for k, (keys, whole, earlier) in enumerate(zip(phrases.keys, phrases.whole, with_border(phrases), strict=True)):
                wanted = earlier & frequent.has(keys)
                if k:
                    wanted |= whole & ~earlier & _both(shorter)
                shorter = wanted
                at = np.flatnonzero(wanted)
                first.append(at)
                size.append(np.full(len(at), k + 1))
                own.append(keys[at])
            first, size, own = (np.concatenate(c) for c in (first, size, own))
            _, at, n = np.unique(own, return_index=True, return_counts=True)
            first, size = first[at], size[at]
            texts = phrases.texts(first, size)
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(phrases.row[first])), texts, pa.array(n)], names=["lang", "phrase", "n"])
            total = np.bincount(phrases.row, minlength=len(lang))
            yield pa.RecordBatch.from_arrays([lang, pa.nulls(len(lang), pa.string()), pa.array(total)], names=["lang", "phrase", "n"])

    found = docs.mapInArrow(named, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = write_table(found.where(F.col("phrase").isNull() | (F.col("n") >= least)), new_folder(spark, "phrases"))
    totals = found.where("phrase is null").select("lang", F.col("n").alias("all_words"))
    return found.where("phrase is not null").withColumn("words", F.size(F.split("phrase", " "))), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language whose words belong together most.

    A phrase of 2 to ``longest`` words with ``a`` occurrences, ``least`` or more, is
    cut after each word into parts with ``l`` and ``r``. Its score is the least of
    floor(1000 * a * n / (l * r)), where ``n`` counts all words of the language, and
    ``l`` and ``r`` are those of that cut, the earliest of equal ones. Phrases that
    only occur inside one longer phrase are left out. ``rank`` goes by score, ``a``
    and the bytes of the phrase. See ``frequent_phrases`` for what counts.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    exact = "decimal(15,0)"
    parts = phrases.select("lang", "phrase", F.col("n").cast(exact).alias("part_n"))
    left, right = (parts.select("lang", F.col("phrase").alias(side), F.col("part_n").alias(side[0])) for side in ("left", "right"))

    def side(first: int, size) -> F.Column:
        return F.concat_ws(" ", F.slice(F.split("phrase", " "), first, size))

    longer = phrases.where("words > 1")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": side(1, F.col("k")), "right": side(F.col("k") + 1, F.col("words") - F.col("k"))})
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(F.broadcast(totals), "lang")
    scored = cuts.withColumn("score", F.expr(f"(1000 * cast(n as {exact}) * cast(all_words as {exact})) div (l * r)"))
    lowest = scored.groupBy("lang", "phrase", "words", F.col("n").alias("a"), "all_words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Counts only fall as phrases grow, so those one word longer decide.
    ends = F.array(side(1, F.col("words") - 1), side(2, F.col("words") - 1))
    inside = phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), F.col("n").alias("a")).distinct()
    chosen = lowest.join(inside, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"),
        F.col("all_words").alias("n"), F.col("cut.score").alias("score"),
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)).alias("part")
    for groups in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        chosen = chosen.select("lang", "phrase", "a", "l", "r", "n", "score", part).withColumn("rank", rank)
        chosen = chosen.where(F.col("rank") <= best)
    return chosen.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
