"""Removes passages that repeat across documents, exact to the word.

A run of ``RUN_WORDS`` words that an earlier place has in the same order is
repeated, wherever it starts and ends. Digests of all runs would be many times
the text, so a first pass compares samples of shorter ones, chosen by their
content so that every run holds at least one. Only where samples repeat does the
second pass compare every run. The earliest place of each, by document id and
position, is its original.

Shorter sentences, at line ends and after full stops, question and exclamation
marks, are compared too: repeated ones go if they make up a passage of as many
words with what is repeated next to them, as licence lines in a new order do.
Whole texts are compared so that copies of any length are found.

Texts are most of the data, so only those move that a pass needs: tables of bits
tell which documents share samples, and which lose something. A chance hit moves a
text for nothing.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocalytics.llm import texts as T
from vocalytics.llm.key_bits import KeyBits
from vocalytics.sources.tables import new_folder, write_table

#: Words in a run worth removing, and in the samples that lead to it.
RUN_WORDS, SAMPLE_WORDS = 20, 8
#: Shorter sentences say too little to be compared on their own.
SENTENCE_WORDS = 4
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".?!"])
_LINE_END = 10
#: Characters of scripts that put no spaces between words: Thai, Lao, Tibetan,
#: Burmese, Khmer, Chinese and Japanese. Marks stay with the letter before.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF)):
    _UNSPACED[_first : _last + 1] = [unicodedata.category(chr(c))[0] != "M" for c in range(_first, _last + 1)]
_PLACES = pa.list_(pa.struct([("at", pa.int32()), ("digest", pa.int64())]))
_SAMPLES = pa.struct([("whole", pa.int64()), ("sentences", _PLACES), ("samples", pa.list_(pa.int64()))])
_CUT = pa.struct(
    [
        ("text", pa.string()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def _split(data: np.ndarray, offsets: np.ndarray) -> T.Words:
    """Words between white space; each letter of an unspaced script is one."""
    leads = np.flatnonzero(data >= 0xE0)
    if not len(leads):
        return T.split_words(data, offsets)
    a, b, c = (data[leads + k].astype(np.int64) for k in range(3))
    # Four bytes from U+20000 on are Chinese, those before are mostly symbols.
    alone = np.where(a < 0xF0, _UNSPACED[((a & 15) << 12 | (b & 63) << 6 | c & 63) & 0xFFFF], (a == 0xF0) & (b >= 0xA0))
    cuts = leads[alone]
    return T.split_words(data, offsets, cuts=cuts[cuts > 0])


def _in_order(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A digest of the words from each of ``firsts`` to the next."""
    if not len(firsts):
        return np.empty(0, np.int64)
    place = np.arange(len(hashes)) - np.repeat(firsts, np.diff(np.append(firsts, len(hashes))))
    # The place of a word counts, so that its order does.
    mixed = T.mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return T.mix(np.add.reduceat(mixed, firsts)).view(np.int64)


def _whole(words: T.Words) -> np.ndarray:
    """A digest of each row; 0 for one without words."""
    filled = np.diff(words.bounds) > 0
    out = np.zeros(len(filled), np.int64)
    out[filled] = _in_order(words.hashes, words.bounds[:-1][filled])
    return out


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _digests(hashes: np.ndarray, size: int) -> np.ndarray:
    """Digests of every ``size`` neighbouring words, across rows too."""
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return T.mix(out)


def _run_starts(words: T.Words) -> np.ndarray:
    """First words of all runs that lie within a row."""
    counts = np.maximum(np.diff(words.bounds) - RUN_WORDS + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(counts.sum()) + np.repeat(words.bounds[:-1] - ends + counts, counts)


def _sentences(words: T.Words) -> np.ndarray:
    """Whether a sentence starts at each word, and at the end."""
    new = np.zeros(len(words.hashes) + 1, bool)
    new[words.bounds] = True
    new[1:][_ENDS[words.data[words.ends - 1]]] = True
    lines = np.flatnonzero(words.data == _LINE_END)
    new[np.searchsorted(words.starts, lines)] = True
    return new


def _places(words: T.Words, at: np.ndarray, digests: np.ndarray) -> pa.Array:
    """Rows' lists of places, as word numbers in the row, and digests."""
    ends = np.searchsorted(at, words.bounds)
    own = at - np.repeat(words.bounds[:-1], np.diff(ends))
    rows = pa.StructArray.from_arrays([pa.array(own.astype(np.int32)), pa.array(digests.view(np.int64))], fields=list(_PLACES.value_type))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows)


def _samples(texts: pa.Array) -> pa.Array:
    """Digests of each whole text, its short sentences and the least sample in
    each run."""
    wholes, sentences, samples, span = [], [], [], RUN_WORDS - SAMPLE_WORDS + 1
    for data, offsets in T.slices(texts):
        words = _split(data, offsets)
        wholes.append(_whole(words))
        firsts = np.flatnonzero(_sentences(words))
        sizes, firsts = np.diff(firsts), firsts[:-1]
        compared = (sizes >= SENTENCE_WORDS) & (sizes < RUN_WORDS)
        sentences.append(_places(words, firsts[compared], _in_order(words.hashes, firsts)[compared]))
        runs = _run_starts(words)
        every, chosen = np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(runs):
            every = _digests(words.hashes, SAMPLE_WORDS)
            least = np.zeros(len(every) + span - 1, np.uint64)
            least[runs + span - 1] = _sliding(every, span, np.minimum)[runs]
            # A sample is chosen if it is the least of any run around it.
            chosen = np.flatnonzero(_sliding(least, span, np.maximum) == every)
        ends = np.searchsorted(chosen, words.bounds)
        samples.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(every[chosen].view(np.int64))))
    if not wholes:
        return pa.array([], _SAMPLES)
    columns = [pa.array(np.concatenate(wholes)), pa.concat_arrays(sentences), pa.concat_arrays(samples)]
    return pa.StructArray.from_arrays(columns, fields=list(_SAMPLES))


def _runs(texts: pa.Array, samples: pa.Array) -> pa.Array:
    """Places and digests of the runs whose least sample is in ``samples``."""
    parts, row = [], 0
    for data, offsets in T.slices(texts):
        words = _split(data, offsets)
        known = samples.slice(row, len(offsets) - 1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        row += len(offsets) - 1
        runs, digests = _run_starts(words), np.empty(0, np.uint64)
        if len(runs):
            least = _sliding(_digests(words.hashes, SAMPLE_WORDS), RUN_WORDS - SAMPLE_WORDS + 1, np.minimum)
            runs = runs[np.isin(least[runs], known)]
            digests = _digests(words.hashes, RUN_WORDS)[runs]
        parts.append(_places(words, runs, digests))
    return pa.concat_arrays(parts) if parts else pa.array([], _PLACES)


def _cut(texts: pa.Array, runs: pa.Array, sentences: pa.Array, copies: pa.Array) -> pa.Array:
    out, row = [], 0
    for data, offsets in T.slices(texts):
        words = _split(data, offsets)
        new, wholes = _sentences(words), _whole(words)
        for i in range(len(offsets) - 1):
            raw = data[offsets[i] : offsets[i + 1]].tobytes()
            run, sentence, copy = runs[row].as_py(), sentences[row].as_py(), copies[row].as_py()
            row += 1
            spans = []
            if copy and int(wholes[i]) in copy:
                spans = [(0, len(raw))]
            elif run or sentence:
                a, b = words.bounds[i], words.bounds[i + 1]
                # White space before the first word goes with it.
                starts = np.concatenate([[0], words.starts[a + 1 : b] - offsets[i], [len(raw)]])
                passages = _passages(np.array(run, np.int64), np.array(sentence, np.int64), np.flatnonzero(new[a:b]), b - a)
                spans = [(int(starts[first]), int(starts[end])) for first, end in passages]
            out.append(_without(raw, spans))
    return pa.array(out, _CUT)


def _passages(runs: np.ndarray, repeated: np.ndarray, sentences: np.ndarray, n: int) -> list[tuple[int, int]]:
    """First words and ends of the passages that the repeated runs and
    sentences make up, in a text of ``n`` words.

    One very short sentence between a passage and other text stays, as a stock
    phrase that happens to stand there in both places. Among other short ones,
    as in a list, it belongs to the passage.
    """
    bounds = np.append(sentences, n)
    runs, repeated = runs[runs + RUN_WORDS <= n], repeated[repeated < n]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.concatenate([runs, repeated]), 1)
    np.add.at(change, np.concatenate([runs + RUN_WORDS, bounds[np.searchsorted(bounds, repeated, "right")]]), -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    out = []
    for first, end in np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist():
        if end - first < RUN_WORDS:
            continue
        own = bounds[(bounds >= first) & (bounds <= end)].tolist()
        after, before = [*own, end][:3], [first, *own][-3:]
        if first and own[:1] == [first] and _stock_phrase(*np.diff(after)):
            first = after[1]
        if end < n and own[-1:] == [end] and _stock_phrase(*np.diff(before)[::-1]):
            end = before[-2]
        out.append((first, end))
    return out


def _stock_phrase(size: int, neighbour: int = 0) -> bool:
    return size < SENTENCE_WORDS <= neighbour


def _without(raw: bytes, spans: list[tuple[int, int]]) -> dict:
    """The text without the spans, which are returned in code points."""
    kept, removed, at, place = [], [], 0, 0
    for start, end in spans:
        before, gone = raw[at:start].decode(), raw[start:end].decode()
        kept.append(before)
        removed.append({"start": place + len(before), "end": place + len(before) + len(gone)})
        place += len(before) + len(gone)
        at = end
    return {"text": "".join([*kept, raw[at:].decode()]), "removed": removed}


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier place already has.

    Returns a row per row of ``docs``: ``doc_id``, ``text`` and ``removed``, the
    spans taken out, as code point offsets in the original text. White space
    after a passage goes with it. Words are compared without the case of A-Z.
    The place with the smallest document id keeps the passage; within one
    document the first does. A copy of a whole document is left empty, however
    short it is. A null text stays null, and one without words as it is. Rows
    without an id count as the earliest and lose nothing. Of rows that repeat an
    id, each loses what any of them would.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    samples = F.arrow_udf(_samples, "whole long, sentences array<struct<at:int,digest:long>>, samples array<long>")
    runs = F.arrow_udf(_runs, "array<struct<at:int,digest:long>>")
    cut = F.arrow_udf(_cut, "text string, removed array<struct<start:long,end:long>>")

    texts = write_table(docs.select("doc_id", samples("text").alias("s")).select("doc_id", "s.*"), new_folder(spark, "samples"))
    copies = _later(texts.where("whole != 0").select("doc_id", "whole"), "whole", "doc_id").distinct()
    # What a copy holds, its original holds too.
    texts = texts.join(copies, ["doc_id", "whole"], "left_anti")
    sentences = texts.select("doc_id", F.explode("sentences").alias("s")).select("doc_id", "s.*")
    sentences = _later(sentences, "digest", "doc_id", "at")

    own = texts.select("doc_id", F.explode("samples").alias("sample"))
    common = own.groupBy("sample").count().where("count > 1").select("sample")
    marked = own.join(common, "sample").groupBy("doc_id").agg(F.collect_set("sample").alias("samples"))
    marked = write_table(marked.withColumnRenamed("doc_id", "id"), new_folder(spark, "shared-samples"))

    docs = docs.select("doc_id", "text")
    # Rows without an id are originals of others.
    found = docs.where(_among(marked, "id")).join(marked, F.col("doc_id").eqNullSafe(F.col("id")))
    found = found.select("doc_id", F.explode(runs("text", "samples")).alias("r")).select("doc_id", "r.*")
    found = _later(write_table(found, new_folder(spark, "runs")), "digest", "doc_id", "at")

    repeated = found.select("doc_id", F.col("at").alias("run"))
    repeated = repeated.unionByName(sentences.select("doc_id", F.col("at").alias("sentence")), allowMissingColumns=True)
    repeated = repeated.unionByName(copies, allowMissingColumns=True).groupBy("doc_id")
    repeated = repeated.agg(*(F.collect_set(c).alias(c) for c in ("run", "sentence", "whole")))
    repeated = write_table(repeated, new_folder(spark, "repeated"))

    loses = _among(repeated, "doc_id")
    joined = docs.where(loses).join(repeated, "doc_id", "left")
    done = joined.select("doc_id", F.col("text").isNull().alias("none"), cut("text", "run", "sentence", "whole").alias("cut"))
    done = done.select("doc_id", F.when(~F.col("none"), F.col("cut.text")).alias("text"), F.col("cut.removed").alias("removed"))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    return done.unionByName(docs.where(~loses).select("doc_id", "text", nothing.alias("removed")))


def _among(rows: DataFrame, column: str) -> Column:
    """Whether ``doc_id`` is in the ``column`` of ``rows``; it may be true for others."""
    known = KeyBits(rows.select(F.xxhash64(column).alias("key")))

    def has(keys: pa.Array) -> pa.Array:
        return pa.array(known.has(keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(has, "boolean")(F.xxhash64("doc_id"))


def _later(rows: DataFrame, digest: str, *place: str) -> DataFrame:
    """The rows whose digest an earlier place has. They move once."""
    rank = F.rank().over(Window.partitionBy(digest).orderBy(*place))
    return rows.withColumn("rank", rank).where("rank > 1").drop("rank")
