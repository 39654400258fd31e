"""Text quality by regularised quadratic discriminant analysis.

A document becomes a few statistics of its characters and words, each
transformed to be roughly normal. Every class has a mean and a covariance
matrix of them, shrunk towards the pooled one and towards the diagonal. The
score compares the two log densities, whose Mahalanobis distances use
Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalytics.llm import texts as T

KEEP = 0.7
#: Shares of the pooled and of the diagonal covariance in that of each class.
POOLED, DIAGONAL = 0.1, 0.05
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOP = np.isin(_CODES, [ord(c) for c in ".,;:?'\"-()"])
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | T.WHITE_SPACE)
STATISTICS = 9


def _shares(flags: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.sqrt(np.add.reduceat(flags, starts, dtype=np.int64) / sizes)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Transformed statistics, a row per text; a text without words has zeros."""
    parts = [np.zeros((0, STATISTICS))]
    for data, offsets in T.slices(texts):
        words = T.split_words(data, offsets)
        n = np.diff(words.bounds)
        out = np.zeros((len(n), STATISTICS))
        full = np.flatnonzero(n)
        if len(full):
            n, size = n[full], np.diff(offsets)[full]
            rows, firsts = offsets[:-1][full], words.bounds[:-1][full]
            again = np.zeros(len(words.hashes), bool)
            again[1:] = words.hashes[1:] == words.hashes[:-1]
            again[firsts] = False
            _, ends = T.row_sets(words.hashes, words.bounds)
            columns = [
                np.log1p(n),
                np.log(np.add.reduceat(words.ends - words.starts, firsts) / n),
                *(_shares(kind[data], rows, size) for kind in (_UPPER, _SYMBOL, _DIGIT, _STOP)),
                _shares(again, firsts, n),
                np.log(np.diff(ends)[full]) / np.log1p(n),
                _shares(_SYMBOL[data[words.ends - 1]], firsts, n),
            ]
            out[full] = np.stack(columns, axis=1)
        parts.append(out)
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """Two normal densities; index 1 stands for good text."""

    means: np.ndarray
    #: Inverse lower Cholesky factors of the covariances.
    factors: np.ndarray
    #: Log density at the mean plus log share of the class.
    heights: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good text, between 0 and 1."""
        logs = [
            h - 0.5 * (((statistics - m) @ f.T) ** 2).sum(axis=1)
            for m, f, h in zip(self.means, self.factors, self.heights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    def score(self, text: Column | str) -> Column:
        """The score of each whole text."""
        return F.arrow_udf(lambda texts: pa.array(self.scores(document_statistics(texts))), "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the two classes to all ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Only sums and products of the statistics reach the driver. Labels that are
    null or have no document don't count; repeated ones count once. A class
    without documents gets the other's density, so that every score is the
    same; without any labels, all scores are 0.5.
    """
    statistics = F.arrow_udf(lambda texts: pa.array(list(document_statistics(texts)), pa.list_(pa.float64())), "array<double>")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    rows = docs.select("doc_id", statistics("text").alias("_x")).join(known, "doc_id")
    x = [F.col("_x")[i] for i in range(STATISTICS)]
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    sums = rows.groupBy("_quality").agg(
        F.count(F.lit(1)), F.array(*[F.sum(c) for c in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs])
    )
    counts, means, spreads = np.zeros(2), np.zeros((2, STATISTICS)), np.zeros((2, STATISTICS, STATISTICS))
    for quality, n, total, products in sums.collect():
        counts[quality], means[quality] = n, np.array(total) / n
        for (i, j), p in zip(pairs, products, strict=True):
            spreads[quality, i, j] = spreads[quality, j, i] = p / n
        spreads[quality] -= np.outer(means[quality], means[quality])
    return _densities(counts, means, spreads)


def _densities(counts: np.ndarray, means: np.ndarray, spreads: np.ndarray) -> QualityModel:
    if not counts.all():
        full = int(counts.argmax())
        means, spreads, counts = means[[full, full]], spreads[[full, full]], np.ones(2)
    shares = counts / counts.sum()
    pooled = np.tensordot(shares, spreads, 1)
    factors, heights = [], []
    for k in (0, 1):
        own = (1 - POOLED) * spreads[k] + POOLED * pooled
        own = (1 - DIAGONAL) * own + DIAGONAL * np.diag(np.diag(own)) + 1e-6 * np.eye(STATISTICS)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        heights.append(np.log(shares[k]) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.stack(factors), np.array(heights))
