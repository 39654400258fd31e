"""Token totals for every context limit from one exact length histogram."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocalytics.llm.encoding import encoder
from vocalytics.sources.tables import new_folder, write_table

#: Lengths that one task sums; the sums of these ranges are then added up.
RANGE = 4096


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Counts documents by encoded length and sums from the longest down.

    Returns a row per length that occurs: ``length`` (tokens), ``documents``
    and ``tokens`` of that length, ``documents_from`` and ``tokens_from``
    (those of this length or more) and ``tokens_within``, the tokens left if
    every document is cut to this length. For a limit between two lengths,
    ``tokens_within`` is that of the next longer length less its
    ``documents_from`` for each token the limit is shorter. The first row whose
    ``documents_from`` is at most a share of all documents gives a quantile.

    Null and empty texts have length 0. Repeated rows count each time. No
    rows give no rows. Other columns are ignored.
    """
    count = F.arrow_udf(lambda texts: pa.array(encoder(tokenizer).count(texts)), "long")
    lengths = docs.select(count("text").alias("length"))
    counted = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    counted = write_table(
        counted.withColumns({"tokens": F.col("length") * F.col("documents"), "range": F.floor(F.col("length") / RANGE)}),
        new_folder(docs.sparkSession, "length-histogram"),
    )
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of lengths: as few as the longest text has ranges.
    ranges = counted.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    ranges = ranges.select("range", F.sum("d").over(later).alias("d"), F.sum("t").over(later).alias("t"))
    within = Window.partitionBy("range").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    summed = counted.withColumns(
        {"own_documents": F.sum("documents").over(within), "own_tokens": F.sum("tokens").over(within)}
    ).join(ranges, "range")
    total = counted.agg(F.sum("tokens").alias("all_tokens"))
    documents_from = F.col("own_documents") + F.coalesce("d", F.lit(0))
    tokens_from = F.col("own_tokens") + F.coalesce("t", F.lit(0))
    return summed.crossJoin(F.broadcast(total)).select(
        "length",
        "documents",
        "tokens",
        documents_from.alias("documents_from"),
        tokens_from.alias("tokens_from"),
        (F.col("all_tokens") - tokens_from + F.col("length") * documents_from).alias("tokens_within"),
    )
