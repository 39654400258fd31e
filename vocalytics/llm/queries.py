"""The operators over the tables of one folder, with production parameters."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.llm.decontamination import benchmark_matches
from vocalytics.llm.encoding import default_tokenizer
from vocalytics.llm.length_histogram import length_histogram
from vocalytics.llm.near_duplicates import near_duplicate_groups
from vocalytics.llm.nearest import nearest_neighbours
from vocalytics.llm.packing import pack, token_pieces
from vocalytics.llm.page_text import main_text
from vocalytics.llm.phrases import collocations
from vocalytics.llm.quality import KEEP, fit_quality
from vocalytics.llm.pseudonyms import pseudonymize
from vocalytics.llm.sharding import shard_documents
from vocalytics.llm.substring_dedup import without_repeated_passages
from vocalytics.llm.suffix_dedup import without_repeated_bytes
from vocalytics.llm.whitening import finite_vectors, whiten
from vocalytics.sources.tables import table_path

#: Closes a document in the packed sequences.
END_OF_TEXT = 2


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret set as ``vocalytics.pseudonym.secret``. Without one, the session
    draws its own: pseudonyms then link texts within the session alone."""
    name = "vocalytics.pseudonym.secret"
    if not spark.conf.get(name, ""):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of the fit."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Exact token totals of all documents for every context limit."""
    return length_histogram(_read(spark, root, "documents"), default_tokenizer())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = token_pieces(_read(spark, root, "documents"), default_tokenizer(), END_OF_TEXT)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return benchmark_matches(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(_read(spark, root, "documents"), shingle_size=3, percent=85)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return without_repeated_passages(_read(spark, root, "documents"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms for personal values."""
    return pseudonymize(_read(spark, root, "documents"), pseudonym_key(spark)).select("doc_id", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    vectors = _read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, for 40 shards of near equal bytes."""
    docs = _read(spark, root, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_documents(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_read(spark, root, "pages"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 main whitened components of every vector, a row for each.

    Components are fitted to fixed-point entries of 1/64, moved by a million.
    ``deviation`` is the squared distance of ``n`` times the vector from the sum of
    all, or null if that passes 64 bits.
    """
    vectors = finite_vectors(_read(spark, root, "embeddings"), "embedding")
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    done = whiten(vectors.select("vec_id", fixed.alias("x")), "x", components=32)
    sums = done.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"), F.count("x").alias("n"))
    sums = sums.orderBy("at").collect()
    n, total = (sums[0]["n"], [r["total"] for r in sums]) if sums else (0, [])
    apart = F.zip_with("x", F.array(*map(F.lit, total)).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda all_, d: F.try_add(all_, F.try_multiply(d, d)))
    rows = done.select("vec_id", deviation.alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get("explained", F.col("at")).alias("explained"),
        "identity_error",
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    best = collocations(_read(spark, root, "documents"), longest=5, least=100, best=2000)
    return best.withColumn("rank", F.col("rank").cast("long"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the strings of 400 bytes that occur twice."""
    done = without_repeated_bytes(_read(spark, root, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    done = done.select("doc_id", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept")
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return done.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
