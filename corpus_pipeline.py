"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before kept. All but the last return
the columns of the documents. ``run`` writes and rereads every stage, so that no
work is done twice and a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalytics.llm.decontamination import without_benchmark
from vocalytics.llm.encoding import default_tokenizer
from vocalytics.llm.near_duplicates import near_duplicate_groups
from vocalytics.llm.packing import pack, token_pieces
from vocalytics.llm.pseudonyms import pseudonymize
from vocalytics.llm.quality import KEEP, fit_quality
from vocalytics.llm.queries import END_OF_TEXT, pseudonym_key
from vocalytics.sources.tables import new_folder, table_path, write_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the labels' model scores below ``KEEP``."""
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(model.score("text") >= KEEP)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates. Rows that
    repeat an id are one document; rows without an id stay."""
    gone = near_duplicate_groups(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark items."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal values in the texts."""
    return pseudonymize(docs, pseudonym_key(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack(token_pieces(docs, default_tokenizer(), END_OF_TEXT))


STAGES = [
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("decontamination", without_test_items),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_folder(spark, f"pipeline-{name}"))
    return docs
