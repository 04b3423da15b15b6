"""From raw documents to packed training sequences, in five stages.

Every stage gets what the one before kept, and its result is written before the next
one reads it.  Documents of low quality and toxic ones go, one of each group of near
duplicates stays, text that repeats earlier documents is cut out, and the rest is
packed.  A stage on an empty table returns an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm import quality, queries, simhash, substrings, toxicity
from coinfold.llm.common import held_out, read
from coinfold.session import work_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = docs.select(*COLUMNS)
    model = quality.train(rows, labels, held_out(F.col("doc_id"), 5, 0))
    return rows.where(quality.score(quality.statistics(F.col("text")), model) >= 0.3)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    rows = docs.select(*COLUMNS)
    model = toxicity.train(rows, labels, held_out(F.col("doc_id"), 4, 2))
    return rows.where(toxicity.score(F.col("text"), model) < 0.3)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with that id stay together; rows without an id stay if their group has no other.
    """
    found = simhash.near_duplicates(docs, width=4, max_bits=4)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 100 bytes and more that earlier documents have.

    Bytes of a character that was cut in two are dropped.  A document may be left empty.
    Rows that share an id share its lang and source.
    """
    found = substrings.remove_repeats(docs)
    about = docs.groupBy("doc_id").agg(F.first("lang").alias("lang"), F.first("source").alias("source"))
    text = F.when(F.col("text").isNull(), None).when(F.col("n_removed") == 0, F.col("text")) \
        .otherwise(substrings.whole_characters(F.col("kept")))
    found = found.select(F.col("doc_id").alias("id"), text.alias("text"))
    return found.join(about, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"), "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return queries.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_distinct),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    target = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
