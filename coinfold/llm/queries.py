"""Jobs over whole tables with production settings: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm import (bpe, html, neighbours, packing, passages, quality, rules, scoring, simhash, substrings,
                          toxicity, whitening)
from coinfold.llm.common import held_out, read

SEQUENCE_TOKENS = 4096
DOCUMENT_END = 1


def tokenizer(name: str) -> str:
    """A tokeniser file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    vectors = read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.search(vectors, F.col("vec_id") % 20 == 0, 20)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    labels = read(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.classify(read(spark, root, "documents"), labels, held_out(F.col("doc_id"), 5, 0))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read(spark, root, "documents"), width=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the decoded text."""
    path = tokenizer("byte_bpe_50k.json")
    rows = read(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    rows = rows.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("decoded"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    return rules.judge(read(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = substrings.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of each document."""
    return scoring.score_documents(read(spark, root, "documents"), held_out(F.col("doc_id"), 7, 2))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place all documents in training sequences; each piece comes with a digest of its ids."""
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, DOCUMENT_END)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place in a training sequence of every piece of every document."""
    return pack_documents(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return html.main_text(read(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.classify(read(spark, root, "documents"), labels, held_out(F.col("doc_id"), 4, 2))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whitened values of every embedding along the four components of most variance."""
    return whitening.whiten(read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    found = passages.remove_passages(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
