"""Near-duplicate detection with 64-bit fingerprints and covering hash tables.

A fingerprint bit is the majority of that bit over the hashes of a document's word
shingles.  To find all fingerprints within ``max_bits`` of each other, every bit
position gets a vector of ``max_bits + 1`` bits, and each non-zero vector v is a
table whose key is the fingerprint masked to the positions whose vector has an odd
overlap with v.  ``max_bits`` positions never span all vectors, so for any such
pair some v is even on every position that differs: the pair shares that key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import stored
from coinfold.llm.components import connected_components


def fingerprint_of(text: str | None, width: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[k:k + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """Fingerprint (long) of the lower-cased ``width``-word shingles of a whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return of(text)


def covering_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks such that any pair within ``max_bits`` agrees under one of them."""
    vectors = [position % (2 ** (max_bits + 1) - 1) + 1 for position in range(64)]
    masks = [sum((v & vector).bit_count() % 2 << position for position, vector in enumerate(vectors))
             for v in range(1, 2 ** (max_bits + 1))]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def roots_in_bucket(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one bucket, the first one that it reaches by links.

    Each search step compares one fingerprint with those not reached yet.  A dense
    bucket is reached after few steps, so the cost isn't that of all its pairs.
    """
    # Unsigned, because bits of signed numbers are counted in their absolute value.
    bits = prints.view(np.uint64)
    roots = np.arange(len(prints))
    rest = np.arange(len(prints))
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(bits[rest] ^ bits[queue.pop()]) <= max_bits
            found, rest = rest[near], rest[~near]
            roots[found] = root
            queue.extend(found.tolist())
    return prints[roots]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Of the pairs in a bucket only a spanning tree is returned, which leaves the
    connected components as they are.
    """
    tables = F.explode(F.array(*[F.struct(F.lit(k).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                                 for k, m in enumerate(covering_masks(max_bits))]))
    buckets = (prints.select("fp", tables.alias("at")).groupBy("at.table", "at.key")
               .agg(F.collect_list("fp").alias("prints")).where(F.size("prints") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def spanning(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            out = []
            for row in rows:
                own = np.asarray(row, np.int64)
                roots = roots_in_bucket(own, max_bits)
                out.append([{"a": a, "b": b} for a, b in zip(own.tolist(), roots.tolist()) if a != b])
            yield pd.Series(out, dtype=object)

    return buckets.select(F.inline(spanning("prints"))).distinct()


def near_duplicates(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the
    group.  Null and empty texts have fingerprint 0 and link like any other.  Rows
    that share a doc_id each get a row; a null doc_id never names a group unless
    all ids of the group are null.  Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fp"), max_bits))
    linked = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.select("fp", "root").join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
