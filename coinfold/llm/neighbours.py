"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and lifted onto the sphere, where the largest
inner product is the smallest distance.  A table cuts a few Gaussian projections
into slots; a bucket is one slot of each.  A query visits the buckets around its own
in the order in which a near vector is likely to be there.  The candidates of all
tables are scored exactly on the original vectors and merged.  How many buckets a
query visits is set so that some sample queries find their true neighbours.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.llm.common import stored

FOUND = "query long, ids array<long>, scores array<double>"


@dataclass
class Tables:
    """Projections (table, function, dimension), slot width and the norm that scales vectors."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    norm: float

    def positions(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Where vectors lie on every projection, in slots: (vector, table, function)."""
        x = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if queries else self.norm)
        rest = np.sqrt(np.clip(1 - (x * x).sum(1), 0, None)) * (not queries)
        x = np.column_stack((x, rest))
        return np.einsum("nd,tfd->ntf", x, self.projections) / self.width + self.shifts

    def probes(self, queries: np.ndarray, number: int | None = None) -> np.ndarray:
        """Buckets to visit, likeliest first: (query, table, probe, function)."""
        at = self.positions(queries, True)
        slot = np.floor(at)
        inside = at - slot
        steps = np.array(list(itertools.product(range(-3, 4), repeat=at.shape[2])))
        # Distance from the query to the nearest edge of the other slot.
        gap = np.where(steps > 0, steps - inside[:, :, None], np.where(steps < 0, inside[:, :, None] - steps - 1, 0))
        order = np.argsort((gap ** 2).sum(-1), axis=-1, kind="stable")[..., :number]
        return (slot[:, :, None] + steps[order]).astype(np.int64)


def stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores, ties to smaller ids."""
    if len(ids) > 4 * k:
        least = np.partition(scores, -k)[-k]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def scored(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best k rows for each query, by exact inner product."""
    ids, out = rows["vec_id"].to_numpy(), []
    if len(ids) and len(queries):
        matrix = stack(rows["vector"])
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            for query, scores in zip(part["query"], stack(part["vector"]) @ matrix.T):
                out.append((query, *best(ids, scores, k)))
    return pd.DataFrame(out, columns=["query", "ids", "scores"])


def usable(vector: Column) -> Column:
    """Neither null, zero nor with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_probes(queries: DataFrame, rows: DataFrame, tables: Tables, k: int, recall: float) -> int:
    """Fewest buckets a table with which the sampled queries find enough of their true neighbours."""
    sample = queries.toPandas()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield scored(sample, part, k)

    pairs = rows.mapInPandas(nearest, FOUND).select("query", F.inline(F.arrays_zip("ids", "scores")))
    order = Window.partitionBy("query").orderBy(F.desc("scores"), "ids")
    true = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query", F.col("ids").alias("vec_id"))
    near = rows.join(F.broadcast(true), "vec_id").select("query", "vector").toPandas()
    slots = np.floor(tables.positions(stack(near["vector"]), False)).astype(np.int64)
    place = dict(zip(sample["query"], range(len(sample))))
    visited = tables.probes(stack(sample["vector"]))[[place[q] for q in near["query"]]]
    hit = (visited == slots[:, :, None]).all(-1)
    first = np.where(hit.any(-1), hit.argmax(-1), hit.shape[-1] - 1).min(1)
    return int(np.quantile(first, recall, method="higher")) + 1


def search(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.96, n_tables: int = 4,
           n_functions: int = 3, width: float = 1.0, sample: int = 100, block: int = 50_000,
           seed: int = 5) -> DataFrame:
    """Up to ``k`` nearest other vectors of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, all of one dimension.  Unusable vectors take no
    part, and neither do rows without an id.  ``sample`` queries set the number of
    visited buckets; every row is indexed.  Of exact copies of a vector only the
    k + 1 smallest ids can be among the nearest, so others are queries only.  A bucket
    is split into blocks of about ``block`` rows of the table at most.
    """
    rows = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows_indexed = stored(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1))
    asked = rows.where(is_query)
    queries = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("query")))
    head = rows_indexed.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("d"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).alias("norm")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not head.n or not queries.take(1):
        return vectors.sparkSession.createDataFrame([], result)
    random = np.random.default_rng(seed)
    tables = Tables(random.normal(size=(n_tables, n_functions, head.d + 1)),
                    random.uniform(size=(n_tables, n_functions)), width, head.norm)
    probes = choose_probes(queries.orderBy(F.xxhash64("query")).limit(sample), rows_indexed, tables, k, recall)
    blocks = -(-head.n // block)

    def keyed(row_ids: np.ndarray, buckets: np.ndarray) -> list[list[int]]:
        """Bucket numbers with their table in front, as one long each."""
        key = np.arange(n_tables)[None, :, None] + np.zeros(buckets.shape[:3], np.int64)
        for f in range(n_functions):
            key = key * 1024 + (buckets[..., f] + 512) % 1024
        return list(key.reshape(len(row_ids), -1))

    @F.pandas_udf("array<long>")
    def own_buckets(vector: pd.Series) -> pd.Series:
        slots = np.floor(tables.positions(stack(vector), False)).astype(np.int64)[:, :, None]
        return pd.Series(keyed(vector.index, slots), dtype=object)

    @F.pandas_udf("array<long>")
    def visited(vector: pd.Series) -> pd.Series:
        return pd.Series(keyed(vector.index, tables.probes(stack(vector), probes)), dtype=object)

    own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    index = rows_indexed.select("vec_id", F.col("vector").alias("candidate"), own_block.alias("block"),
                                F.explode(own_buckets("vector")).alias("bucket"))
    asks = queries.select("query", "vector", F.explode(visited("vector")).alias("bucket")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return scored(left, right.rename(columns={"candidate": "vector"}), k + 1)

    found = asks.groupBy("bucket", "block").cogroup(index.groupBy("bucket", "block")).applyInPandas(compare, FOUND)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(np.concatenate(parts["ids"].to_list()), return_index=True)
        return pd.DataFrame([(parts["query"].iloc[0], *best(ids, np.concatenate(parts["scores"].to_list())[at], k + 1))],
                            columns=["query", "ids", "scores"])

    merged = found.groupBy("query").applyInPandas(merge, FOUND).join(queries, "query")
    # Copies of a query vector share its list; each leaves itself out.
    pairs = F.filter(F.arrays_zip("ids", "scores"), lambda p: p.ids != F.col("vec_id"))
    return (asked.join(merged, "vector").select(F.col("vec_id").alias("query_id"), F.posexplode(F.slice(pairs, 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.ids").alias("vec_id"),
                    F.col("col.scores").alias("score")))
