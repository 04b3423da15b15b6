"""Small helpers shared by the operators: reading tables, storing a step, splitting rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.session import checkpoint_root, ship_package

#: Weights of bytes and of their offsets in the hash of a stretch of text.
BYTE_HASHES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
POWERS = np.random.default_rng(8).integers(1, 2**62, 4093).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``<root>/<table>.parquet``, from any store that Spark can read.

    Rows reach Python a thousand at a time, because texts may be long.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from the copy in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose id falls in the fold that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_chunks(texts: list[str | None], size: int = 500_000) -> Iterator[list[str]]:
    """The texts in order, about half a megabyte at a time, with null as empty."""
    chunk: list[str] = []
    held = 0
    for text in texts:
        chunk.append(text or "")
        held += len(chunk[-1])
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all items of the runs [start, start + length), one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def weighted(data: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """A number for each byte at its offset in a stretch of text; their sum identifies the stretch."""
    far = np.nonzero(offset >= len(POWERS))[0]
    if not len(far):
        return BYTE_HASHES[data] * POWERS[offset]
    numbers = BYTE_HASHES[data] * POWERS[offset % len(POWERS)]
    # Offsets beyond the list get its weights again, times one that tells how often.
    again = (offset[far] // len(POWERS)).astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    again = (again ^ again >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    numbers[far] *= again | np.uint64(1)
    return numbers
