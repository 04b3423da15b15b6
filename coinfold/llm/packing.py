"""Packing token pieces into training sequences of fixed length with best fit.

Documents are tokenised and cut only where they exceed a sequence.  Pieces are
range-sorted by length, so each has a rank among the pieces of its length, and
pieces of one length are interchangeable.  Packing then goes in supersteps: a
successor sweep, from the longest piece down, gives each piece the smallest gap
that holds it; where more pieces want a gap size than there are gaps, the lower
ranks win and the rest take the next larger gap; gaps shrink, and the next
superstep starts.  A sweep works on runs of ranks and runs of sequences, of which
there are at most as many as there are lengths, whatever the number of pieces.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinfold.llm.bpe import vocabulary
from coinfold.llm.common import stored, text_chunks

PIECE = "array<struct<piece:int,start:long,length:long,ids:binary>>"
#: Ranks are counted in blocks of pieces, so that a very common length is ranked by many tasks.
RANK_BLOCKS = 256


def token_pieces(docs: DataFrame, path: str, size: int, end_id: int) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids.

    A document is its token ids and ``end_id``; a null or empty text is that id
    alone.  ``ids`` holds little-endian unsigned 32-bit integers.  Only documents
    longer than ``size`` are cut.
    """

    @F.pandas_udf(PIECE)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(path)
        for texts in batches:
            out = []
            for chunk in text_chunks(texts.tolist()):
                ids, counts = vocab.encode(chunk)
                for own in np.split(ids.astype("<u4"), np.cumsum(counts)[:-1]):
                    own = np.append(own, np.uint32(end_id)).astype("<u4")
                    out.append([{"piece": k, "start": s, "length": len(own[s:s + size]),
                                 "ids": own[s:s + size].tobytes()}
                                for k, s in enumerate(range(0, len(own), size))])
            yield pd.Series(out, dtype=object)

    return docs.select("doc_id", F.inline(pieces("text")))


def sweep(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``size``.

    Returns runs (length, first rank, number, first sequence, offset): the pieces
    of that length with these ranks go to consecutive sequences at that offset.
    """
    left = dict(counts)
    ranks = dict.fromkeys(counts, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def put(length: int, number: int, first: int, gap: int, target: dict) -> None:
        runs.append((length, ranks[length], number, first, size - gap))
        ranks[length] += number
        left[length] -= number
        if not left[length]:
            del left[length]
        if gap > length:
            target.setdefault(gap - length, []).append((first, number))

    while left:
        # Open as many sequences as the rest needs at least, with its longest pieces.
        need = -(-sum(length * n for length, n in left.items()) // size)
        for length in sorted(left, reverse=True):
            number = min(left[length], need if 2 * length <= size else left[length])
            if number <= 0:
                break
            put(length, number, opened, size, gaps)
            opened += number
            need -= number
        placed = True
        while placed and left:
            placed, shrunk, open_sizes = False, {}, sorted(gaps)
            for length in sorted(left, reverse=True):
                at = bisect.bisect_left(open_sizes, length)
                while length in left and at < len(open_sizes):
                    gap = open_sizes[at]
                    first, number = gaps[gap].pop()
                    taken = min(number, left[length])
                    if taken < number:
                        gaps[gap].append((first + taken, number - taken))
                    put(length, taken, first, gap, shrunk)
                    placed = True
                    if not gaps[gap]:
                        del gaps[gap]
                        open_sizes.pop(at)
            for gap, found in shrunk.items():
                gaps.setdefault(gap, []).extend(found)
    return runs


def ranked(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0, among the pieces of equal length, without one task per length."""
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BLOCKS)).cast("int")
    rows = pieces.withColumn("block", block)
    sizes = rows.groupBy("length", "block").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("block")) - F.col("count")
    offsets = sizes.select("length", "block", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "block").orderBy(*order)) - 1
    return (rows.withColumn("inside", inside).join(offsets, ["length", "block"])
            .withColumn("rank", F.col("inside") + F.col("before")).drop("inside", "before", "block"))


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns doc_id, piece and length.

    Lengths are from 1 to ``size``.  Every piece is placed; sequences are gapless
    from offset 0.  An empty table gives an empty result.
    """
    pieces = stored(pieces)
    # At most ``size`` rows: one for each length.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(sweep(counts, size)), np.int64).reshape(-1, 5)
    lengths = np.unique(runs[:, 0])
    bounds = np.append(np.searchsorted(runs[:, 0], lengths), len(runs))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own, ranks = length.to_numpy(), rank.to_numpy()
        at = np.zeros(len(own), np.int64)
        for k in np.unique(np.searchsorted(lengths, own)).tolist():
            rows = np.nonzero(own == lengths[k])[0]
            start, end = bounds[k], bounds[k + 1]
            at[rows] = start + np.searchsorted(runs[start:end, 1], ranks[rows], side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 3] + ranks - runs[at, 1], "offset": runs[at, 4]})

    return (ranked(pieces, ["doc_id", "piece"]).withColumn("place", place("length", "rank"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))
