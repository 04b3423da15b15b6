"""Removal of passages of words that earlier documents have, by relative Lempel-Ziv parsing.

Every document is both reference and text.  It falls into blocks: stretches of windows
that have the same leading gram, the one with the smallest identifier among the grams of
a window.  The same words thus give the same blocks wherever they stand, and a table
that all tasks build together is the index of every reference block.  Parsing is greedy:
a block that an earlier document has too is copied whole, so a repeated passage is
a few long factors.  The blocks at the boundaries of a passage differ in some words.
Their windows are looked up one by one, but only where the leading gram is also in
another block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import ragged, stored, text_chunks, weighted
from coinfold.llm.substrings import joined

#: Words of a gram, and the bits that hold the number of windows of a block.
GRAM, NUMBER_BITS = 5, 8


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Identifier of every word, and how many words each text has."""
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.nonzero(~space & np.concatenate(([True], space[:-1])))[0]
    counts = np.diff(np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts])))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    offset = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    numbers = weighted(data[starts[0]:], offset)
    numbers[space[starts[0]:]] = 0
    return np.add.reduceat(numbers, starts - starts[0]), counts


def gram_ids(words: np.ndarray) -> np.ndarray:
    """Identifier of the gram at every word that has one."""
    ids, size = words, 1
    while size < GRAM:
        step = min(size, GRAM - size)
        ids, size = joined(ids[:-step], ids[step:]), size + step
    return ids


def window_ids(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifier of the ``length`` words from each of these places."""
    ids = grams[at]
    for offset in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        ids = joined(ids, grams[at + offset])
    return ids


def blocks(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Index of the text, leading gram, identifier, first word and number of windows of each block."""
    words, counts = word_ids(texts)
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_ids(words)
    least, width, span = grams, 1, length - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.nonzero(text[:len(least)] == text[length - 1:])[0]
    same = (np.diff(at) == 1) & (least[at[1:]] == least[at[:-1]]) & (text[at[1:]] == text[at[:-1]])
    new = np.concatenate(([True], ~same))[:len(at)]
    # Periodic text has long stretches with one leading gram; they are cut after ``span`` windows.
    place = np.arange(len(at))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % span == 0
    first = np.nonzero(new)[0]
    number = np.diff(np.append(first, len(at)))
    start = at[first]
    whole = joined(window_ids(grams, start, length), window_ids(grams, start + number - 1, length)) ^ number.astype(np.uint64)
    begins = np.cumsum(counts) - counts
    return text[start], least[start], whole, start - begins[text[start]], number


def chunks(part: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of a batch, some at a time."""
    ids, at = part["id"].to_numpy(), 0
    for chunk in text_chunks(part["text"].tolist()):
        yield ids[at:at + len(chunk)], [t.encode("utf-8", "replace") for t in chunk]
        at += len(chunk)


def shared_grams(texts: DataFrame, length: int) -> DataFrame:
    """Leading grams (lead) that more than one text has."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for _, raw in chunks(part):
                text, lead, *_ = blocks(raw, length)
                order = np.lexsort((text, lead))
                text, lead = text[order], lead[order]
                once = np.concatenate(([True], (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])))[:len(lead)]
                lead, n = np.unique(lead[once], return_counts=True)
                yield pd.DataFrame({"lead": lead.view(np.int64), "n": np.minimum(n, 2)})

    return texts.mapInPandas(counted, "lead long, n long").groupBy("lead").agg(F.sum("n").alias("n")).where("n > 1").select("lead")


def parsed(texts: DataFrame, length: int) -> DataFrame:
    """For each id, places of its blocks that earlier ids have (copied), and of those to look up in windows (edges)."""

    def all_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for ids, raw in chunks(part):
                text, lead, block, start, number = blocks(raw, length)
                yield pd.DataFrame({"lead": lead.view(np.int64), "block": block.view(np.int64), "id": ids[text],
                                    "place": start << NUMBER_BITS | number})

    found = stored(texts.mapInPandas(all_blocks, "lead long, block long, id long, place long")
                   .join(shared_grams(texts, length), "lead"))
    index = stored(found.groupBy("lead", "block").agg(F.min("id").alias("first")))
    several = index.groupBy("lead").agg(F.count("*").alias("n")).where("n > 1").select("lead", F.lit(True).alias("several"))
    copied = F.col("id") > F.col("first")
    return found.join(index, ["lead", "block"]).join(several, "lead", "left").where(copied | F.col("several")).groupBy("id").agg(
        F.collect_set(F.when(copied, F.col("place"))).alias("copied"), F.collect_set(F.when(~copied, F.col("place"))).alias("edges"))


def found_windows(texts: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """First words (windows) of the windows at edges that an earlier id has, for each id."""

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = []
            for key, text, places in zip(part["id"], part["text"], part["edges"]):
                places = np.sort(np.asarray(places, np.int64))
                at = ragged(places >> NUMBER_BITS, places & ((1 << NUMBER_BITS) - 1))
                grams = gram_ids(word_ids([(text or "").encode("utf-8", "replace")])[0])
                # Rows that share an id may have other texts.
                at = at[at <= len(grams) - (length - GRAM) - 1]
                found.append((np.full(len(at), key), window_ids(grams, at, length).view(np.int64), at))
            if found:
                yield pd.DataFrame(dict(zip(("id", "window", "start"), map(np.concatenate, zip(*found)))))

    edges = marked.where(F.size("edges") > 0).select("id", "edges")
    # Not stored: in one plan with the final join, all uses share one shuffle of the texts.
    windows = texts.join(edges, "id").select("id", "text", "edges").mapInPandas(looked_up, "id long, window long, start int")
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return windows.join(first, "window").where("id > first").groupBy("id").agg(F.collect_set("start").alias("windows"))


def remove_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word in a window of ``length`` words that a document with a smaller doc_id has.

    Words are separated by ASCII white space and compared as they are.  Windows never
    cross documents and are judged on the whole input; a passage repeated within one
    document stays.  Returns for each row doc_id, text, kept (the remaining words, with
    one space between them), n_words and n_removed.  A null text has no words, and a
    null doc_id counts as the smallest one.  Rows with one doc_id are one document.
    """
    least = F.lit(-2**63)
    rows = docs.select(F.coalesce(F.col("doc_id"), least).cast("long").alias("id"), "text")
    marked = stored(parsed(rows, length))
    spread = rows.repartition("id")
    windows = found_windows(spread, marked, length)

    @F.pandas_udf("struct<kept:string,n_words:long,n_removed:long>")
    def cut(text: pd.Series, copied: pd.Series, windows: pd.Series) -> pd.DataFrame:
        out = []
        for t, places, single in zip(text, copied, windows):
            words = (t or "").encode("utf-8", "replace").split()
            n = len(words)
            edge = np.zeros(n + 1, np.int64)
            if places is not None and len(places):
                places = np.asarray(places, np.int64)
                start = places >> NUMBER_BITS
                np.add.at(edge, np.minimum(start, n), 1)
                np.add.at(edge, np.minimum(start + (places & ((1 << NUMBER_BITS) - 1)) + length - 1, n), -1)
            if single is not None:
                np.add.at(edge, np.minimum(single, n), 1)
                np.add.at(edge, np.minimum(np.asarray(single) + length, n), -1)
            kept = [words[k] for k in np.nonzero(np.cumsum(edge)[:n] == 0)[0]] if edge.any() else words
            out.append((b" ".join(kept).decode("utf-8", "replace"), n, n - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    return spread.join(marked.select("id", "copied"), "id", "left").join(windows, "id", "left").select(
        F.when(F.col("id") != least, F.col("id")).alias("doc_id"), "text", cut("text", "copied", "windows").alias("cut")) \
        .select("doc_id", "text", "cut.*")
