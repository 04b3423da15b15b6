"""Removal of repeated byte strings by bucket-pointer refinement.

As in bucket-pointer refinement of suffix arrays, the bucket identifier of a longer
string is made from the identifiers of shorter ones at later offsets: q-grams of 1, 2,
4 and so on bytes up to the full length.  Only repeated strings matter here, so most
positions are never sorted.  Every string of full length has a leading q-gram, the one
with the smallest identifier in it.  Consecutive strings with the same leading q-gram
occurrence form a run.  A q-gram may be very common, so its bucket is refined by half
of the other bytes of a string, those before it or those after it, whichever all
strings of the run have; a run that has both kinds is split.  A bucket with one run has
no repeat.  The others are refined by the identifier of all bytes of a run, and where
whole runs differ, by the identifier of each string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import ragged, stored
from coinfold.llm.scoring import packed, unpacked

GRAM = 32
#: Positions and lengths of runs are packed into one long.
PLACE_BITS = np.uint64(24)
PLACE = np.uint64((1 << 24) - 1)
BYTES = np.random.default_rng(3).integers(1, 2**63, 256).astype(np.uint64)
LOW = np.uint64(0xFFFFFFFF)
#: What is known of an entry: nothing yet, that an equal one is earlier, that its bucket has other kinds.
ASKS, LATER, MIXED = 0, 1, 2
#: Kinds that one block has of a bucket; the strings of further ones are compared one by one in any case.
CROWD = 100
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of two strings together from the identifiers of both."""
    x = a * LEFT + b * RIGHT
    x ^= x >> np.uint64(29)
    x *= RIGHT
    return x


def gram_ids(data: np.ndarray) -> np.ndarray:
    """Identifier of the q-gram at every position, by doubling."""
    ids, size = BYTES[data], 1
    while size < GRAM:
        ids = joined(ids[:-size], ids[size:])
        size *= 2
    return ids


def string_ids(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifier of the ``length`` bytes from each of these positions."""
    ids = grams[at]
    for offset in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        ids = joined(ids, grams[at + offset])
    return ids


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same leading q-gram occurrence and known bytes on one side of it.

    Returns the identifier of the q-gram with those bytes, the identifier of all bytes
    of the run, the first string's position and the number of strings.
    """
    grams = gram_ids(data)
    place = np.arange(len(grams), dtype=np.uint64) & PLACE
    least = (grams >> PLACE_BITS << PLACE_BITS) | place
    width, span = 1, length - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate(([0], np.nonzero(least[1:] != least[:-1])[0] + 1))
    number = np.diff(np.append(starts, len(least)))
    offset = ((least[starts] & PLACE) - (starts.astype(np.uint64) & PLACE) & PLACE).astype(np.int64)
    # The first strings of a run have at least ``half`` bytes before the q-gram, the others more than the rest after it.
    half = span // 2
    early = np.clip(offset - half + 1, 0, number)
    at = starts + offset
    before, after = early > 0, early < number
    bucket = np.concatenate((string_ids(grams, at[before] - half, GRAM + half),
                             ~string_ids(grams, at[after], GRAM + span - half)))
    starts, number = (np.concatenate((starts[before], (starts + early)[after])),
                      np.concatenate((early[before], (number - early)[after])))
    whole = joined(string_ids(grams, starts, length), string_ids(grams, starts + number - 1, length))
    return bucket, whole ^ number.astype(np.uint64), starts, number


def compared(bucket: np.ndarray, whole: np.ndarray, key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each entry: whether an equal one is earlier, how many kinds its bucket has, and which of them it is."""
    order = np.lexsort((place, key, whole, bucket))
    bucket, whole, key, place = bucket[order], whole[order], key[order], place[order]
    fresh = np.concatenate(([True], bucket[1:] != bucket[:-1]))[:len(order)]
    new = fresh | np.concatenate(([True], whole[1:] != whole[:-1]))[:len(order)]
    first = np.nonzero(new)[0][np.cumsum(new) - 1]
    starts, own = np.nonzero(fresh)[0], np.cumsum(fresh) - 1
    kind = np.cumsum(new) - np.cumsum(new)[starts][own]
    kinds = np.maximum.reduceat(kind, starts)[own] + 1 if len(order) else kind
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return ((key != key[first]) | (place != place[first]))[back], kinds[back], kind[back]


def repeats(texts: DataFrame, entries: Callable[..., tuple[np.ndarray, ...]], parts: int) -> DataFrame:
    """Entries (id, place) with an equal one before them (later), or else in a bucket of several kinds.

    ``entries`` gives bucket, identifier and place of all entries of a text.  They are
    dealt to ``parts`` groups by their buckets, as packed blocks that take little disk.
    """

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for key, *row in batch.itertuples(index=False):
                bucket, whole, place = entries(*row)
                found.append((bucket, whole, np.full(len(place), key, np.int64), place))
                held += len(place)
                if held > 500_000:
                    yield blocks(found)
                    found, held = [], 0
            if held:
                yield blocks(found)

    def blocks(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        bucket, whole, key, place = [np.concatenate(c) for c in zip(*found)]
        later, _, kind = compared(bucket, whole, key, place)
        # What is known here asks no one, so it is spread: a very common string would fill one group.
        state = np.where(later, LATER, np.where(kind >= CROWD, MIXED, ASKS))
        part = np.where(state == ASKS, bucket & LOW, np.arange(len(key), dtype=np.uint64)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        columns = [np.where(state == ASKS, bucket >> np.uint64(32), 0)[order], np.where(state == ASKS, whole, 0)[order],
                   key[order], place[order], state[order]]
        return pd.DataFrame([(k, *(packed(c[bounds[k]:bounds[k + 1]]) for c in columns))
                             for k in np.nonzero(np.diff(bounds))[0].tolist()],
                            columns=["part", "bucket", "whole", "id", "place", "state"])

    def answered(rows: pd.DataFrame) -> pd.DataFrame:
        bucket, whole, key, place, state = [np.concatenate([unpacked(b, kind) for b in rows[c]]) for c, kind in (
            ("bucket", np.uint64), ("whole", np.uint64), ("id", np.int64), ("place", np.int64), ("state", np.int64))]
        asks = np.nonzero(state == ASKS)[0]
        later, kinds, _ = compared(bucket[asks], whole[asks], key[asks], place[asks])
        state[asks] = np.where(later, LATER, np.where(kinds > 1, MIXED, ASKS))
        told = state != ASKS
        return pd.DataFrame({"id": key[told], "place": place[told], "later": state[told] == LATER})

    return texts.mapInPandas(asked, "part int, bucket binary, whole binary, id binary, place binary, state binary") \
        .groupBy("part").applyInPandas(answered, "id long, place long, later boolean")


def repeated_runs(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Places of runs with repeats, for each id: whole and mixed.

    All strings of a whole run also start earlier.  A mixed run is the first of its kind
    in a bucket of several kinds, so its strings have to be compared one by one.
    """

    def all_runs(text: str | None) -> tuple[np.ndarray, ...]:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        if len(data) < length:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        bucket, whole, start, number = runs(data, length)
        return bucket, whole, start << 12 | number

    return repeats(texts, all_runs, parts).groupBy("id").agg(
        F.collect_set(F.when(F.col("later"), F.col("place"))).alias("whole"),
        F.collect_set(F.when(~F.col("later"), F.col("place"))).alias("mixed"))


def single_repeats(texts: DataFrame, marked: DataFrame, length: int, parts: int) -> DataFrame:
    """Positions (id, start) of the strings in mixed runs that also start earlier."""

    def all_strings(text: str, places: np.ndarray) -> tuple[np.ndarray, ...]:
        places = np.asarray(places, np.int64)
        at = ragged(places >> 12, places & 4095)
        strings = string_ids(gram_ids(np.frombuffer(text.encode("utf-8", "replace"), np.uint8)), at, length)
        return strings, strings, at

    mixed = marked.where(F.size("mixed") > 0).select("id", "mixed")
    # Not stored: in one plan with the final join, both uses share one shuffle of the texts.
    return repeats(texts.join(mixed, "id").select("id", "text", "mixed"), all_strings, parts) \
        .where("later").select("id", F.col("place").alias("start"))


def remove_repeats(docs: DataFrame, length: int = 100, part_bytes: int = 16_000_000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier is a smaller doc_id, or the same document before.  Strings are bytes of
    UTF-8, never cross documents and are judged on the whole input.  Returns for each
    row doc_id, text, kept (binary), n_bytes, n_removed and n_spans, the number of
    separate removed stretches.  A null text counts as empty and a null doc_id as the
    smallest one.  Rows with one doc_id are one document: a repeated row isn't earlier
    than itself.  Strings are compared in groups, one for each ``part_bytes`` of text.
    """
    least = F.lit(-2**63)
    rows = docs.select(F.coalesce(F.col("doc_id"), least).cast("long").alias("id"), "text")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    parts = max(8, -(-size.bytes // part_bytes))
    # The texts are shuffled once, for both joins.
    spread = rows.repartition("id")
    marked = stored(repeated_runs(rows, length, parts))
    singles = single_repeats(spread, marked, length, parts).groupBy("id").agg(
        F.collect_set("start").alias("singles"))

    @F.pandas_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def kept(text: pd.Series, whole: pd.Series, singles: pd.Series) -> pd.DataFrame:
        out = []
        for t, places, own in zip(text, whole, singles):
            ranges = [(p >> 12, (p >> 12) + (p & 4095) + length - 1) for p in places] if places is not None else []
            if own is not None:
                starts = np.sort(own)
                edges = np.nonzero(np.diff(starts) > 1)[0]
                ranges += zip(starts[np.append(0, edges + 1)].tolist(), (starts[np.append(edges, -1)] + length).tolist())
            data = (t or "").encode("utf-8", "replace")
            parts, at, spans = [], 0, 0
            last = -1
            for start, end in sorted(ranges):
                start, end = min(start, len(data)), min(end, len(data))
                if start > last and end > start:
                    spans += 1
                parts.append(data[at:max(at, start)])
                at, last = max(at, end), max(last, end)
            parts.append(data[at:])
            left = b"".join(parts)
            out.append((left, len(data), len(data) - len(left), spans))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return spread.join(marked.select("id", "whole"), "id", "left").join(singles, "id", "left").select(
        F.when(F.col("id") != least, F.col("id")).alias("doc_id"), "text", kept("text", "whole", "singles").alias("cut")) \
        .select("doc_id", "text", "cut.*")


def whole_characters(data: Column) -> Column:
    """The text of UTF-8 bytes without those that aren't a whole character."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else bytes(r).decode("utf-8", "ignore") for r in rows], dtype=object)

    return text(data)
