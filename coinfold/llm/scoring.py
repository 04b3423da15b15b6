"""Language-model scoring: prediction by partial matching over byte contexts.

The trie holds how often each byte followed each context of up to ``order`` bytes in
the training documents.  A byte is coded in the longest known context; if it never
followed there, the coder escapes to the next shorter one, where bytes of the longer
context are excluded.  The escape count is the number of different bytes that are not
excluded.  A document's score is the sum of the log-probabilities of its bytes.
A smoothed word-frequency score over all training words comes with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import stored, text_chunks, weighted

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and how many words each text has."""
    data = LOWER[np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.nonzero(~space & np.concatenate(([True], space[:-1])))[0]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.int64), counts
    offset = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    weights = weighted(data[starts[0]:], offset)
    weights[space[starts[0]:]] = 0
    hashes = np.add.reduceat(weights, starts - starts[0]) * MIX
    return (hashes ^ hashes >> np.uint64(31)).view(np.int64), counts


def grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``order`` bytes before it as one number, and where each text starts.

    Texts start after zero bytes.
    """
    pad = bytes(order)
    data = np.frombuffer(b"".join(pad + t for t in texts), np.uint8).astype(np.uint64)
    keys = np.zeros(max(0, len(data) - order), np.uint64)
    for k in range(order + 1):
        keys = keys << np.uint64(8) | data[k:len(data) - order + k]
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + order) - sizes - order
    inside = np.ones(len(keys), bool)
    for k in range(order):
        inside[begins[1:] - order + k] = False
    return keys[inside], np.cumsum(sizes) - sizes


def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys of several (keys, counts), with their sums."""
    keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def count_pairs(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All strings of two bytes, 65,536 at most, and how often ``texts`` has them."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 16, np.int64)
        for part in batches:
            for chunk in text_chunks(part["text"].tolist()):
                keys = grams([t.encode("utf-8", "replace") for t in chunk], 1)[0]
                total += np.bincount(keys.astype(np.int64), minlength=len(total))
        keys = np.nonzero(total)[0]
        yield pd.DataFrame({"key": keys, "n": total[keys]})

    found = texts.select("text").mapInPandas(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")) \
        .toArrow().to_pandas()
    return found["key"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes each, compressed; their first bytes come first, then the second ones, and so on."""
    return zlib.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, which are small."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


class Slots:
    """Values by 64-bit key, looked up for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        step = int(MIX)
        while len(keys):
            multiplier = np.uint64(step)
            bits = max(4, int(np.ceil(np.log2(len(keys)))) + 1)
            slot = (keys * multiplier >> np.uint64(64 - bits)).astype(np.int64)
            taken, first = np.unique(slot, return_index=True)
            own, value = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan)
            own[taken], value[taken] = keys[first], values[first]
            self.levels.append((multiplier, np.uint64(64 - bits), own, value))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]
            step = step * 0xD6E8FEB86659FD93 % 2**64 | 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where it has none."""
        found, rest = np.full(len(keys), np.nan), None
        for multiplier, shift, own, value in self.levels:
            wanted = keys if rest is None else keys[rest]
            slot = (wanted * multiplier >> shift).astype(np.int64)
            hit = np.where(own[slot] == wanted, value[slot], np.nan)
            if rest is None:
                found = hit
                rest = np.nonzero(np.isnan(hit))[0]
            else:
                found[rest] = hit
                rest = rest[np.isnan(hit)]
            if not len(rest):
                break
        return found


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


class ContextTrie:
    """Byte counts by context of every length up to ``order``, from counts of the longest strings.

    The strings may be only those with some last two context bytes, if ``pairs`` has the
    counts of all strings of two bytes: longer contexts with other endings play no part.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int,
                 pairs: tuple[np.ndarray, np.ndarray] | None = None):
        self.order = order
        self.keys, self.counts, self.contexts, self.total, self.different = [], [], [], [], []
        for k in range(order + 1):
            strings, times = pairs if pairs is not None and k < 2 else (keys, counts)
            own, at = np.unique(strings & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            n = np.bincount(at, times, len(own))
            contexts, at = np.unique(own >> np.uint64(8), return_inverse=True)
            self.keys.append(own)
            self.counts.append(n)
            self.contexts.append(contexts)
            self.total.append(np.bincount(at, n, len(contexts)))
            self.different.append(np.bincount(at, minlength=len(contexts)).astype(float))
        # Per context, what its suffix has left when the bytes of the context are excluded.
        self.left = [(t, d) for t, d in zip(self.total, self.different)]
        for k in range(order):
            mask = np.uint64((1 << 8 * (k + 1)) - 1)
            seen = self.counts[k][np.searchsorted(self.keys[k], self.keys[k + 1] & mask)]
            context = np.searchsorted(self.contexts[k + 1], self.keys[k + 1] >> np.uint64(8))
            shorter = np.searchsorted(self.contexts[k], self.contexts[k + 1] & np.uint64((1 << 8 * k) - 1))
            excluded = np.bincount(context, seen, len(self.contexts[k + 1]))
            self.left[k] = (self.total[k][shorter] - excluded,
                            self.different[k][shorter] - self.different[k + 1])

    def walk(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each key after the others, escaping where needed."""
        score, open_ = np.zeros(len(keys)), np.arange(len(keys))
        longer = np.full(len(keys), -1)
        for k in range(self.order, -1, -1):
            own = keys[open_] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, at = find(self.contexts[k], own >> np.uint64(8)), find(self.keys[k], own)
            total = np.where(context >= 0, self.total[k][context], 0.0) if len(self.total[k]) else np.zeros(len(own))
            novel = np.where(context >= 0, self.different[k][context], 0.0) if len(total) and len(self.total[k]) \
                else np.zeros(len(own))
            if k < self.order and (longer >= 0).any():
                rest, bytes_left = self.left[k]
                total = np.where(longer >= 0, rest[longer], total)
                novel = np.where(longer >= 0, bytes_left[longer], novel)
            weight = total + novel
            known = (at >= 0) & (weight > 0)
            score[open_[known]] += np.log10(self.counts[k][at[known]] / weight[known])
            escaped = ~known & (weight > 0)
            score[open_[escaped]] += np.log10(np.maximum(novel[escaped], 0.5) / weight[escaped])
            open_, longer = open_[~known], context[~known]
        seen = int(self.different[0][0]) if len(self.different[0]) else 0
        score[open_] -= np.log10(max(1, 256 - seen))
        return score


ASKED = "part int, words boolean, task int, keys binary, counts binary"
ANSWERED = "part int, words boolean, keys binary, values binary, different long"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, word_score double, score double, different long"


def asked(texts: DataFrame, order: int, tasks: int) -> DataFrame:
    """The different words and strings of ``order + 1`` bytes of each part, with their counts in its training documents.

    They come as sorted blocks, one for each task that answers.  All strings with the same
    last two context bytes go to one task, so it has all longer contexts of its strings.
    """

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        out, learned = [], ~rows["held_out"].to_numpy(bool)
        for words in (False, True):
            held = []
            for chosen in (True, False):
                for chunk in text_chunks(rows["text"][learned == chosen].tolist()):
                    raw = [t.encode("utf-8", "replace") for t in chunk]
                    keys, n = np.unique(word_hashes(raw)[0].view(np.uint64) if words else grams(raw, order)[0],
                                        return_counts=True)
                    held.append((keys, n * chosen))
            keys, n = merged(held)
            source = keys if words else keys >> np.uint64(8) & np.uint64(0xFFFF)
            task = ((source * MIX >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)
            by_task = np.argsort(task, kind="stable")
            bounds = np.searchsorted(task[by_task], np.arange(tasks + 1))
            for k in np.nonzero(np.diff(bounds))[0].tolist():
                own = by_task[bounds[k]:bounds[k + 1]]
                out.append((rows["part"].iloc[0], words, k, packed_keys(keys[own]), packed(n[own])))
        return pd.DataFrame(out, columns=["part", "words", "task", "keys", "counts"])

    return texts.groupBy("part").applyInPandas(counted, ASKED)


def answered(blocks: DataFrame, order: int, pairs: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For the keys of each block: the count of each word, or log10 probability of the last byte of each string.

    ``different`` is the number of different training words of the task, at one of its blocks.
    """

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = [unpacked_keys(k) for k in rows["keys"]]
        keys, n = merged([(k, unpacked(c, np.int64)) for k, c in zip(blocks, rows["counts"])])
        words = bool(rows["words"].iloc[0])
        values = n.astype(float) if words else ContextTrie(keys[n > 0], n[n > 0], order, pairs).walk(keys)
        different = np.zeros(len(rows), np.int64)
        different[0] = words * np.count_nonzero(n)
        return pd.DataFrame({"part": rows["part"], "words": words, "keys": rows["keys"], "different": different,
                             "values": [packed(values[np.searchsorted(keys, k)]) for k in blocks]})

    return blocks.groupBy("words", "task").applyInPandas(answer, ANSWERED)


def score_documents(docs: DataFrame, unseen: Column, order: int = 5, part_bytes: int = 16_000_000) -> DataFrame:
    """Score every whole text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The models learn from all documents for which ``unseen`` is false.  Tokens are
    lower-cased words and one end for each document; base_score gives each token the
    log10 of (count + 1) / (tokens + different tokens + 1).  ``score`` is the log10
    probability of the bytes of the text, from the counts of all contexts.  Texts are
    dealt into parts of about ``part_bytes``; a part asks once for each of its different
    words and byte strings.  A null text counts as empty; every row is returned, also of
    repeated ids.
    """
    texts = docs.select("doc_id", "text", F.coalesce(unseen, F.lit(False)).alias("held_out"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    parts = max(8, -(-size.bytes // part_bytes))
    pairs = count_pairs(texts.where(~F.col("held_out")))
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def scored(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for words in (False, True):
            own = answers[answers["words"] == words]
            tables.append(Slots(np.concatenate([np.zeros(0, np.uint64), *map(unpacked_keys, own["keys"])]),
                                np.concatenate([np.zeros(0), *[unpacked(v, np.float64) for v in own["values"]]])))
        strings, counts = tables
        at, out = 0, []
        for chunk in text_chunks(part["text"].tolist()):
            raw = [t.encode("utf-8", "replace") for t in chunk]
            keys, n_words = word_hashes(raw)
            count = counts.get(keys.view(np.uint64))
            bounds = np.concatenate(([0], np.cumsum(n_words)))
            n_known, word_score = [np.diff(np.concatenate(([0], np.cumsum(v)))[bounds]) for v in (count > 0, np.log10(count + 1))]
            places, starts = grams(raw, order)
            score = np.diff(np.concatenate(([0.0], np.cumsum(strings.get(places))))[np.append(starts, len(places))])
            own = part.iloc[at:at + len(chunk)]
            at += len(chunk)
            out.append(pd.DataFrame({"doc_id": own["doc_id"], "held_out": own["held_out"], "n_tokens": n_words + 1,
                                     "n_known": n_known, "word_score": word_score, "score": score, "different": 0}))
        found = pd.concat(out, ignore_index=True)
        found.loc[0, "different"] = answers["different"].sum()
        return found

    # Both uses of the texts are in one plan, so they share one shuffle.
    answers = answered(asked(texts, order, parts), order, pairs)
    rows = stored(texts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(scored, SCORED))
    total = rows.agg(F.count_if(~F.col("held_out")).alias("train"), F.coalesce(F.sum("different"), F.lit(0)).alias("words"),
                     F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)).alias("tokens")).first()
    smoothed = total.tokens + total.words + (total.train > 0) + 1
    base = F.col("word_score") + float(np.log10(total.train + 1)) - F.col("n_tokens") * float(np.log10(smoothed))
    return rows.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + int(total.train > 0)).alias("n_known"),
                       F.lit(total.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
