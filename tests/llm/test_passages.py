"""Removal of repeated passages against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from coinfold.llm import bpe, passages, scoring

DOC = "lang int, doc_id long, text string, id string, kept int"


def brute_passages(texts: dict[int, str], length: int) -> dict[int, tuple[str, int, int]]:
    first, out = {}, {}
    told = {k: t.encode().split() for k, t in texts.items()}
    for key in sorted(told):
        for p in range(len(told[key]) - length + 1):
            first.setdefault(tuple(told[key][p:p + length]), key)
    for key, words in told.items():
        gone = set()
        for p in range(len(words) - length + 1):
            if first[tuple(words[p:p + length])] < key:
                gone |= set(range(p, p + length))
        out[key] = b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)
    return out


def test_passages_are_removed_as_by_brute_force(spark):
    pick = random.Random(1)
    vocabulary = ["a", "b", "é🙂", "the", "of", "x" * 50]
    common = [" ".join(pick.choices(vocabulary, k=40)) for _ in range(6)]
    texts = {}
    for key in range(150):
        parts = [pick.choice([" ".join(pick.choices(vocabulary, k=pick.randint(1, 30))), pick.choice(common),
                              " ".join(pick.choice(common).split()[pick.randint(0, 20):]), "again and\x0b on " * 15])
                 for _ in range(pick.randint(0, 5))]
        texts[key - 5] = pick.choice([" ", "\n", "\t "]).join(parts)
    rows = [(1, k, t, "z", 0) for k, t in texts.items()]
    found = passages.remove_passages(spark.createDataFrame(rows, DOC)).collect()
    assert len(found) == 150 and {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in found} == brute_passages(texts, 13)


def test_odd_documents(spark):
    passage = " ".join(map(str, range(20)))
    rows = [(1, None, passage, "", 0), (1, 4, passage, "", 0), (1, 4, passage, "", 0), (1, 5, None, "", 0), (1, 6, "", "", 0),
            (1, 7, " \n", "", 0), (1, 8, "w " * 30_000, "", 0), (1, 9, "w " * 12, "", 0), (1, 10, f"new {passage} end", "", 0)]
    found = passages.remove_passages(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, len(r.kept)) for r in found) == [
        (0, 20, 0, len(passage)), (4, 20, 20, 0), (4, 20, 20, 0), (5, 0, 0, 0), (6, 0, 0, 0), (7, 0, 0, 0),
        (8, 30_000, 0, 59_999), (9, 12, 0, 23), (10, 22, 20, 7)]
    assert passages.remove_passages(spark.createDataFrame([], DOC)).count() == 0


def test_very_long_words_are_told_apart():
    # Made-up words whose halves are swapped.
    texts = [b"b" * 4093 + b"a" * 4093, b"a" * 4093 + b"b" * 4093]
    assert len(np.unique(passages.word_ids(texts)[0])) == len(np.unique(scoring.word_hashes(texts)[0])) == 2
    keys = [bpe.weighted(np.frombuffer(t, np.uint8), np.arange(len(t))).sum() for t in texts]
    assert keys[0] != keys[1]
