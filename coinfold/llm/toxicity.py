"""Toxicity classifier with a counterfactual penalty.

A text is the set of its words and word beginnings.  Logistic regression is fitted
on the features that labelled toxic texts use more than others.  In each labelled
text the identity terms are also swapped for others of the same kind, and score
changes between the two versions are penalised, so naming a group isn't evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import stored

#: Kinds of identity terms; a term is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "locals"), ("old", "young", "disabled"),
    ("frauen", "männer"), ("mujeres", "hombres"), ("femmes", "hommes"),
)
SWAPS = {term: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, term in enumerate(kind)}
WORD = re.compile(r"[^\W\d_]+")


def word_features(words: set[str]) -> set[str]:
    """Words and the first four and five letters of longer ones."""
    return words | {w[:4] + "-" for w in words if len(w) > 5} | {w[:5] + "-" for w in words if len(w) > 6}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def probability(self, text: str | None) -> float:
        words = words_of(text)
        get = self.weights.get
        total = self.bias + sum(get(w, 0.0) + (get(w[:4] + "-", 0.0) if len(w) > 5 else 0.0)
                                + (get(w[:5] + "-", 0.0) if len(w) > 6 else 0.0)
                                for w in sorted(words)) if self.weights else self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def count_features(rows: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """Number of texts with each feature, summed in every partition before the shuffle."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for part in batches:
            for text in part["text"]:
                found = word_features(words_of(text))
                counts.update(found if only is None else found & only)
                if len(counts) > 500_000:
                    yield pd.DataFrame({"feature": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"feature": list(counts), "n": list(counts.values())}).astype({"feature": "str"})

    return rows.select("text").mapInPandas(counted, "feature string, n long").groupBy("feature").agg(
        F.sum("n").alias("n"))


def solve(present: list[list[int]], labels: np.ndarray, swaps: list[tuple[list[int], list[int]]],
          n_features: int, ridge: float, penalty: float, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of feature numbers by accelerated gradient steps.

    ``swaps`` has the features that each counterfactual loses and gains.
    """
    rows = np.repeat(np.arange(len(present)), [len(p) for p in present])
    columns = np.array([c for p in present for c in p], np.int64)
    pairs = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps])
    changed = np.array([c for a, b in swaps for c in (*a, *b)], np.int64)
    signs = np.array([s for a, b in swaps for s in (*[-1.0] * len(a), *[1.0] * len(b))])
    weights, bias, n = np.zeros(n_features), 0.0, max(1, len(labels))
    # Steps are scaled by how often a feature occurs.
    often = np.bincount(columns, minlength=n_features) / n / 4 + ridge
    often += penalty * np.bincount(changed, minlength=n_features) / max(1, len(swaps))
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        score = ahead_bias + np.bincount(rows, ahead[columns], minlength=len(present))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / n
        gradient = np.bincount(columns, error[rows], minlength=n_features) + ridge * ahead
        if len(changed):
            change = np.bincount(pairs, signs * ahead[changed], minlength=len(swaps))
            gradient += penalty / len(swaps) * np.bincount(changed, signs * change[pairs], minlength=n_features)
        new, new_bias = ahead - 0.2 * gradient / often, ahead_bias - 0.5 * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        ahead_bias = new_bias + (momentum - 1) / following * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return weights, float(bias)


def fit(rows: DataFrame, n_features: int = 4000, least: int = 4, ridge: float = 2e-5,
        penalty: float = 1.0) -> ToxicityModel:
    """Fit on all of ``rows``, with columns text and label (0 or 1).

    Features are the ``n_features`` that tell toxic texts best among those in at least
    ``least`` of them; of these, the 200,000 most frequent are compared.  Without rows
    every score is 0.5.
    """
    sample = stored(rows.select("text", "label"))
    number = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not number:
        return ToxicityModel({}, 0.0)
    toxic = sample.where("label = 1")
    n_toxic, n_other = number.get(1, 0), number.get(0, 0)
    common = count_features(toxic).where(F.col("n") >= least).orderBy(F.desc("n"), "feature").limit(200_000)
    counts = {r.feature: r.n for r in common.collect()}
    other = {r.feature: r.n for r in count_features(sample.where("label = 0"), frozenset(counts)).collect()}

    def evidence(feature: str) -> float:
        in_toxic, in_other = counts[feature] / max(1, n_toxic), other.get(feature, 0) / max(1, n_other)
        spread = np.sqrt((in_toxic + in_other + 1e-9) / max(1, min(n_toxic, n_other)))
        return float((in_toxic - in_other) / spread)

    chosen = sorted(counts, key=lambda f: (-evidence(f), f))[:n_features]
    chosen = [f for f in chosen if evidence(f) > 2] or chosen[:1]
    index = {f: k for k, f in enumerate(chosen)}

    def numbers(features: set[str]) -> list[int]:
        return sorted(index[f] for f in features if f in index)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            out = []
            for text, label in zip(part["text"], part["label"]):
                words = words_of(text)
                swapped = {SWAPS.get(w, w) for w in words}
                own = word_features(words)
                other_own = word_features(swapped) if swapped != words else own
                out.append((numbers(own), float(label), numbers(own - other_own), numbers(other_own - own)))
            yield pd.DataFrame(out, columns=["present", "label", "lost", "gained"])

    got = sample.select("text", "label").mapInPandas(
        encoded, "present array<int>, label double, lost array<int>, gained array<int>").collect()
    swaps = [(r.lost, r.gained) for r in got if r.lost or r.gained]
    weights, bias = solve([r.present for r in got], np.array([r.label for r in got]), swaps, len(chosen),
                          ridge, penalty)
    return ToxicityModel({f: float(w) for f, w in zip(chosen, weights)}, bias)


def score(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(t) for t in texts], dtype="float64")

    return of(text)


def train(docs: DataFrame, labels: DataFrame, unseen: Column, max_rows: int = 60_000) -> ToxicityModel:
    """Fit on the labelled documents for which ``unseen``, a condition on doc_id, is false.

    At most about ``max_rows`` labels are learned from, chosen by a hash of doc_id.  They
    are chosen first and sent to all tasks, so that only their texts are gathered.  Null
    labels are left out.
    """
    known = labels.where("label is not null").where(~unseen).groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def classify(docs: DataFrame, labels: DataFrame, unseen: Column, threshold: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from ``threshold``).

    ``labels`` has doc_id and label; rows for which ``unseen`` is true, and null
    labels, are never learned from.  A null text counts as empty.  Repeated ids keep
    their rows.  Only the text decides a score.
    """
    texts = docs.select("doc_id", "text")
    model = train(texts, labels, unseen)
    return texts.select("doc_id", unseen.alias("held_out"), score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
