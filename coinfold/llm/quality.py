"""Quality classifier: kernel ridge regression on document statistics.

A few statistics of each whole text are mapped to random Fourier features, whose
inner products approximate a Gaussian kernel.  Every partition sums its part of the
normal equations, so the fit covers all labelled rows and only a matrix of fixed
size reaches the driver.  Isotonic calibration turns ridge scores into the
probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import stored

SYMBOLS = b"#*$%&|<>@^~=+_{}[]\\/"


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text, each of a similar range whatever its length."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n, m = max(1, len(raw)), max(1, len(words))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shares = [counts[list(SYMBOLS)].sum() / m, counts[[33, 63]].sum() / m, upper / max(1, upper + lower),
              counts[48:58].sum() / n, counts[124] / m, counts[[44, 46]].sum() / m,
              1 - len(set(lines)) / max(1, len(lines)), repeats / m]
    return [*np.sqrt(shares).tolist(), float(np.log1p(m)), len(set(words)) / m ** 0.8, float(np.log(n / m))]


N_STATISTICS = len(text_statistics("a"))


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return of(text)


@dataclass
class QualityModel:
    """Fourier features, ridge weights and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack((waves, np.ones((len(rows), 1))))

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(rows), self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, N_STATISTICS))


def fit(rows: DataFrame, n_features: int = 256, ridge: float = 1e-4, bins: int = 400,
        seed: int = 11) -> QualityModel:
    """Fit on all ``rows`` with columns stats and label (0 or 1).

    The driver receives ``n_features`` squared sums and ``bins`` counts, whatever the
    number of rows.  Without any labelled row every score is 0.5.
    """
    moments = rows.agg(*[f(F.get("stats", F.lit(i))) for i in range(N_STATISTICS)
                         for f in (F.avg, F.stddev_pop)]).first()
    mean = np.array([v or 0.0 for v in moments[::2]])
    scale = np.array([v or 1.0 for v in moments[1::2]])
    random = np.random.default_rng(seed)
    model = QualityModel(mean, scale, random.normal(size=(N_STATISTICS, n_features)) / np.sqrt(N_STATISTICS / 2),
                         random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
                         np.zeros(1), np.full(1, 0.5))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_features + 1, n_features + 2))
        for part in batches:
            x = model.features(matrix(part["stats"]))
            total += x.T @ np.column_stack((x, part["label"].to_numpy()))
        yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    @F.pandas_udf("array<double>")
    def total_of(parts: pd.Series) -> list:
        return np.sum(np.stack(parts.to_numpy()), axis=0).tolist()

    got = rows.mapInPandas(sums, "i int, sums array<double>").groupBy("i").agg(total_of("sums").alias("s")).collect()
    if not got or not any(got[0].s):
        return model
    total = np.array([r.s for r in sorted(got, key=lambda r: r.i)])
    n = total[-1, n_features]
    gram = total[:, :-1] + np.eye(n_features + 1) * ridge * n
    model.weights = np.linalg.solve(gram, total[:, -1])

    @F.pandas_udf("int")
    def bin_of(stats: pd.Series) -> pd.Series:
        return pd.Series(np.clip(np.floor(model.ridge(matrix(stats)) * bins), -bins, 2 * bins)).astype("int32")

    table = np.array(rows.groupBy(bin_of("stats").alias("bin")).agg(F.sum("label"), F.count("*"))
                     .orderBy("bin").collect(), float)
    # Half a row of each label, spread over all bins, is added, so that no score claims certainty.
    good, number = table[:, 1] + 0.5 / len(table), table[:, 2] + 1 / len(table)
    model.steps, model.levels = (table[:, 0] + 0.5) / bins, isotonic(good / number, number)
    return model


def score(stats: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(matrix(rows)))

    return of(stats)


def train(docs: DataFrame, labels: DataFrame, unseen: Column) -> QualityModel:
    """Fit on the labelled documents for which ``unseen`` is false; null labels are left out."""
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    # Statistics come first, so that the join shuffles them and not the texts.
    rows = docs.where(~unseen).select("doc_id", statistics(F.col("text")).alias("stats")).join(known, "doc_id")
    return fit(stored(rows.select("stats", "label")))


def classify(docs: DataFrame, labels: DataFrame, unseen: Column, threshold: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from ``threshold``).

    ``labels`` has doc_id and label; rows for which ``unseen`` is true, and null
    labels, are never learned from.  A null text counts as empty.  Repeated ids keep
    their rows.  Only the text decides a score.
    """
    rows = stored(docs.select("doc_id", statistics(F.col("text")).alias("stats")))
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    model = fit(rows.where(~unseen).join(known, "doc_id").select("stats", F.col("label").cast("double")))
    return rows.select("doc_id", unseen.alias("held_out"), score(F.col("stats"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
