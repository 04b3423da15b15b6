"""Why a model predicts what it does: exact Shapley values of its features.

A set of features is worth the mean prediction over background rows after these
features take the values of the row to explain.  For one background row and one leaf of a
tree, the features on the path to the leaf are of three kinds: those whose own value
leads there, those whose background value does, and those that don't matter.  The leaf is
reached exactly if all of the first kind are replaced and none of the second, so the
average over all orders of the features has a closed form, and no order has to be tried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.functions.columns import finite_or_null
from coinfold.learning import trees
from coinfold.learning.models import _matrix, average_rows, spread_groups
from coinfold.session import ship_package

SCHEMA = "asset string, feature string, trade_date date, contribution double, rank int, base_value double, forecast double"


def paths(tree: dict) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
    """Value of each leaf, and the range (above, up to) that every feature on its path must lie in."""
    open_: list[tuple[int, dict[int, tuple[float, float]]]] = [(0, {})]
    while open_:
        node, ranges = open_.pop()
        feature = tree["feature"][node]
        if feature < 0:
            yield tree["value"][node], ranges
            continue
        low, high = ranges.get(feature, (-np.inf, np.inf))
        threshold = tree["threshold"][node]
        open_.append((tree["left"][node], ranges | {feature: (low, min(high, threshold))}))
        open_.append((tree["right"][node], ranges | {feature: (max(low, threshold), high)}))


def contributions(model: dict, row: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Shapley value of every feature of ``row`` for a bagged model, against the background rows."""
    total = np.zeros(len(row))
    for member in model["members"]:
        medians = np.asarray(member["medians"])
        x, others = trees.impute(row[None], medians)[0], trees.impute(background, medians)
        for tree in member["trees"]:
            for value, ranges in paths(tree):
                if not ranges:
                    continue
                features = np.array(list(ranges))
                low, high = np.array(list(ranges.values())).T
                own = (x[features] > low) & (x[features] <= high)
                other = (others[:, features] > low) & (others[:, features] <= high)
                possible = (own | other).all(axis=1)
                needed, barred = (own & ~other)[possible], (~own & other)[possible]
                n, m = needed.sum(axis=1), barred.sum(axis=1)
                # Share of orders in which a feature of one kind is the one that decides.
                share = np.array([[1 / (k * comb(k + j, k)) if k else 0.0 for j in range(len(features) + 1)]
                                  for k in range(len(features) + 1)])
                total[features] += member["step"] * value * (share[n, m] @ needed - share[m, n] @ barred)
    return total / (len(background) * len(model["members"]))


def explain(newest: DataFrame, models: DataFrame, labelled: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """How much every feature moves the prediction for each asset's row of ``newest``.

    The background are the training rows that the asset's model was fitted on; for an asset
    without any it is the monthly mean of all assets, as for its model.  Returns one
    row per asset and feature: trade_date, contribution, rank (by size, ties by name),
    base_value (the mean prediction over the background) and forecast, which is
    base_value plus all contributions.  A feature that the model doesn't use has 0.
    """
    ship_package(newest.sparkSession)
    columns = ["asset", "trade_date", *features]
    background = labelled.where((F.col("split") == "train") & finite_or_null(label).isNotNull()).select(*columns)
    new = newest.select("asset").join(background, "asset", "left_anti")
    # At most one row a month for each new asset.
    shared = average_rows(labelled, features, label).where(F.col(label).isNotNull()).drop("asset").withColumn("is_new", F.lit(True))
    shared = new.withColumn("is_new", F.lit(True)).join(F.broadcast(shared), "is_new").select(*columns)
    rows = background.unionByName(shared).withColumn("explained", F.lit(False)).unionByName(
        newest.select(*columns).withColumn("explained", F.lit(True)))

    def run(part: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        chosen = part["explained"].to_numpy(bool)
        if not chosen.any():
            return pd.DataFrame(columns=["asset", "feature", "trade_date", "contribution", "rank", "base_value", "forecast"])
        own = stored.iloc[0]
        names, model = list(own["features"]), trees.loads(own["model"])
        z = (_matrix(part, names) - np.asarray(own["means"], float)) / np.asarray(own["sds"], float)
        # In a fixed order, so that sums are the same in every run.
        others = z[~chosen][np.argsort(part["trade_date"][~chosen].to_numpy(), kind="stable")]
        found = pd.Series(0.0, index=sorted(features))
        found[names] = contributions(model, z[chosen][0], others)
        found = found.iloc[np.argsort(-found.abs().to_numpy(), kind="stable")]
        return pd.DataFrame({
            "asset": part["asset"].iloc[0], "feature": found.index, "trade_date": part["trade_date"][chosen].iloc[0],
            "contribution": found.to_numpy(), "rank": np.arange(1, len(found) + 1),
            "base_value": trees.predict_bagged(model, others).mean(), "forecast": trees.predict_bagged(model, z[chosen])[0]})

    return spread_groups(rows, ["asset"]).groupBy("asset").cogroup(spread_groups(models, ["asset"]).groupBy("asset")) \
        .applyInPandas(run, SCHEMA)
