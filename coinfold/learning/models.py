"""Per-asset model fitting, validation, search, scoring and persistence on Spark.

Each asset's monthly rows form one ``applyInPandas`` group (bounded by the
calendar: a few dozen months), so fits run in parallel across assets,
folds and search trials while the driver only ever sees parameter lists.
Inside a group the features are standardised with the training rows' mean
and population deviation and fitted with ``trees.fit_bagged``.

A fitted model row holds the asset, the feature list, the scaler (means and
deviations aligned with the features) and the serialised trees, so saving
the DataFrame saves model and scaler together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.functions.columns import finite_or_null
from coinfold.learning import trees
from coinfold.learning.trees import BoostParams
from coinfold.session import materialize, ship_package

MODEL_SCHEMA = ("asset string, features array<string>, means array<double>, "
                "sds array<double>, model string, importance array<array<double>>, "
                "n_train long")
PRED_SCHEMA = "asset string, trade_date date, split string, y_true double, y_pred double"


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by the group key over the cluster's task slots.

    Model groups are small in bytes but heavy in compute, so a size-based
    coalesce would pack every group into one task.  An explicit partition
    count (some for each slot of the default parallelism, which grows with the
    cluster) lets free slots take over the fits of busy ones; the grouping that
    follows reuses this partitioning.
    """
    n = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys)


def _matrix(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    x = pdf[list(features)].to_numpy(dtype=float, na_value=np.nan)
    x[~np.isfinite(x)] = np.nan
    return x


def fit_scaler(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation per column over finite values; 0 or NaN deviation -> 1."""
    with np.errstate(all="ignore"):
        mean = np.nanmean(x, axis=0) if x.shape[0] else np.zeros(x.shape[1])
        sd = np.nanstd(x, axis=0) if x.shape[0] else np.ones(x.shape[1])
    mean = np.where(np.isfinite(mean), mean, 0.0)
    sd = np.where(np.isfinite(sd) & (sd > 0), sd, 1.0)
    return mean, sd


def _fit_group(pdf: pd.DataFrame, features: Sequence[str], label: str, params: BoostParams,
               members: int, fraction: float, train_mask: np.ndarray):
    x = _matrix(pdf, features)
    y = pdf[label].to_numpy(dtype=float)
    mean, sd = fit_scaler(x[train_mask])
    z = (x - mean) / sd
    keep = train_mask & np.isfinite(y)
    model = trees.fit_bagged(z[keep], y[keep], params, members, fraction)
    return model, mean, sd, z, int(keep.sum())


def _names(pdf: pd.DataFrame, features: Sequence[str], feature_col: str | None) -> list[str]:
    if feature_col is None:
        return list(features)
    chosen = pdf[feature_col].iloc[0]
    own = set() if chosen is None else set(chosen)
    return [f for f in features if f in own] or list(features)


def _columns(label: str, features: Sequence[str], feature_col: str | None,
             group_cols: Sequence[str] = ("asset",), trial_col: str | None = None) -> list[str]:
    extra = [c for c in group_cols if c != "asset"] + ([trial_col] if trial_col else [])
    return (["asset", *extra, "trade_date", "split", label, *features]
            + ([feature_col] if feature_col else []))


def _params(pdf: pd.DataFrame, params: BoostParams, params_list, trial_col) -> BoostParams:
    if trial_col and params_list:
        return params_list[int(pdf[trial_col].iloc[0])]
    return params


def fit_and_predict(labelled: DataFrame, features: Sequence[str], label: str,
                    params: BoostParams | None = None, members: int = 1,
                    fraction: float = 1.0, feature_col: str | None = None,
                    params_list: Sequence[BoostParams] | None = None,
                    trial_col: str | None = None) -> DataFrame:
    """Fit per asset on train rows and predict every labelled row (train and test).

    With ``feature_col`` (an array column constant per asset) each asset uses
    only its own selected features.  An asset without train rows gets the
    fallback model of ``complete_models``.
    """
    labelled = materialize(labelled)
    models = fit_models(labelled, features, label, params, members, fraction, feature_col,
                        params_list=params_list, trial_col=trial_col)
    models = complete_models(models, labelled, labelled, features, label, params)
    return score(labelled, models, features, keep=("trade_date", "split", label)).select(
        "asset", "trade_date", "split", F.col(label).alias("y_true"), "y_pred")


def average_rows(labelled: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = ()) -> DataFrame:
    """The mean of all assets' training rows, one row per month (and ``keys``)."""
    return (labelled.where("split = 'train'").groupBy(*keys, "trade_date")
            .agg(*[F.avg(finite_or_null(c)).alias(c) for c in [*features, label]])
            .withColumns({"asset": F.lit("all"), "split": F.lit("train")}))


def complete_models(models: DataFrame, rows: DataFrame, labelled: DataFrame, features: Sequence[str],
                    label: str, params: BoostParams | None = None,
                    group_cols: Sequence[str] = ("asset",)) -> DataFrame:
    """``models`` plus a fallback model for every group in ``rows`` that has none.

    A newly listed asset has no training month yet.  Its model is fitted on the mean of
    all assets' training rows, one row per month, so the fit doesn't grow with the
    number of assets.
    """
    groups = list(group_cols)
    models = materialize(models)
    missing = rows.select(*groups).distinct().join(models, groups, "left_anti")
    if missing.isEmpty():
        return models
    rest = [c for c in groups if c != "asset"]
    fallback = fit_models(average_rows(labelled, features, label, rest), features, label, params, group_cols=groups).drop("asset")
    # One model for each of the other keys: at most one per run date.
    fallback = F.broadcast(fallback.withColumn("without_model", F.lit(True)))
    filled = missing.withColumn("without_model", F.lit(True)).join(fallback, [*rest, "without_model"])
    return models.unionByName(filled.select(*models.columns))


def fit_models(labelled: DataFrame, features: Sequence[str], label: str,
               params: BoostParams | None = None, members: int = 1,
               fraction: float = 1.0, feature_col: str | None = None,
               group_cols: Sequence[str] = ("asset",),
               params_list: Sequence[BoostParams] | None = None,
               trial_col: str | None = None) -> DataFrame:
    """One fitted model row per group (model, scaler, features, importances).

    ``group_cols`` defaults to the asset; a backtest adds the run date so
    every (run date, asset) gets its own model in the same job.
    """
    params = params or BoostParams()
    group_cols = list(group_cols)
    cols = _columns(label, features, feature_col, group_cols, trial_col)
    extra = [c for c in group_cols if c != "asset"]
    schema = ", ".join(f"{c} {labelled.schema[c].dataType.simpleString()}" for c in extra)
    schema = MODEL_SCHEMA.replace("asset string,", "asset string," + (f" {schema}," if extra
                                                                        else ""))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
        train = (pdf["split"] == "train").to_numpy()
        names = _names(pdf, features, feature_col)
        if not train.any() or not names:
            return pd.DataFrame(columns=["asset", *extra, *MODEL_SCHEMA_COLUMNS[1:]])
        p = _params(pdf, params, params_list, trial_col)
        model, mean, sd, _, n = _fit_group(pdf, names, label, p, members, fraction, train)
        return pd.DataFrame({"asset": [pdf["asset"].iloc[0]],
                             **{c: [pdf[c].iloc[0]] for c in extra},
                             "features": [names],
                             "means": [mean.tolist()], "sds": [sd.tolist()],
                             "model": [trees.dumps(model)],
                             "importance": [trees.bagged_importance(model)], "n_train": [n]})

    ship_package(labelled.sparkSession)
    return (spread_groups(labelled.select(*cols), group_cols).groupBy(*group_cols)
            .applyInPandas(run, schema))


MODEL_SCHEMA_COLUMNS = ["asset", "features", "means", "sds", "model", "importance", "n_train"]


def score(rows: DataFrame, models: DataFrame, features: Sequence[str],
          keep: Sequence[str] = ("trade_date",),
          group_cols: Sequence[str] = ("asset",)) -> DataFrame:
    """Score rows with their asset's stored model and scaler.

    Rows and models are co-grouped by asset, so neither side is broadcast
    or collected.  An asset with rows but no model raises: scoring without
    a fitted model is an error, not an empty result.
    """
    group_cols = list(group_cols)
    keep = [k for k in keep if k not in group_cols]
    front = [*group_cols, *keep]
    cols = [*front, *features]
    out_schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}"
                           for k in front) + ", y_pred double"

    def run(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=[*front, "y_pred"])
        if mdf.empty:
            raise ValueError(f"no fitted model for asset {pdf['asset'].iloc[0]!r}")
        m = mdf.iloc[0]
        names = list(m["features"])
        x = _matrix(pdf, names)
        z = (x - np.asarray(m["means"], dtype=float)) / np.asarray(m["sds"], dtype=float)
        pred = trees.predict_bagged(trees.loads(m["model"]), z)
        out = pdf[front].copy()
        out["y_pred"] = pred
        return out

    ship_package(rows.sparkSession)
    return (spread_groups(rows.select(*cols), group_cols).groupBy(*group_cols)
            .cogroup(spread_groups(models, group_cols).groupBy(*group_cols))
            .applyInPandas(run, out_schema))


def model_importances(models: DataFrame) -> DataFrame:
    """(asset, member, feature, importance) rows of fitted models."""
    members = models.select("asset", "features", F.posexplode("importance").alias("member", "imp"))
    return members.select("asset", F.col("member").cast("int").alias("member"),
                          F.explode(F.arrays_zip("features", "imp")).alias("fi")).select(
        "asset", "member", F.col("fi.features").alias("feature"),
        F.col("fi.imp").alias("importance"))


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each group, from batches of rows sorted by ``keys`` that may end within a group."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        groups = [own for _, own in rows.groupby(keys, sort=False, dropna=False)]
        rest = groups.pop() if groups else None
        yield from groups
    if rest is not None:
        yield rest


def fold_predictions(fold_rows: DataFrame, features: Sequence[str], label: str,
                     params_list: Sequence[BoostParams] | None = None,
                     trial_col: str | None = None,
                     feature_col: str | None = None, block: int = 100, together: int = 10) -> DataFrame:
    """Fit each (asset, fold) on its 'train' rows and predict its 'validate' row.

    ``fold_rows`` carries ``fold`` and ``role`` (from ``expanding_folds``).
    With ``trial_col`` every setting of ``params_list`` is fitted, and that column
    of the result holds its index.  A task fits ``block`` settings on one copy of
    the rows, so the rows aren't shuffled once per setting.  It reads its folds one after
    the other and fits up to ``together`` at a time, as many small fits cost most of
    their time in calls; predictions don't depend on the folds beside them.
    """
    params_list = list(params_list or [BoostParams()])
    group = ["asset", "fold"]
    if trial_col:
        last = (len(params_list) - 1) // block
        fold_rows = fold_rows.withColumn("trial_block", F.explode(F.sequence(F.lit(0), F.lit(last))))
        group.append("trial_block")
    cols = ([*group, "trade_date", "role", label, *features]
            + ([feature_col] if feature_col else []))
    schema = ("asset string, fold int, " + (f"{trial_col} int, " if trial_col else "")
              + "trade_date date, y_true double, y_pred double")

    def prepare(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        train = (pdf["role"] == "train").to_numpy()
        x, y = _matrix(pdf, _names(pdf, features, feature_col)), pdf[label].to_numpy(dtype=float)
        mean, sd = fit_scaler(x[train])
        keep, z = train & np.isfinite(y), (x - mean) / sd
        return z[keep], y[keep], z[(pdf["role"] == "validate").to_numpy()]

    def fit(waiting: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Folds of one block share their settings, and those of like width waste no columns.
        first = int(waiting[0]["trial_block"].iloc[0]) * block if trial_col else 0
        settings = params_list[first:first + block if trial_col else 1]
        for pdf, preds in zip(waiting, trees.predict_folds([prepare(pdf) for pdf in waiting], settings)):
            val = pdf[pdf["role"] == "validate"]
            out = pd.concat([val] * len(settings), ignore_index=True)
            found = pd.DataFrame({"asset": out["asset"], "fold": out["fold"].astype("int32"), "trade_date": out["trade_date"],
                                  "y_true": out[label], "y_pred": preds.ravel()})
            if trial_col:
                found.insert(2, trial_col, np.repeat(np.arange(first, first + len(settings), dtype="int32"), len(val)))
            yield found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[tuple, list[pd.DataFrame]] = {}
        for pdf in _whole_groups(batches, group):
            if not (pdf["role"] == "validate").any():
                continue
            width = len(_names(pdf, features, feature_col))
            alike = (pdf["trial_block"].iloc[0] if trial_col else 0, width.bit_length())
            waiting.setdefault(alike, []).append(pdf)
            if len(waiting[alike]) == together:
                yield from fit(waiting.pop(alike))
        for rest in waiting.values():
            yield from fit(rest)

    ship_package(fold_rows.sparkSession)
    return (spread_groups(fold_rows.select(*cols), group).sortWithinPartitions(*group, "trade_date")
            .mapInPandas(run, schema))


def bagged_predictions(labelled: DataFrame, features: Sequence[str], label: str,
                       params: BoostParams | None = None, members: int = 10,
                       fraction: float = 1.0) -> DataFrame:
    """Bootstrap-bagged predictions: one group per (asset, member), averaged by Spark.

    Member ``m`` fits on a with-replacement sample of ``fraction`` of the
    asset's training rows drawn with seed ``seed + m``, and predicts every
    row; the ensemble prediction is the mean over members.  Members are
    separate groups, so an asset's ensemble is fitted in parallel.
    """
    params = params or BoostParams()
    cols = _columns(label, features, None)
    tagged = labelled.select(*cols).withColumn(
        "member", F.explode(F.sequence(F.lit(0), F.lit(members - 1))))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
        m = int(pdf["member"].iloc[0])
        x = _matrix(pdf, features)
        y = pdf[label].to_numpy(dtype=float)
        train = ((pdf["split"] == "train").to_numpy()) & np.isfinite(y)
        out = pd.DataFrame({"asset": pdf["asset"], "trade_date": pdf["trade_date"],
                            "split": pdf["split"], "y_true": pdf[label], "member": m})
        if not train.any():
            out["y_pred"] = np.nan
            return out
        mean, sd = fit_scaler(x[train])
        z = (x - mean) / sd
        idx = np.flatnonzero(train)
        rng = np.random.default_rng(params.seed + m)
        pick = idx[rng.integers(0, idx.size, size=max(1, int(round(fraction * idx.size))))]
        member_params = BoostParams(**{**params.to_dict(), "seed": params.seed + m})
        model = trees.fit_boosted(z[pick], y[pick], member_params)
        out["y_pred"] = trees.predict_boosted(model, z)
        return out

    ship_package(labelled.sparkSession)
    per_member = (spread_groups(tagged, ["asset", "member"]).groupBy("asset", "member")
                  .applyInPandas(run, PRED_SCHEMA + ", member int"))
    return (per_member.groupBy("asset", "trade_date", "split")
            .agg(F.first("y_true").alias("y_true"), F.avg("y_pred").alias("y_pred")))
