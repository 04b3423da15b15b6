"""Feature screening: target correlation, tree importance, and the two-stage selection.

Screens work on long rows ``(asset, trade_date, feature, value, label)`` so
that every asset may carry its own candidate set (the second stage lags only
each asset's own survivors).  Correlations are one grouped aggregation over
(asset, feature); importances come from one boosted-tree fit per asset,
inside an ``applyInPandas`` group holding that asset's candidate matrix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.functions.columns import finite_or_null
from coinfold.learning import trees
from coinfold.learning.models import spread_groups
from coinfold.learning.trees import BoostParams
from coinfold.operators.importance import top_k
from coinfold.operators.stats import threshold_screen
from coinfold.operators.timeseries import add_lags, next_period_label
from coinfold.functions.dates import scan_bounds, time_intervals
from coinfold.plans.features import LABEL, TARGET, assign_split, feature_table_from_daily
from coinfold.plans.prices import KEYS, TIME, daily_feature_input
from coinfold.schemas import MONTHLY_MEASURES
from coinfold.session import materialize, ship_package

CORR_THRESHOLD = 0.05
IMPORTANCE_THRESHOLD = 0.001
TOP_K = 20


def long_rows(rows: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Wide labelled rows to (asset, trade_date, feature, value, label); +-inf become NULL."""
    narrow = rows.select("asset", TIME, F.col(label).alias("label"),
                         *[finite_or_null(f).alias(f) for f in features])
    return narrow.unpivot(["asset", TIME, "label"], list(features), "feature", "value")


def correlation_long(long: DataFrame) -> DataFrame:
    """Pearson r per (asset, feature) over rows where feature and label are finite."""
    y = finite_or_null("label")
    x = F.col("value")
    n, sxx, syy, sxy = F.regr_count(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    agg = long.groupBy("asset", "feature").agg(n.alias("n"), sxx.alias("sxx"),
                                               syy.alias("syy"), sxy.alias("sxy"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.least(F.greatest(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
                                  F.lit(-1.0)), F.lit(1.0)))
    return agg.select("asset", "feature", r.alias("r"), F.abs(r).alias("abs_r"))


def importance_long(long: DataFrame, params: BoostParams | None = None) -> DataFrame:
    """Boosted-tree importance of every candidate feature per asset.

    The fit uses rows with a finite label; missing inputs are imputed with
    the training medians inside the fit.
    """
    params = params or BoostParams()
    ship_package(long.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index=TIME, columns="feature", values="value", aggfunc="first",
                               dropna=False)
        names = sorted(pdf["feature"].unique())
        wide = wide.reindex(columns=names)
        y = pdf.groupby(TIME)["label"].first().reindex(wide.index).to_numpy(dtype=float)
        x = wide.to_numpy(dtype=float)
        keep = np.isfinite(y)
        if keep.sum() < 2:
            imp = np.zeros(len(names))
        else:
            imp = np.asarray(trees.fit_boosted(x[keep], y[keep], params)["importance"])
        return pd.DataFrame({"asset": pdf["asset"].iloc[0], "feature": names,
                             "importance": imp})

    rows = spread_groups(long.select("asset", TIME, "feature", "value", "label"), ["asset"])
    return rows.groupBy("asset").applyInPandas(
        run, "asset string, feature string, importance double")


def importance_screen(long: DataFrame, threshold: float = IMPORTANCE_THRESHOLD,
                      k: int = TOP_K, params: BoostParams | None = None) -> DataFrame:
    """The top ``k`` features per asset with importance at or above ``threshold``."""
    return top_k(importance_long(long, params), ["asset"], k, min_score=threshold)


def combined_screen(long: DataFrame, corr_threshold: float = CORR_THRESHOLD,
                    imp_threshold: float = IMPORTANCE_THRESHOLD, k: int = TOP_K,
                    params: BoostParams | None = None, cache: bool = True) -> DataFrame:
    """Features passing both screens, per asset, sorted by name."""
    if cache:
        long = long.cache()
    corr = threshold_screen(correlation_long(long), ["asset"], corr_threshold)
    imp = importance_screen(long, imp_threshold, k, params)
    both = corr.select("asset", "feature").join(imp.select("asset", "feature"),
                                                ["asset", "feature"], "inner")
    return both.orderBy("asset", "feature")


def two_stage_selection(bars: DataFrame, quotes: DataFrame, as_of: dt.date,
                        train_years: int = 3, test_months: int = 3,
                        lags: Sequence[int] = (6, 12),
                        params: BoostParams | None = None) -> tuple[DataFrame, DataFrame]:
    """Screen unlagged measures, lag each asset's survivors, screen again.

    Returns (first-stage survivors, final selection) as (asset, feature) rows.
    Both stages use the training and test months together; the second stage
    is cut to the same window after its lags are taken, so warm-up months
    supply lag values but never rows.
    """
    train, test = time_intervals(as_of, train_years, "year", test_months, "month", True)
    scan = scan_bounds(train, test)
    daily = daily_feature_input(bars, quotes, scan.start, scan.end)
    unlagged = feature_table_from_daily(daily, lags=(), drop_incomplete=False)
    base = MONTHLY_MEASURES + [f"{m}_change" for m in MONTHLY_MEASURES]
    candidates = [c for c in base if c != TARGET]
    labelled = materialize(next_period_label(unlagged, KEYS, TIME, TARGET, LABEL))
    complete = labelled.na.drop("any", subset=[*base, LABEL])
    window = assign_split(complete, train, test)
    stage1 = materialize(combined_screen(long_rows(window, candidates), params=params))

    lagged = add_lags(labelled, KEYS, TIME, candidates, lags)
    lag_cols = [f"{c}_lag_{n}" for c in candidates for n in lags]
    long_all = long_rows(assign_split(lagged, train, test), candidates + lag_cols)
    base_name = F.regexp_replace("feature", r"_lag_[0-9]+$", "")
    survivors = stage1.select("asset", F.col("feature").alias("_base"))
    pool = (long_all.withColumn("_base", base_name)
            .join(survivors, ["asset", "_base"], "left_semi").drop("_base"))
    # Keep months where every candidate of the asset and the label are present.
    n_missing = (pool.groupBy("asset", TIME)
                 .agg(F.count(F.when(F.col("value").isNull(), 1)).alias("_nulls"),
                      F.first("label").alias("_label")))
    ok_rows = n_missing.where((F.col("_nulls") == 0) & F.col("_label").isNotNull())
    stage2_input = pool.join(ok_rows.select("asset", TIME), ["asset", TIME], "left_semi")
    final = materialize(combined_screen(stage2_input, params=params))
    return stage1, final
