"""Monthly training runs: search, bagging, evaluation, drift, health metrics, forecast.

``train_and_evaluate`` is the monthly run for all assets at once:

1. the feature table and labelled, time-split rows for the run date;
2. each asset's newest stored feature set (all features when it has none);
3. drift of the selected columns and the label between the six latest
   training months and the test months;
4. a seeded search over boosted-tree settings scored on expanding folds,
   trials and folds running as separate groups across the cluster;
5. the best setting refitted (optionally bagged) on all training months,
   evaluated on both splits, its importances and the top features' drift
   published as health gauges;
6. a forecast of next month from each asset's newest feature row.

The backtest replays the same run for many run dates in one job by adding
the run date to the series key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coinfold.functions.columns import finite_or_null
from coinfold.functions.dates import Interval, forecast_month, scan_bounds, time_intervals
from coinfold.learning.models import (complete_models, fit_models, fold_predictions,
                                      model_importances, score)
from coinfold.learning.search import PRESETS, draw_candidates
from coinfold.learning.trees import BoostParams
from coinfold.operators.drift import dataset_drift, ks_drift
from coinfold.operators.folds import contiguous_folds, expanding_folds, latest_rows
from coinfold.operators.importance import top_k
from coinfold.operators.stats import regression_metrics
from coinfold.plans.features import (FEATURES, LABEL, TARGET, FeatureRun,
                                     feature_table_from_daily)
from coinfold.operators.timeseries import next_period_label
from coinfold.plans.prices import TIME, daily_prices, join_and_fill, monthly_change_all_measures
from coinfold.session import materialize
from coinfold.sources.macro import daily_macro


def feature_sets_at(sets: DataFrame, run_dates: Sequence[dt.date], target: str = TARGET) -> DataFrame:
    """(run_date, asset, x_cols) from the newest feature set that each asset had on each run date.

    Only sets for ``target`` with any known feature count.  Names that aren't features are
    left out.
    """
    dates = F.array(*[F.lit(d) for d in run_dates])
    known = sets.where(F.col("name").endswith(f"_{target}")).select(
        F.upper(F.regexp_extract("name", rf"^(.*)_{target}$", 1)).alias("asset"), "version_date",
        F.array_intersect("x_cols", F.array(*map(F.lit, FEATURES))).alias("x_cols"),
        F.explode(F.filter(dates, lambda d: d >= F.col("version_date"))).alias("run_date"))
    return known.where(F.size("x_cols") > 0).groupBy("run_date", "asset").agg(
        F.max_by("x_cols", "version_date").alias("x_cols"))


def asset_feature_sets(sets: DataFrame, as_of: dt.date, target: str = TARGET) -> DataFrame:
    """(asset, x_cols) from each asset's newest feature set up to ``as_of``."""
    return feature_sets_at(sets, [as_of], target).drop("run_date")


def drift_rows(labelled: DataFrame, features: Sequence[str] = FEATURES, baseline: int = 6,
               label: str = LABEL) -> DataFrame:
    """Long rows for column drift: the latest ``baseline`` train months vs the test months."""
    ref = latest_rows(labelled.where(F.col("split") == "train"), ["asset"], TIME, baseline)
    ref = ref.drop("recency").withColumn("side", F.lit("ref"))
    cur = labelled.where(F.col("split") == "test").withColumn("side", F.lit("cur"))
    cols = [*features, label]
    both = ref.unionByName(cur).select("asset", "side", *[finite_or_null(c).alias(c)
                                                          for c in cols])
    return both.unpivot(["asset", "side"], cols, "feature", "value")


def column_drift(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Exact two-sample KS drift per (asset, column) of the features and the label.

    The long drift rows (a few months per asset and column) are written once,
    so the statistic and the group listing do not each replay the feature
    table.
    """
    return ks_drift(materialize(drift_rows(labelled, features)), ["asset", "feature"])


def cv_scores(labelled: DataFrame, params: BoostParams | None = None,
              features: Sequence[str] = FEATURES, n_splits: int = 3) -> DataFrame:
    """One-step validation error per asset and expanding fold, with the asset's mean."""
    train = labelled.where(F.col("split") == "train")
    folds = expanding_folds(train, ["asset"], TIME, n_splits)
    preds = fold_predictions(folds, features, LABEL, [params or BoostParams()])
    err = preds.withColumn("abs_error", F.abs(F.col("y_true") - F.col("y_pred")))
    return err.withColumn("cv_score", F.avg("abs_error").over(Window.partitionBy("asset")))


def search(labelled: DataFrame, n_trials: int = 100, families: list[str] | None = None,
           seed: int = 42, n_splits: int = 3, features: Sequence[str] = FEATURES,
           feature_col: str | None = None):
    """Seeded search; returns (best per asset, trial scores, parameter list, families)."""
    candidates = draw_candidates(n_trials, families, seed)
    params_list = [p for _, p in candidates]
    train = labelled.where(F.col("split") == "train")
    folds = expanding_folds(train, ["asset"], TIME, n_splits)
    preds = fold_predictions(folds, features, LABEL, params_list, "trial", feature_col)
    scores = (preds.groupBy("asset", "trial")
              .agg(F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("cv_score")))
    best = (scores.groupBy("asset")
            .agg(F.min_by(F.struct("trial", "cv_score"), F.struct("cv_score", "trial"))
                 .alias("b")).select("asset", "b.trial", "b.cv_score"))
    return best, scores, params_list, [f for f, _ in candidates]


def params_table(spark, params_list: list[BoostParams], families: list[str]) -> DataFrame:
    rows = [(i, fam, p.n_trees, p.max_depth, p.step, p.subsample, p.feature_fraction)
            for i, (fam, p) in enumerate(zip(families, params_list))]
    return spark.createDataFrame(rows, "trial int, family string, n_trees int, max_depth int, "
                                       "step double, subsample double, feature_fraction double")


def newest_rows(table: DataFrame, keys: Sequence[str] = ("asset",)) -> DataFrame:
    """Each series' newest feature row (taken before labels drop it)."""
    return latest_rows(table, list(keys), TIME, 1).drop("recency")


def forecast(table: DataFrame, models: DataFrame, keys: Sequence[str] = ("asset",),
             features: Sequence[str] = FEATURES) -> DataFrame:
    """Next-month forecast per series from its newest feature row."""
    newest = newest_rows(table, keys)
    scored = score(newest, models, features, keep=(TIME,), group_cols=keys)
    return scored.select(*keys, F.col(TIME).alias("source_date"),
                         forecast_month(TIME).alias("forecast_month"),
                         F.col("y_pred").alias("forecast"))


def train_and_evaluate(bars: DataFrame, quotes: DataFrame, sets: DataFrame, as_of: dt.date,
                       n_trials: int = 100, families: list[str] | None = None,
                       n_splits: int = 3, bagging_n: int = 10, bagging_fraction: float = 1.0,
                       seed: int = 42, run_id: str | None = None,
                       selected_only: bool = False) -> dict[str, DataFrame]:
    """The monthly run for every asset; returns its result tables by name.

    An asset without a stored feature set uses all features, or is left out with
    ``selected_only``.
    """
    spark = bars.sparkSession
    run = FeatureRun(bars, quotes, as_of).stored()
    table = run.table
    run_id = run_id or f"run-{as_of.isoformat()}"
    chosen = asset_feature_sets(sets, as_of)
    if selected_only:
        table = materialize(table.join(chosen, "asset", "left_semi"))
    labelled = materialize(run.labelled.join(chosen, "asset", "inner" if selected_only else "left"))
    best, _, params_list, fams = search(labelled, n_trials, families, seed, n_splits,
                                        feature_col="x_cols")
    best = materialize(best)
    # An asset with too few months for folds takes the first setting.
    with_best = labelled.join(best.select("asset", "trial"), "asset", "left").fillna(0, ["trial"])
    models = fit_models(with_best, FEATURES, LABEL, members=bagging_n,
                        fraction=bagging_fraction, feature_col="x_cols",
                        params_list=params_list, trial_col="trial")
    models = complete_models(models, table, labelled, FEATURES, LABEL)
    preds = score(labelled, models, FEATURES, keep=(TIME, "split", LABEL))
    # Scoring reads every tree again, so its few rows are kept for all results that need them.
    preds = materialize(preds.withColumnRenamed(LABEL, "y_true"))
    metrics = regression_metrics(preds, ["asset", "split"])
    imp = (model_importances(models).groupBy("asset", "feature")
           .agg(F.avg("importance").alias("importance")))
    top5 = top_k(imp, ["asset"], 5)
    drift = column_drift(labelled)
    top_drift = (top5.join(drift, ["asset", "feature"])
                 .select("asset", "feature", F.bround("p_value", 3).alias("drift_score")))
    test = metrics.where(F.col("split") == "test")
    health = (test.select("asset", F.expr("stack(3, 'ml_model_r2_score', r2, 'ml_model_smape', "
                                          "smape, 'ml_model_rmse', rmse) as (metric, value)"),
                          F.lit(None).cast("string").alias("feature_name"))
              .unionByName(top_drift.select("asset", F.lit("data_drift_score").alias("metric"),
                                            F.col("drift_score").alias("value"),
                                            F.col("feature").alias("feature_name")))
              .withColumn("run_id", F.lit(run_id)))
    health = health.select(F.xxhash64("run_id", "asset", "metric", "feature_name").alias("sample_id"), "run_id", "asset",
                           F.current_timestamp().alias("ts"), "metric", "feature_name", "value")
    fc = materialize(forecast(table, models))
    ds = dataset_drift(drift.join(
        labelled.select("asset", F.explode_outer("x_cols").alias("feature")).distinct()
        .unionByName(labelled.select("asset", F.lit(LABEL).alias("feature")).distinct()),
        ["asset", "feature"], "left_semi"), ["asset"])
    trials = params_table(spark, params_list, fams)
    summary = (fc.join(best, "asset", "left").join(F.broadcast(trials), "trial", "left")
               .join(models.select("asset", F.size("features").alias("n_features"),
                                   "n_train"), "asset")
               .join(test.select("asset", F.col("rmse").alias("test_rmse"),
                                 F.col("r2").alias("test_r2"),
                                 F.col("smape").alias("test_smape")), "asset", "left")
               .join(ds.select("asset", "dataset_drift"), "asset", "left")
               .withColumn("run_id", F.lit(run_id)))
    out = {"summary": summary, "predictions": preds, "metrics": metrics, "models": models,
           "importance": imp, "drift": drift, "health": health, "forecast": fc}
    return out | {"records": training_records(out, labelled, run)}


def training_records(out: dict[str, DataFrame], labelled: DataFrame, run: FeatureRun) -> DataFrame:
    """All that a run found, in one table: asset, record, name, value (numbers) and text (dates).

    The records of an asset with labelled months are its windows, sizes, actual and
    predicted changes by month, metrics of both splits, the importance and drift of each of
    its features, and its forecast.
    """
    nothing, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    assets = materialize(labelled.groupBy("asset").agg(
        F.coalesce(F.first("x_cols"), F.array(*map(F.lit, FEATURES))).alias("features"),
        *[F.count_if(F.col("split") == split).cast("double").alias(split) for split in ("train", "test")]))

    def rows(table: DataFrame, *records: tuple) -> DataFrame:
        entries = [F.struct(F.lit(record).alias("record"), name.alias("name"), value.alias("value"), text.alias("text"))
                   for record, name, value, text in records]
        return table.select("asset", F.explode(F.array(*entries)).alias("r")).select("asset", "r.*")

    windows = {"train_start": run.train.start, "train_end": run.train.end, "test_start": run.test.start, "test_end": run.test.end}
    month = F.date_format(TIME, "yyyy-MM")
    own = assets.select("asset", F.explode("features").alias("feature"))
    parts = [
        rows(assets, *[("window", F.lit(name), nothing, F.lit(day.isoformat())) for name, day in windows.items()],
             *[("size", F.lit(split), F.col(split), no_text) for split in ("train", "test")]),
        rows(out["predictions"], ("y_true", month, F.col("y_true"), no_text), ("y_pred", month, F.col("y_pred"), no_text)),
        rows(out["metrics"], *[("metric", F.concat("split", F.lit(f"_{m}")), F.col(m), no_text) for m in ("rmse", "r2", "smape")]),
        rows(own.join(out["importance"], ["asset", "feature"], "left"),
             ("importance", F.col("feature"), F.coalesce("importance", F.lit(0.0)), no_text)),
        rows(own.join(out["drift"], ["asset", "feature"], "left"), ("drift", F.col("feature"), F.col("p_value"), no_text)),
        rows(out["forecast"].join(assets, "asset", "left_semi"), ("forecast", F.col("forecast_month"), F.col("forecast"), no_text))]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def validation_folds(labelled: DataFrame, n_splits: int = 3, n_folds: int = 5) -> DataFrame:
    """Rows to fit and to validate under both methods, with ``validation_method``.

    "expanding" validates each of the last months on all before it, "contiguous" each
    stretch of months on all others.  Folds without a month to fit are left out.
    """
    train = labelled.where(F.col("split") == "train")
    expanding = expanding_folds(train, ["asset"], TIME, n_splits).withColumn("validation_method", F.lit("expanding"))
    dealt = contiguous_folds(train, ["asset"], TIME, n_folds).withColumnRenamed("fold", "own_fold") \
        .withColumn("last", F.max("own_fold").over(Window.partitionBy("asset"))).where("last > 0")
    contiguous = dealt.withColumn("fold", F.explode(F.sequence(F.lit(0), F.col("last")))).withColumns({
        "role": F.when(F.col("own_fold") == F.col("fold"), "validate").otherwise("train"),
        "validation_method": F.lit("contiguous")}).drop("own_fold", "last")
    return expanding.unionByName(contiguous)


def compare_validation_methods(labelled: DataFrame, n_trials: int = 100, seed: int = 42,
                               features: Sequence[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """The best setting of each asset under both validation methods, and every trial.

    A trial's score is its mean RMSE over the folds; ties go to the earlier trial.  The
    best one is fitted again on all training months and measured on the test months.
    """
    keys = ["validation_method", "asset"]
    candidates = draw_candidates(n_trials, list(PRESETS), seed)
    params_list = [p for _, p in candidates]
    # Folds of the second method get numbers of their own, so that both run in one job.
    folds = validation_folds(labelled).withColumn(
        "fold", F.col("fold") + F.when(F.col("validation_method") == "contiguous", 1000).otherwise(0))
    preds = fold_predictions(folds, features, LABEL, params_list, "trial")
    error = F.col("y_true") - F.col("y_pred")
    method = F.when(F.col("fold") >= 1000, "contiguous").otherwise("expanding")
    scores = preds.groupBy(method.alias("validation_method"), "asset", "trial", "fold").agg(F.sqrt(F.avg(error * error)).alias("rmse")) \
        .groupBy(*keys, "trial").agg(F.avg("rmse").alias("cv_score"))
    settings = labelled.sparkSession.createDataFrame(
        [(k, PRESETS[family][0], {name: float(getattr(p, c)) for c, name in PRESETS[family][1].items()})
         for k, (family, p) in enumerate(candidates)], "trial int, preset string, params map<string,double>")
    trials = materialize(scores.join(F.broadcast(settings), "trial"))
    best = materialize(trials.groupBy(*keys).agg(
        F.min_by(F.struct("preset", "params", "cv_score", "trial"), F.struct("cv_score", "trial")).alias("best")).select(*keys, "best.*"))
    rows = materialize(labelled.join(best.select(*keys, "trial"), "asset"))
    models = fit_models(rows, features, LABEL, group_cols=keys, params_list=params_list, trial_col="trial")
    tested = score(rows.where("split = 'test'"), models, features, keep=(TIME, LABEL), group_cols=keys)
    error = F.col(LABEL) - F.col("y_pred")
    tested = tested.groupBy(*keys).agg(F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("test_rmse"))
    return best.join(tested, keys, "left").select(
        "asset", "validation_method", "preset", "params", "cv_score",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "test_rmse"), trials


def backtest_windows(run_dates: Sequence[dt.date], train_years: int = 3,
                     test_months: int = 3) -> list[tuple[dt.date, Interval, Interval, Interval]]:
    out = []
    for d in run_dates:
        train, test = time_intervals(d, train_years, "year", test_months, "month", True)
        out.append((d, train, test, scan_bounds(train, test)))
    return out


def walk_forward_feature_tables(bars: DataFrame, quotes: DataFrame,
                                run_dates: Sequence[dt.date], train_years: int = 3,
                                test_months: int = 3) -> DataFrame:
    """The feature table of every run date at once, keyed by (run_date, asset).

    Each daily row is tagged with the run dates whose scan window holds it
    (a bounded array, one entry per overlapping run date) and the fill,
    resample, change and lag windows run per (run_date, asset).
    """
    windows = backtest_windows(run_dates, train_years, test_months)
    arr = F.array(*[F.struct(F.lit(d).alias("run_date"), F.lit(s.start).alias("lo"),
                             F.lit(s.end).alias("hi")) for d, _, _, s in windows])
    tagged = daily_prices(bars).withColumn(
        "_w", F.explode(F.filter(arr, lambda w: (F.col(TIME) >= w["lo"])
                                 & (F.col(TIME) <= w["hi"]))))
    tagged = tagged.withColumn("run_date", F.col("_w.run_date")).drop("_w")
    daily = join_and_fill(tagged, daily_macro(quotes), keys=["run_date", "asset"])
    return feature_table_from_daily(daily, keys=["run_date", "asset"])


def walk_forward_backtest(bars: DataFrame, quotes: DataFrame, sets: DataFrame, run_dates: Sequence[dt.date],
                          n_trials: int = 100, n_splits: int = 3, bagging_n: int = 10,
                          bagging_fraction: float = 1.0, seed: int = 42, train_years: int = 3,
                          test_months: int = 3) -> DataFrame:
    """Replay the monthly run on each run date and compare its forecasts with realised changes.

    Every date uses the feature sets that were stored by then and has a search and
    ensembles of its own, as ``train_and_evaluate`` would on that date.  All dates run in
    one job.
    """
    spark = bars.sparkSession
    keys = ["run_date", "asset"]
    windows = backtest_windows(run_dates, train_years, test_months)
    tables = materialize(walk_forward_feature_tables(bars, quotes, run_dates, train_years, test_months))
    bounds = spark.createDataFrame(
        [(d, tr.start, tr.end, te.start, te.end) for d, tr, te, _ in windows],
        "run_date date, train_lo date, train_hi date, test_lo date, test_hi date")
    labelled = next_period_label(tables, keys, TIME, TARGET, LABEL).where(
        F.col(LABEL).isNotNull()).join(F.broadcast(bounds), "run_date")
    t = F.col(TIME)
    split = (F.when(t.between(F.col("train_lo"), F.col("train_hi")), F.lit("train"))
             .when(t.between(F.col("test_lo"), F.col("test_hi")), F.lit("test")))
    labelled = labelled.withColumn("split", split).where(F.col("split").isNotNull())
    labelled = materialize(labelled.join(feature_sets_at(sets, run_dates), keys, "left"))
    # The search knows one key, so a series is named after its run date and asset.
    series = labelled.withColumn("asset", F.concat_ws("/", "run_date", "asset"))
    best, _, params_list, _ = search(series, n_trials, None, seed, n_splits, feature_col="x_cols")
    best = materialize(best.select(F.to_date(F.substring("asset", 1, 10)).alias("run_date"),
                                   F.expr("substring(asset, 12)").alias("asset"), "trial"))
    with_best = labelled.join(best, keys, "left").fillna(0, ["trial"])
    models = fit_models(with_best, FEATURES, LABEL, members=bagging_n, fraction=bagging_fraction,
                        feature_col="x_cols", group_cols=keys, params_list=params_list, trial_col="trial")
    models = complete_models(models, tables, labelled, FEATURES, LABEL, None, keys)
    fc = forecast(tables, models, keys)
    realised = _realised_changes(bars, quotes)
    out = fc.join(realised, (fc["asset"] == realised["asset"])
                  & (F.date_format(realised[TIME], "yyyy-MM") == fc["forecast_month"]), "left")
    return out.select(fc["run_date"], fc["asset"], "source_date", "forecast_month", "forecast",
                      F.col(TARGET).alias("realised"),
                      F.abs(F.col("forecast") - F.col(TARGET)).alias("abs_error"))


def _realised_changes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each asset's monthly spot close change over its full history."""
    daily = join_and_fill(daily_prices(bars), daily_macro(quotes))
    return monthly_change_all_measures(daily).select("asset", TIME, TARGET)
