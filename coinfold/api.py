"""Named jobs over a folder of landed tables.

Every function here takes a session and the folder holding the tables
(``<root>/<table>.parquet``), reads what it needs with explicit schemas and
returns a lazy DataFrame (streaming and writing jobs run first and return
their result table).  Run dates and periods are keyword parameters with the
defaults used for the monthly production run.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.functions.columns import finite_or_null
from coinfold.functions.dates import add_months, forecast_month, month_end
from coinfold.learning.explain import explain
from coinfold.learning.models import (bagged_predictions, complete_models, fit_and_predict, fit_models,
                                      score)
from coinfold.learning.trees import BoostParams
from coinfold.operators import alerts, drift, indicators, notifications, promotion, reselection
from coinfold.operators.folds import contiguous_folds as _contiguous
from coinfold.operators.folds import expanding_folds as _expanding
from coinfold.operators.folds import latest_rows
from coinfold.operators.importance import ensemble_importance as _ensemble
from coinfold.operators.importance import top_k
from coinfold.operators.stats import regression_metrics as _metrics
from coinfold.operators.stats import standardised, threshold_screen
from coinfold.plans import breakouts, price_repair
from coinfold.plans import features as fe
from coinfold.plans import prices as pr
from coinfold.plans import refresh as rf
from coinfold.plans import selection as sel
from coinfold.plans import training as tr
from coinfold.schemas import MARKET_MEASURES
from coinfold.session import materialize, work_path
from coinfold.sources import bars as br
from coinfold.sources import macro as mc
from coinfold.sources import payloads as pl
from coinfold.sources import snapshots as sn
from coinfold.sources.feature_sets import latest_feature_set as _latest_sets
from coinfold.sources.feature_sets import selections_to_sets, store_feature_sets
from coinfold.sources.run_store import store_run, stored_runs
from coinfold.sources.sinks import table_exists, write_documents, write_partitioned_upsert
from coinfold.sources.tables import read_table

RUN_DATE = dt.date(2025, 3, 31)
TRAINING_RUN_DATE = dt.date(2025, 3, 21)
DRIFT_REFERENCE = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
DRIFT_CURRENT = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _store(spark: SparkSession, rows: DataFrame, table_dir: str, keys: list[str],
           partition: F.Column, replace_groups_of: list[str] | None = None) -> DataFrame:
    """Upsert ``rows`` into the table at ``table_dir`` and return the table's own columns."""
    cols = rows.columns
    tagged = rows.withColumn("part", partition)
    write_partitioned_upsert(spark, tagged, table_dir, keys, "part", replace_groups_of)
    return spark.read.parquet(table_dir).select(*cols)


def _month(col: str = "trade_date") -> F.Column:
    """Partition value of a daily table: its year (a year of one asset's days is small)."""
    return F.date_format(col, "yyyy")


# ---------------------------------------------------------------- snapshots

def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed snapshots flattened into typed columns."""
    return sn.snapshot_scan(_t(spark, root, "snapshot_files"))


def snapshot_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Landed documents that are not usable snapshots, written to the quarantine table."""
    rows = sn.snapshot_quarantine(_t(spark, root, "snapshot_files"))
    table = os.path.join(out_dir or work_path(spark, "quarantine"), "quarantine")
    return _store(spark, rows, table, ["doc_id"], F.col("asset"))


def snapshot_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and file date: files, valid, invalid, late, missing prices."""
    return sn.snapshot_coverage_report(_t(spark, root, "snapshot_files"))


def closed_day_filter(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Landed snapshot files of days closed before the run date."""
    return sn.closed_day_filter(_t(spark, root, "snapshot_files"), as_of)


def daily_market_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily market metrics per asset from every valid snapshot."""
    return sn.daily_market_rollup(snapshot_scan(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's newest valid snapshot."""
    return sn.latest_snapshot(snapshot_scan(spark, root))


def refresh_market_metrics(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                           out_dir: str | None = None) -> DataFrame:
    """The stored daily market table after upserting the closed days' rollup.

    The table under ``out_dir`` starts as the landed ``market_daily`` state;
    the closed days' rows then replace stored rows of the same key.
    """
    table = os.path.join(out_dir or work_path(spark, "market-daily"), "market_daily")
    stored = _t(spark, root, "market_daily")
    if not table_exists(spark, table):
        _store(spark, stored, table, rf.MARKET_KEY, _month())
    docs = sn.classify_documents(_t(spark, root, "snapshot_files"))
    update = rf.market_metrics_update(docs, as_of).select(*stored.columns)
    return _store(spark, update, table, rf.MARKET_KEY, _month())


def _period_sides(scan: DataFrame, reference=DRIFT_REFERENCE, current=DRIFT_CURRENT):
    t = F.col("trade_date")
    side = (F.when(t.between(F.lit(reference[0]), F.lit(reference[1])), F.lit("ref"))
            .when(t.between(F.lit(current[0]), F.lit(current[1])), F.lit("cur")))
    return scan.withColumn("side", side).where(F.col("side").isNotNull())


def price_breakouts(spark: SparkSession, root: str) -> DataFrame:
    """First intraday price outside last month's or last year's range, per asset and month."""
    return breakouts.price_breakouts(snapshot_scan(spark, root), _t(spark, root, "price_bars"))


def market_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each stored daily market measure between two periods, with a verdict per asset."""
    numbers = MARKET_MEASURES
    rows = _period_sides(_t(spark, root, "market_daily"))
    cells = F.array(
        *[F.struct(F.lit(c).alias("feature"), finite_or_null(c).alias("number"),
                   F.lit(None).cast("string").alias("label")) for c in numbers],
        F.struct(F.lit("fear_greed_cls").alias("feature"), F.lit(None).cast("double").alias("number"),
                 F.col("fear_greed_cls").alias("label")))
    long = rows.select("asset", "side", F.inline(cells))
    found = materialize(drift.drift_by_kind(long, ["asset", "feature"]))
    verdict = drift.dataset_drift(found, ["asset"]).select("asset", "dataset_drift")
    return found.withColumn("p_value", F.bround("p_value", 3)).join(verdict, "asset")


MARKET_DRIFT_COLUMNS = ["spot_price", "funding_rate", "open_interest", "leverage_ratio"]


def _market_long(spark: SparkSession, root: str) -> DataFrame:
    sided = _period_sides(snapshot_scan(spark, root))
    long = sided.unpivot(["asset", "side"], MARKET_DRIFT_COLUMNS, "feature", "value")
    return long.where(F.col("value").isNotNull())


def column_drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    """Scaled Wasserstein drift of intraday market measures between two periods."""
    return drift.wasserstein_drift(_market_long(spark, root), ["asset", "feature"])


def approx_drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    """Wasserstein drift from bounded quantile sketches, for very large periods."""
    return drift.approx_wasserstein_drift(_market_long(spark, root), ["asset", "feature"])


def column_drift_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon drift of the sentiment class mix per asset."""
    sided = _period_sides(snapshot_scan(spark, root))
    return drift.js_drift(sided.withColumnRenamed("fear_greed_cls", "label"), ["asset"])


# Reference SQL (DuckDB) for the market drift queries, used to test them.
_MARKET_SIDES_CTE = sn.SNAPSHOT_DOCS_CTE + """,
sided AS (SELECT *, CASE WHEN trade_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
                         THEN 'ref'
                         WHEN trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
                         THEN 'cur' END AS side
          FROM docs WHERE reason IS NULL)
"""

COLUMN_DRIFT_WASSERSTEIN_SQL = "WITH " + _MARKET_SIDES_CTE + """,
lv AS (UNPIVOT (SELECT asset, side, spot_price, funding_rate, open_interest, leverage_ratio
                FROM sided WHERE side IS NOT NULL)
       ON spot_price, funding_rate, open_interest, leverage_ratio
       INTO NAME feature VALUE value),
cnt AS (SELECT asset, feature, value, count(*) FILTER (WHERE side = 'ref') AS c_ref,
               count(*) FILTER (WHERE side = 'cur') AS c_cur
        FROM lv GROUP BY ALL),
steps AS (SELECT *, sum(c_ref) OVER w AS cum_ref, sum(c_cur) OVER w AS cum_cur,
                 sum(c_ref) OVER (PARTITION BY asset, feature) AS n_ref,
                 sum(c_cur) OVER (PARTITION BY asset, feature) AS n_cur,
                 lead(value) OVER (PARTITION BY asset, feature ORDER BY value) - value AS gap
          FROM cnt WINDOW w AS (PARTITION BY asset, feature ORDER BY value
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
area AS (SELECT asset, feature, max(n_ref) AS n_ref, max(n_cur) AS n_cur,
                sum(CASE WHEN n_ref > 0 AND n_cur > 0
                         THEN abs(cum_ref / n_ref - cum_cur / n_cur) * gap END) AS w1
         FROM steps GROUP BY asset, feature),
sd AS (SELECT asset, feature, stddev_pop(value) AS sd FROM lv WHERE side = 'ref'
       GROUP BY asset, feature),
scored AS (SELECT a.asset, a.feature, CAST(a.n_ref AS BIGINT) AS n_ref,
                  CAST(a.n_cur AS BIGINT) AS n_cur,
                  CASE WHEN a.n_ref > 0 AND a.n_cur > 0 AND sd.sd > 0
                       THEN coalesce(a.w1, 0) / sd.sd END AS score
           FROM area a LEFT JOIN sd USING (asset, feature))
SELECT *, coalesce(score >= 0.1, false) AS drifted FROM scored
"""

COLUMN_DRIFT_CATEGORICAL_SQL = "WITH " + _MARKET_SIDES_CTE + """,
cnt AS (SELECT asset, fear_greed_cls, count(*) FILTER (WHERE side = 'ref') AS c_ref,
               count(*) FILTER (WHERE side = 'cur') AS c_cur
        FROM sided WHERE side IS NOT NULL AND fear_greed_cls IS NOT NULL GROUP BY ALL),
tot AS (SELECT *, sum(c_ref) OVER (PARTITION BY asset) AS n_ref,
               sum(c_cur) OVER (PARTITION BY asset) AS n_cur FROM cnt),
sh AS (SELECT *, CASE WHEN n_ref > 0 THEN c_ref / n_ref END AS p,
              CASE WHEN n_cur > 0 THEN c_cur / n_cur END AS q FROM tot),
kl AS (SELECT asset, max(n_ref) AS n_ref, max(n_cur) AS n_cur,
              sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END) AS kl_p,
              sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS kl_q
       FROM sh GROUP BY asset),
d AS (SELECT asset, CAST(n_ref AS BIGINT) AS n_ref, CAST(n_cur AS BIGINT) AS n_cur,
             CASE WHEN n_ref > 0 AND n_cur > 0 THEN sqrt(greatest((kl_p + kl_q) / 2, 0)) END
               AS distance FROM kl)
SELECT *, coalesce(distance >= 0.1, false) AS drifted FROM d
"""


# ---------------------------------------------------------------- payloads

def payload_extract(spark: SparkSession, root: str) -> DataFrame:
    """The measured value of each raw provider response."""
    return pl.payload_extract(_t(spark, root, "provider_payloads")).drop("fetched_at")


def snapshot_assembly(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot record per asset and poll from the six provider responses."""
    return pl.snapshot_assembly(pl.payload_extract(_t(spark, root, "provider_payloads")))


def snapshot_file_numbering(spark: SparkSession, root: str) -> DataFrame:
    """File names of polls, numbered within each asset and producer-local day."""
    return pl.snapshot_file_numbering(_t(spark, root, "provider_payloads"))


def snapshot_json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each assembled poll as a JSON document into per-day folders."""
    payloads = _t(spark, root, "provider_payloads")
    docs = pl.snapshot_documents(pl.snapshot_assembly(pl.payload_extract(payloads)),
                                 pl.snapshot_file_numbering(payloads)).cache()
    out_dir = out_dir or work_path(spark, "snapshot-export")
    foldered = docs.withColumn("_folder", F.concat(F.lit("asset="), F.col("asset"),
                                                   F.lit("/local_date="),
                                                   F.col("local_date").cast("string")))
    write_documents(foldered, out_dir, "_folder", "file_name", "body")
    return docs


# ---------------------------------------------------------------- bars and macro

def latest_bar_version(spark: SparkSession, root: str) -> DataFrame:
    """Restated and repeated bars resolved to the last ingested version."""
    return br.latest_bar_version(_t(spark, root, "price_bars"))


def latest_row_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Newest resolved bar of each asset and market."""
    return br.latest_row_per_series(_t(spark, root, "price_bars"))


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars restated after first ingestion with the close change."""
    return br.restatement_audit(_t(spark, root, "price_bars"))


def price_gap_repair(spark: SparkSession, root: str) -> DataFrame:
    """Daily spot prices with missing and unusable bars rebuilt from intraday snapshots."""
    return price_repair.repaired_prices(snapshot_scan(spark, root), _t(spark, root, "price_bars"))


def technical_indicators(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The stored daily table of technical indicators after the update from all spot bars.

    An asset's rows are replaced as a whole in each year, as a restated bar changes later
    indicators and may take a day out.
    """
    spot = br.resolved_bars(_t(spark, root, "price_bars").where("market = 'spot'"))
    table = os.path.join(out_dir or work_path(spark, "indicators"), "indicators_daily")
    return _store(spark, indicators.technical_indicators(spot), table, ["asset", "trade_date"], _month(),
                  replace_groups_of=["asset"])


def daily_price_table(spark: SparkSession, root: str) -> DataFrame:
    """The gap-aligned daily spot and futures table with premium (lazy)."""
    return pr.daily_prices(_t(spark, root, "price_bars"))


def refresh_price_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The daily price table, upserted by (asset, trade_date) into the stored price table."""
    table = os.path.join(out_dir or work_path(spark, "price-daily"), "price_daily")
    return _store(spark, daily_price_table(spark, root), table, ["asset", "trade_date"],
                  _month())


def calendar_spine(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Daily calendar per asset for the default refresh window."""
    return pr.calendar_spine(_t(spark, root, "price_bars"), as_of)


def monthly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of the daily price columns per asset."""
    return pr.monthly_resample(daily_price_table(spark, root), "month")


def yearly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Yearly means of the daily price columns per asset."""
    return pr.monthly_resample(daily_price_table(spark, root), "year")


def monthly_premium_spread(spark: SparkSession, root: str) -> DataFrame:
    """Monthly premium from mean closes beside the mean daily premium, and ranges."""
    return pr.monthly_premium_spread(monthly_resample(spark, root))


def monthly_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean spot close and its percent change per asset."""
    return pr.monthly_price_change(br.resolved_bars(_t(spark, root, "price_bars")))


def daily_macro_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily macro table on the policy-rate calendar (lazy)."""
    return mc.daily_macro(_t(spark, root, "macro_quotes"))


def refresh_macro_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The daily macro table, upserted by trade_date into the stored macro table."""
    table = os.path.join(out_dir or work_path(spark, "macro-daily"), "macro_daily")
    return _store(spark, daily_macro_table(spark, root), table, ["trade_date"], _month())


def macro_asof_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day with each macro series' latest known quote."""
    return mc.macro_asof_daily(_t(spark, root, "macro_quotes"))


def join_and_fill(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices with macro values attached and gaps carried forward."""
    return pr.join_and_fill(daily_price_table(spark, root), daily_macro_table(spark, root))


def monthly_change_all_measures(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month percent change of every daily measure."""
    return pr.monthly_change_all_measures(join_and_fill(spark, root))


def monthly_data_update(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Refresh the daily market, price and macro tables in one run."""
    return rf.monthly_data_update(spark, root, as_of)


# ---------------------------------------------------------------- features

def _run(spark: SparkSession, root: str, as_of: dt.date = TRAINING_RUN_DATE) -> fe.FeatureRun:
    return fe.FeatureRun(_t(spark, root, "price_bars"), _t(spark, root, "macro_quotes"), as_of)


def monthly_feature_table(spark: SparkSession, root: str,
                          as_of: dt.date = TRAINING_RUN_DATE) -> DataFrame:
    """The 102-feature monthly table for a run date."""
    return _run(spark, root, as_of).table


def labelled_splits(spark: SparkSession, root: str,
                    as_of: dt.date = TRAINING_RUN_DATE) -> DataFrame:
    """Monthly rows labelled with next month's change and assigned to train or test."""
    return _run(spark, root, as_of).labelled.select("asset", "trade_date", "split", fe.LABEL)


def split_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each split per asset."""
    return fe.split_profile(_run(spark, root).labelled)


def drift_baseline_rows(spark: SparkSession, root: str) -> DataFrame:
    """The six most recent training months per asset."""
    train = _run(spark, root).labelled.where(F.col("split") == "train")
    return latest_rows(train, ["asset"], "trade_date", 6).select("asset", "trade_date",
                                                                 "recency")


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward validation folds over the training months."""
    train = _run(spark, root).labelled.where(F.col("split") == "train")
    return _expanding(train, ["asset"], "trade_date", 3).select("asset", "fold", "trade_date",
                                                                "role")


def contiguous_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five unshuffled contiguous folds of the training months."""
    train = _run(spark, root).labelled.where(F.col("split") == "train")
    return _contiguous(train, ["asset"], "trade_date", 5).select("asset", "trade_date", "fold")


def standardise(spark: SparkSession, root: str) -> DataFrame:
    """Every feature scaled by the training rows' mean and population deviation.

    Worked in long form: one window per (asset, feature) series instead of
    two hundred wide window expressions.
    """
    rows = _run(spark, root).labelled.select(
        "asset", "trade_date", "split", *[finite_or_null(f).alias(f) for f in fe.FEATURES])
    long = rows.unpivot(["asset", "trade_date", "split"], fe.FEATURES, "feature", "x")
    return standardised(long, ["asset", "feature"], ["x"]).select(
        "asset", "trade_date", "feature", "split", F.col("x").alias("z"))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every monthly feature with next month's change."""
    long = sel.long_rows(_run(spark, root).labelled, fe.FEATURES)
    return sel.correlation_long(long)


def correlation_screen(spark: SparkSession, root: str) -> DataFrame:
    """Features whose absolute correlation with the label exceeds 0.05, ranked."""
    kept = threshold_screen(target_correlation(spark, root), ["asset"], sel.CORR_THRESHOLD)
    return kept.select("asset", "feature", "abs_r", F.col("rank").cast("int").alias("rank"))


def column_drift_ks(spark: SparkSession, root: str) -> DataFrame:
    """Exact KS drift per asset and column between baseline and test months."""
    return tr.column_drift(_run(spark, root).labelled)


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    """An asset's dataset drifts when at least half its columns drift."""
    return drift.dataset_drift(column_drift_ks(spark, root), ["asset"])


# ---------------------------------------------------------------- runs and monitoring

def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, R-squared and SMAPE of stored predictions per run and split."""
    preds = _t(spark, root, "run_predictions")
    m = _metrics(preds, ["run_id", "split"])
    assets = preds.groupBy("run_id").agg(F.min("asset").alias("asset"))
    return m.join(assets, "run_id").select("run_id", "split", "asset", "n_rows", "rmse", "r2",
                                           "smape")


def run_metric_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The six evaluation metrics of every run, appended to the run log in long form.

    A rerun of a run replaces all of that run's rows in the log.
    """
    m = regression_metrics(spark, root)
    long = m.select("run_id", "split", "asset", F.expr(
        "stack(3, 'rmse', rmse, 'r2', r2, 'smape', smape) as (measure, value)"))
    rows = long.select("run_id", F.concat_ws("_", "split", "measure").alias("metric"), "asset",
                       "value")
    table = os.path.join(out_dir or work_path(spark, "run-log"), "run_log")
    return _store(spark, rows, table, ["run_id", "metric"],
                  F.pmod(F.xxhash64("run_id"), F.lit(16)), replace_groups_of=["run_id"])


def ensemble_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importance of each run averaged over its ensemble members."""
    return _ensemble(_t(spark, root, "model_importances"))


def top_k_features(spark: SparkSession, root: str) -> DataFrame:
    """The five most important features of each run."""
    return top_k(ensemble_importance(spark, root), ["run_id"], 5).select(
        "run_id", "feature", "importance", F.col("rank").cast("int").alias("rank"))


def top_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rounded drift p-values of each run's five most important features."""
    runs = (_t(spark, root, "run_predictions").groupBy("run_id")
            .agg(F.min("asset").alias("asset")))
    top = top_k_features(spark, root).join(runs, "run_id")
    ks = column_drift_ks(spark, root)
    return top.join(ks, ["asset", "feature"]).select(
        "run_id", "asset", "feature", F.bround("p_value", 3).alias("drift_score"))


def current_model_health(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, the latest run's published model metrics and drift scores."""
    return alerts.current_model_health(_t(spark, root, "metric_samples"))


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Threshold rules applied to the newest value of every gauge series."""
    return alerts.threshold_alerts(_t(spark, root, "metric_samples"),
                                   _t(spark, root, "alert_rules"))


def rolling_drift_alert(spark: SparkSession, root: str) -> DataFrame:
    """The one-hour mean feature drift rule evaluated every minute."""
    return alerts.rolling_drift_alert(_t(spark, root, "metric_samples"),
                                      _t(spark, root, "alert_rules"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Firing and resolved episodes of every alert rule, respecting hold times."""
    samples, rules = _t(spark, root, "metric_samples"), _t(spark, root, "alert_rules")
    drift_conds = alerts.drift_minute_conditions(alerts.rolling_drift_alert(samples, rules), rules)
    conds = alerts.minute_conditions(samples, rules).unionByName(drift_conds)
    return alerts.alert_episodes(conds)


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The messages that alerting sends for all episodes up to the last sample."""
    until = _t(spark, root, "metric_samples").agg(F.max(F.unix_micros("ts"))).first()[0]
    return notifications.alert_notifications(alert_episodes(spark, root), until)


def latest_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored feature selection of each name."""
    return _latest_sets(_t(spark, root, "feature_sets"))


# ---------------------------------------------------------------- learning

def _fit_rows(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).labelled


def boosted_tree_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset boosted trees fitted on training months; predictions for all rows."""
    return fit_and_predict(_fit_rows(spark, root), fe.FEATURES, fe.LABEL, BoostParams())


def bagged_ensemble(spark: SparkSession, root: str, members: int = 10) -> DataFrame:
    """Bootstrap-bagged boosted trees per asset, predictions averaged over members."""
    return bagged_predictions(_fit_rows(spark, root), fe.FEATURES, fe.LABEL, BoostParams(),
                              members=members, fraction=1.0)


def cv_score(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated one-step error per asset over the expanding folds."""
    return tr.cv_scores(_fit_rows(spark, root)).select(
        "asset", "fold", "trade_date", "y_true", "y_pred", "abs_error", "cv_score")


def hyperparameter_search(spark: SparkSession, root: str, n_trials: int = 100) -> DataFrame:
    """Best boosted-tree family and setting per asset by cross-validated error."""
    labelled = materialize(_fit_rows(spark, root))
    families = ["xgboost", "catboost", "lightgbm"]
    best, _, params_list, fams = tr.search(labelled, n_trials, families)
    best = materialize(best)
    with_best = labelled.join(best.select("asset", "trial"), "asset")
    preds = fit_and_predict(with_best, fe.FEATURES, fe.LABEL, params_list=params_list,
                            trial_col="trial")
    m = _metrics(preds, ["asset", "split"])
    test = m.where(F.col("split") == "test").select("asset", F.col("rmse").alias("test_rmse"))
    train = m.where(F.col("split") == "train").select("asset",
                                                      F.col("rmse").alias("train_rmse"))
    trials = tr.params_table(spark, params_list, fams)
    return (best.join(F.broadcast(trials), "trial").join(train, "asset", "left")
            .join(test, "asset", "left"))


def _models(spark: SparkSession, root: str) -> tuple[fe.FeatureRun, DataFrame]:
    run = _run(spark, root).stored()
    models = fit_models(run.labelled, fe.FEATURES, fe.LABEL, BoostParams())
    return run, complete_models(models, run.table, run.labelled, fe.FEATURES, fe.LABEL)


def batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored with each asset's fitted model and stored scaler."""
    run, models = _models(spark, root)
    test = run.labelled.where(F.col("split") == "test")
    return score(test, models, fe.FEATURES)


def one_step_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-month forecast per asset from its newest feature row."""
    run, models = _models(spark, root)
    return tr.forecast(run.table, models)


def forecast_explanation(spark: SparkSession, root: str) -> DataFrame:
    """How much every feature moves each asset's forecast for next month up or down."""
    run, models = _models(spark, root)
    found = explain(tr.newest_rows(run.table), models, run.labelled, fe.FEATURES, fe.LABEL)
    return found.select("asset", "feature", forecast_month("trade_date").alias("forecast_month"), "contribution", "rank",
                        "base_value", "forecast")


def model_save_load(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save each asset's model with scaler and schema, reload it and score with both."""
    run, models = _models(spark, root)
    path = path or work_path(spark, "models")
    models.write.mode("overwrite").parquet(path)
    loaded = spark.read.parquet(path)
    test = run.labelled.where(F.col("split") == "test").cache()
    a = score(test, models, fe.FEATURES).withColumnRenamed("y_pred", "y_pred_saved")
    b = score(test, loaded, fe.FEATURES).withColumnRenamed("y_pred", "y_pred_loaded")
    return a.join(b, ["asset", "trade_date"]).withColumn(
        "identical", F.col("y_pred_saved") == F.col("y_pred_loaded"))


def importance_screen(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty features per asset by boosted-tree importance at or above 0.001."""
    long = sel.long_rows(_fit_rows(spark, root), fe.FEATURES)
    return sel.importance_screen(long).select("asset", "feature", "importance", "rank")


def combined_screen(spark: SparkSession, root: str) -> DataFrame:
    """Features per asset passing both the correlation and the importance screen."""
    long = sel.long_rows(_fit_rows(spark, root), fe.FEATURES)
    return sel.combined_screen(long)


def feature_selection_two_stage(spark: SparkSession, root: str,
                                as_of: dt.date = TRAINING_RUN_DATE) -> DataFrame:
    """Two-stage selection stored as the run date's feature set per asset.

    The stored table starts as the landed ``feature_sets``; each asset's final
    selection (sorted by name) is upserted under its name and the run date,
    replacing a same-day earlier one.  An asset whose selection comes out
    empty gets no new version, so its previous set stays the newest.
    """
    _, final = sel.two_stage_selection(_t(spark, root, "price_bars"),
                                       _t(spark, root, "macro_quotes"), as_of)
    return _store_sets(spark, _t(spark, root, "feature_sets"),
                       selections_to_sets(final, as_of))


def _store_sets(spark: SparkSession, stored: DataFrame, new_sets: DataFrame) -> DataFrame:
    """A table of all feature sets, by year of their version, in which new ones replace those of the same day."""
    table = os.path.join(work_path(spark, "feature-sets"), "feature_sets")
    return _store(spark, store_feature_sets(stored, materialize(new_sets)), table, ["name", "version_date"], _month("version_date"))


def feature_set_store(spark: SparkSession, root: str,
                      as_of: dt.date = TRAINING_RUN_DATE) -> DataFrame:
    """Store the combined-screen selection under each asset's name and the run date."""
    picked = materialize(combined_screen(spark, root))
    return _store_sets(spark, _t(spark, root, "feature_sets"), selections_to_sets(picked, as_of))


def _stored_training_run(spark: SparkSession, root: str, as_of: dt.date, store: str,
                         selected_only: bool = False) -> str:
    """Run the monthly training and store all that it found; returns the run's id.

    ``health`` holds the gauges that the run publishes: those of the run stored last
    replace all earlier ones.
    """
    started = time.monotonic()
    run_id = f"run-{as_of.isoformat()}"
    out = tr.train_and_evaluate(_t(spark, root, "price_bars"), _t(spark, root, "macro_quotes"),
                                _t(spark, root, "feature_sets"), as_of, run_id=run_id, selected_only=selected_only)
    summary = materialize(out["summary"]).withColumn("seconds", F.lit(time.monotonic() - started))
    store_run(spark, store, run_id, {"records": out["records"], "models": out["models"], "summary": summary,
                                     "health": out["health"]})
    return run_id


def train_evaluate_forecast(spark: SparkSession, root: str, as_of: dt.date = TRAINING_RUN_DATE,
                            store: str | None = None) -> DataFrame:
    """The monthly training run per asset, summarised: setting, metrics, drift, forecast.

    The run is stored with its models, records and published health metrics at ``store``.
    """
    store = store or work_path(spark, "training-runs")
    run_id = _stored_training_run(spark, root, as_of, store)
    return stored_runs(spark, store, "summary").where(F.col("run_id") == run_id)


def monthly_training_records(spark: SparkSession, root: str, as_of: dt.date = TRAINING_RUN_DATE,
                             store: str | None = None) -> DataFrame:
    """Every record of the monthly training of assets with selected features, stored and read back.

    A rerun for the same date replaces its own rows in all tables of the store.
    """
    store = store or work_path(spark, "training-runs")
    run_id = _stored_training_run(spark, root, as_of, store, selected_only=True)
    return stored_runs(spark, store, "records").where(F.col("run_id") == run_id).drop("run_id")


def validation_method_comparison(spark: SparkSession, root: str, n_trials: int = 100,
                                 store: str | None = None) -> DataFrame:
    """The best model setting per asset under each validation method, measured on the test months.

    Every trial with its setting and score is kept in the table ``trials`` at ``store``.
    """
    best, trials = tr.compare_validation_methods(materialize(_fit_rows(spark, root)), n_trials)
    store_run(spark, store or work_path(spark, "validation"), f"run-{TRAINING_RUN_DATE.isoformat()}", {"trials": trials})
    return best


def reselection_check(spark: SparkSession, root: str) -> DataFrame:
    """Which training runs call for a new feature selection."""
    return reselection.reselection_check(_t(spark, root, "metric_samples"), _t(spark, root, "run_predictions"))


def model_promotion(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every training run against the run then serving its asset; stores the run that serves now."""
    rows = materialize(promotion.model_promotion(_t(spark, root, "run_predictions"), _t(spark, root, "metric_samples")))
    table = os.path.join(out_dir or work_path(spark, "serving"), "serving_runs")
    _store(spark, promotion.serving_runs(rows), table, ["asset"], F.lit(0))
    return rows


def _backtest_dates(end: dt.date = TRAINING_RUN_DATE, months: int = 6) -> list[dt.date]:
    first = end.replace(day=1)
    return [month_end(add_months(first, -k)) for k in range(months, 0, -1)]


def walk_forward_feature_tables(spark: SparkSession, root: str) -> DataFrame:
    """Feature tables of every month-end run date of the backtest period."""
    return tr.walk_forward_feature_tables(_t(spark, root, "price_bars"),
                                          _t(spark, root, "macro_quotes"), _backtest_dates())


def walk_forward_backtest(spark: SparkSession, root: str, run_dates: list[dt.date] | None = None,
                          n_trials: int = 100) -> DataFrame:
    """The monthly run replayed on each date (the last six month ends), against the realised changes."""
    return tr.walk_forward_backtest(_t(spark, root, "price_bars"), _t(spark, root, "macro_quotes"),
                                    _t(spark, root, "feature_sets"), run_dates or _backtest_dates(), n_trials)


__all__ = [n for n in dir() if not n.startswith("_")]
