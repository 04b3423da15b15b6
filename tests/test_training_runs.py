"""Stored training runs, the backtest, validation methods and the reselection check.

Runs, samples and predictions that the tests build are made up for them.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest

from coinfold import api
from coinfold.learning import models, trees
from coinfold.learning.trees import BoostParams, boost, fit_boosted, predict_boosted
from coinfold.operators.reselection import reselection_check
from coinfold.plans import training
from coinfold.plans.features import FEATURES, FeatureRun


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return [api._t(spark, sf0001, t) for t in ("price_bars", "macro_quotes", "feature_sets")]


def test_records_of_a_run_agree_with_each_other(spark, inputs):
    day = dt.date(2025, 3, 21)
    out = training.train_and_evaluate(*inputs, day, n_trials=2, bagging_n=2, selected_only=True)
    found = {(r.asset, r.record, r.name): (r.value, r.text) for r in out["records"].collect()}
    assert len(found) == out["records"].count()
    sets = {r.asset: set(r.x_cols) for r in training.asset_feature_sets(inputs[2], day).collect()}
    run = FeatureRun(inputs[0], inputs[1], day)
    assets = {r.asset for r in run.labelled.select("asset").distinct().collect()} & set(sets)
    assert {a for a, _, _ in found} == assets and assets
    for asset in assets:
        own = {(record, name): v for (a, record, name), v in found.items() if a == asset}
        assert {n for r, n in own if r == "importance"} == {n for r, n in own if r == "drift"} == sets[asset] <= set(FEATURES)
        months = sorted(n for r, n in own if r == "y_true")
        assert months == sorted(n for r, n in own if r == "y_pred")
        assert len(months) == own["size", "train"][0] + own["size", "test"][0]
        for split, interval in (("train", run.train), ("test", run.test)):
            assert own["window", f"{split}_start"] == (None, interval.start.isoformat())
            mine = [m for m in months if interval.start.isoformat()[:7] <= m <= interval.end.isoformat()[:7]]
            assert own["size", split][0] == len(mine)
            if mine:
                errors = [own["y_true", m][0] - own["y_pred", m][0] for m in mine]
                assert own["metric", f"{split}_rmse"][0] == pytest.approx(np.sqrt(np.mean(np.square(errors))))
        assert sum(r == "forecast" for r, _ in own) == 1


def test_a_backtest_of_one_date_equals_a_single_run(inputs):
    day = dt.date(2024, 12, 31)
    single = training.train_and_evaluate(*inputs, day, n_trials=3, bagging_n=2)["forecast"].collect()
    replayed = training.walk_forward_backtest(*inputs, [dt.date(2024, 9, 30), day], n_trials=3, bagging_n=2).collect()
    assert {(r.asset, r.forecast_month, r.forecast) for r in single} == \
        {(r.asset, r.forecast_month, r.forecast) for r in replayed if r.run_date == day} and single


def test_feature_sets_are_those_known_on_each_date(spark):
    a, b = FEATURES[:2]
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    rows = [("kvr_spot_close_change", days[0], [a, "gone"]), ("kvr_spot_close_change", days[1], ["gone"]),
            ("kvr_spot_close_change", days[2], [b]), ("kvr_other", days[0], [b])]
    found = training.feature_sets_at(spark.createDataFrame(rows, "name string, version_date date, x_cols array<string>"), days)
    assert sorted((r.run_date, r.asset, r.x_cols) for r in found.collect()) == [
        (days[0], "KVR", [a]), (days[1], "KVR", [a]), (days[2], "KVR", [b])]


def test_validation_keeps_every_trial_and_picks_the_lowest(spark):
    numbers = np.random.default_rng(3)
    day = dt.date(2020, 1, 1)
    rows = [(asset, day + dt.timedelta(31 * k), "train" if k < n - 2 * (n > 3) else "test", *map(float, numbers.normal(size=3)))
            for asset, n in (("A", 14), ("B", 3), ("C", 1)) for k in range(n)]
    labelled = spark.createDataFrame(rows, f"asset string, trade_date date, split string, {training.LABEL} double, x double, y double")
    best, trials = training.compare_validation_methods(labelled, 6, features=["x", "y"])
    trials = trials.toPandas()
    found = {(r.asset, r.validation_method): r for r in best.collect()}
    # One month can't be both fitted and validated.
    assert set(found) == {("A", "expanding"), ("A", "contiguous"), ("B", "expanding"), ("B", "contiguous")}
    names = {"basic": 3, "ridge": 4, "leaf": 8}
    for (asset, method), row in found.items():
        own = trials[(trials.asset == asset) & (trials.validation_method == method)]
        assert len(own) == 6 and row.cv_score == own.cv_score.min() and len(row.params) == names[row.preset]
        assert row.n_test == (2 if asset == "A" else 0) and (row.test_rmse is None) == (asset == "B")


def test_penalties_and_limits_of_trees():
    numbers = np.random.default_rng(4)
    x = numbers.normal(size=(40, 5))
    y = x[:, 0] + numbers.normal(size=40)
    settings = [BoostParams(n_trees=4), BoostParams(n_trees=9, leaves=3, max_depth=8), BoostParams(n_trees=4, l2=50.0),
                BoostParams(n_trees=4, l1=1e6), BoostParams(n_trees=5, subsample=0.5, feature_fraction=0.4)]
    models, together = boost(x, y, settings, x)
    for setting, model, pred in zip(settings, models, together):
        alone = fit_boosted(x, y, setting)
        assert alone == model and np.array_equal(predict_boosted(model, x), pred)
    assert all(t["feature"].count(-1) == 3 for t in models[1]["trees"])
    spread = np.ptp(together, axis=1)
    assert spread[2] < spread[0] and spread[3] == 0


def test_predictions_without_trees_equal_those_of_the_trees():
    numbers = np.random.default_rng(5)
    x = np.round(numbers.normal(size=(30, 6)), 1)
    x[:, 2] = np.arange(30) % 17 + np.arange(30) / 100
    y = 20 * numbers.normal(size=30)
    y[3:6] = y[3]
    settings = [BoostParams(n_trees=60, max_depth=d, step=0.3, l2=l2) for d in (1, 3, 6, 12) for l2 in (0.0, 2.0)]
    settings.append(BoostParams(n_trees=60, feature_fraction=0.5, l1=3.0))
    new = numbers.normal(size=(4, 6))
    assert np.array_equal(boost(x, y, settings, new)[1], boost(x, y, settings, new, keep_trees=False)[1])


def test_nodes_without_new_rows_are_not_grown(monkeypatch):
    numbers = np.random.default_rng(7)
    x, y = numbers.normal(size=(32, 5)), 20 * numbers.normal(size=32)
    nodes, grow = [], trees._grow

    def counted(*args):
        grown = grow(*args)
        nodes.append(grown[0].tree.size)
        return grown

    monkeypatch.setattr(trees, "_grow", counted)
    for keep in (True, False):
        boost(x, y, [BoostParams(n_trees=1, max_depth=31)], x[:1], keep)
    assert nodes[0] == 63 and nodes[1] < 30


def test_folds_grow_their_trees_together_and_predict_as_alone(monkeypatch):
    numbers = np.random.default_rng(8)
    folds = [(np.round(numbers.normal(size=(n, p)), digits), 9 * numbers.normal(size=n), numbers.normal(size=(new, p)))
             for n, p, digits, new in ((30, 4, 9, 1), (29, 6, 0, 2), (1, 5, 9, 1), (0, 5, 9, 1), (12, 5, 1, 3))]
    folds[0][0][3, 1] = np.nan
    settings = [BoostParams(n_trees=7, max_depth=3), BoostParams(n_trees=12, max_depth=9),
                BoostParams(n_trees=5, feature_fraction=0.5, subsample=0.6, l2=1.0)]
    alone = [boost(x, y, settings, new, keep_trees=False)[1] for x, y, new in folds]
    turns, grow = [], trees._grow
    monkeypatch.setattr(trees, "_grow", lambda *args: turns.append(1) or grow(*args))
    together = trees.predict_folds(folds, settings)
    assert len(turns) == 12 and all(np.array_equal(a, b) for a, b in zip(alone, together, strict=True))


def test_groups_that_go_on_in_the_next_batch_stay_whole():
    rows = pd.DataFrame({"asset": ["A", "A", "A", None, None, "B"], "fold": [0, 0, 1, 1, 1, 1], "n": range(6)})
    batches = [rows[:1], rows[1:1], rows[1:4], rows[4:]]
    assert [g.n.tolist() for g in models._whole_groups(iter(batches), ["asset", "fold"])] == [[0, 1], [2], [3, 4], [5]]


def test_bagging_grows_all_members_together(monkeypatch):
    numbers = np.random.default_rng(6)
    x, y = numbers.normal(size=(20, 3)), numbers.normal(size=20)
    x[4, 1] = np.nan
    calls, boosted = [], trees.boost
    monkeypatch.setattr(trees, "boost", lambda *args, **more: calls.append(1) or boosted(*args, **more))
    members = trees.fit_bagged(x, y, BoostParams(n_trees=8, subsample=0.7), 4, 0.9)["members"]
    assert len(calls) == 1
    for k, member in enumerate(members):
        rows = np.random.default_rng(42 + k).integers(0, 20, size=18)
        assert member == fit_boosted(x[rows], y[rows], BoostParams(n_trees=8, subsample=0.7, seed=42 + k))


def test_reselection_looks_back_only(spark):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    # Run, days after the start, error on the test months, and scores of two features.
    runs = [("a", 0, 1.0, 0.1, 0.1), ("b", 20, 2.0, 0.1, 0.5), ("c", 50, 2.9, 0.2, 0.1), ("d", 51, None, None, None), ("e", 90, 9.0, 0.1, 0.2)]
    samples, predictions = [], []
    for run, days, error, *scores in runs:
        at = start + dt.timedelta(days)
        samples.append((f"{run}0", run, "KVR", at, "ml_model_rmse", None, 1.0))
        samples += [(f"{run}{k}", run, "KVR", at, "data_drift_score", f"f{k}", s) for k, s in enumerate(scores, 1) if s is not None] * 2
        if error is not None:
            predictions += [(run, "KVR", "test", 1.0, 1.0 + error), (run, "KVR", "train", 1.0, 50.0)]
    sample = "sample_id string, run_id string, asset string, ts timestamp, metric string, feature_name string, value double"
    told = spark.createDataFrame(predictions, "run_id string, asset string, split string, y_true double, y_pred double")

    def check(rows: list) -> dict:
        return {r.run_id: (r.baseline_rmse, r.worse, r.drift_share, r.reselect)
                for r in reselection_check(spark.createDataFrame(rows, sample), told).collect()}

    found = check(samples)
    assert found == {"a": (None, False, 0.0, False), "b": (1.0, True, 0.5, True), "c": (2.0, False, 0.0, False),
                     "d": (2.9, False, None, False), "e": (None, False, 0.0, False)}
    assert check([s for s in samples if s[1] in "ab"]) == {k: found[k] for k in "ab"}
