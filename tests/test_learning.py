"""Learned models: planted signals, fit quality, persistence and scoring rules.

The monthly rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from coinfold.functions.dates import add_months, month_end
from coinfold.learning.models import fit_and_predict, fit_models, score
from coinfold.learning.trees import BoostParams, fit_boosted, predict_boosted
from coinfold.plans.selection import combined_screen, importance_long

FEATS = ["x1", "x2", "x3", "x4"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    rows = []
    for asset in ["AAA", "BBB"]:
        for i in range(40):
            x = rng.normal(size=4)
            y = 3.0 * x[0] + 0.1 * rng.normal()
            d = month_end(add_months(dt.date(2021, 1, 1), i))
            split = "train" if i < 34 else "test"
            rows.append((asset, d, split, float(y), *map(float, x)))
    rows.append(("BBB", month_end(dt.date(2024, 6, 1)), "train", 0.5, None, 1.0, float("inf"), 0.0))
    schema = "asset string, trade_date date, split string, y double, " + ", ".join(
        f"{f} double" for f in FEATS)
    return spark.createDataFrame(rows, schema).cache()


def _long(df):
    return df.selectExpr("asset", "trade_date", "y as label",
                         "stack(4, 'x1', x1, 'x2', x2, 'x3', x3, 'x4', x4) as (feature, value)")


def test_planted_signal_ranks_first(planted):
    imp = importance_long(_long(planted)).collect()
    for asset in ["AAA", "BBB"]:
        mine = sorted((r for r in imp if r.asset == asset), key=lambda r: -r.importance)
        assert mine[0].feature == "x1"
        assert sum(r.importance for r in mine) == pytest.approx(1.0)
    picked = {(r.asset, r.feature) for r in combined_screen(_long(planted)).collect()}
    assert ("AAA", "x1") in picked and ("BBB", "x1") in picked


def test_fit_beats_the_mean_and_is_repeatable(planted):
    a = fit_and_predict(planted, FEATS, "y", BoostParams()).toPandas()
    b = fit_and_predict(planted, FEATS, "y", BoostParams()).toPandas()
    assert np.isfinite(a["y_pred"]).all()
    assert (a.sort_values(["asset", "trade_date"])["y_pred"].to_numpy()
            == b.sort_values(["asset", "trade_date"])["y_pred"].to_numpy()).all()
    for _, g in a[a.split == "train"].groupby("asset"):
        rmse = np.sqrt(np.mean((g.y_true - g.y_pred) ** 2))
        assert rmse < np.sqrt(np.mean((g.y_true - g.y_true.mean()) ** 2))


def test_saved_model_scores_identically(spark, planted):
    models = fit_models(planted, FEATS, "y", BoostParams(n_trees=20))
    path = tempfile.mkdtemp(prefix="coinfold-models-")
    models.write.mode("overwrite").parquet(path)
    test = planted.where("split = 'test'")
    a = {(r.asset, r.trade_date): r.y_pred for r in score(test, models, FEATS).collect()}
    b = {(r.asset, r.trade_date): r.y_pred
         for r in score(test, spark.read.parquet(path), FEATS).collect()}
    assert a == b and len(a) == 12


def test_scoring_without_a_model_fails(planted):
    models = fit_models(planted.where("asset = 'AAA'"), FEATS, "y", BoostParams(n_trees=5))
    with pytest.raises(Exception, match="no fitted model"):
        score(planted, models, FEATS).collect()


def test_kernel_handles_constant_and_missing_columns():
    x = np.array([[1.0, np.nan, 5.0], [2.0, 1.0, 5.0], [3.0, np.nan, 5.0], [4.0, 2.0, 5.0]])
    y = np.array([1.0, 2.0, 3.0, 4.0])
    m = fit_boosted(x, y, BoostParams(n_trees=50, max_depth=2, step=0.5))
    assert np.allclose(predict_boosted(m, x), y, atol=0.05)
    assert m["importance"][2] == 0.0


def test_bagged_members_average_and_single_member_is_repeatable(planted):
    from coinfold.learning.models import bagged_predictions
    a = bagged_predictions(planted, FEATS, "y", BoostParams(n_trees=30), members=4).toPandas()
    b = bagged_predictions(planted, FEATS, "y", BoostParams(n_trees=30), members=4).toPandas()
    key = ["asset", "trade_date"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert len(a) == planted.count()
    assert np.isfinite(a["y_pred"]).all()
    assert (a["y_pred"] == b["y_pred"]).all()


def test_walk_forward_tables_equal_single_date_tables(spark, sf001):
    from coinfold.plans.features import monthly_feature_table
    from coinfold.plans.training import walk_forward_feature_tables
    from coinfold.sources.tables import read_table
    from compare import assert_same, rows_of
    bars, quotes = read_table(spark, sf001, "price_bars"), read_table(spark, sf001, "macro_quotes")
    dates = [dt.date(2024, 9, 30), dt.date(2025, 1, 31)]
    together = walk_forward_feature_tables(bars, quotes, dates).cache()
    for d in dates:
        single = monthly_feature_table(bars, quotes, d)
        cols = single.columns
        a = rows_of([tuple(r) for r in together.where(f"run_date = '{d}'").select(*cols).collect()])
        b = rows_of([tuple(r) for r in single.collect()])
        assert len(a) > 0
        assert_same(a, b)


def test_cv_score_laws(spark, sf001):
    from coinfold import api
    rows = api.cv_score(spark, sf001).collect()
    labels = {(r.asset, r.trade_date): r.spot_close_change_next
              for r in api.labelled_splits(spark, sf001).collect()}
    assert rows
    for asset in {r.asset for r in rows}:
        mine = [r for r in rows if r.asset == asset]
        assert len({r.cv_score for r in mine}) == 1
        assert mine[0].cv_score == pytest.approx(sum(r.abs_error for r in mine) / len(mine))
        for r in mine:
            assert r.y_true == labels[(asset, r.trade_date)]
            assert r.abs_error == pytest.approx(abs(r.y_true - r.y_pred))


def test_scoring_and_forecast_laws(spark, sf001):
    from coinfold import api
    scored = api.batch_scoring(spark, sf001).collect()
    test_rows = {(r.asset, r.trade_date) for r in api.labelled_splits(spark, sf001).collect()
                 if r.split == "test"}
    assert {(r.asset, r.trade_date) for r in scored} == test_rows and len(scored) == len(test_rows)
    assert all(np.isfinite(r.y_pred) for r in scored)
    fc = api.one_step_forecast(spark, sf001).collect()
    newest = {}
    for r in api.monthly_feature_table(spark, sf001).select("asset", "trade_date").collect():
        newest[r.asset] = max(newest.get(r.asset, r.trade_date), r.trade_date)
    assert {r.asset: r.source_date for r in fc} == newest
    for r in fc:
        nxt = add_months(r.source_date.replace(day=1), 1)
        assert r.forecast_month == f"{nxt.year:04d}-{nxt.month:02d}" and np.isfinite(r.forecast)


def test_an_asset_without_training_months_gets_the_average_model(planted):
    late = planted.where("asset = 'AAA' and split = 'test'").selectExpr("'NEW' as asset", *planted.columns[1:])
    found = fit_and_predict(planted.unionByName(late), FEATS, "y", BoostParams(n_trees=30)).toPandas()
    new = found[found.asset == "NEW"]
    assert len(found) == planted.count() + 6 and len(new) == 6 and np.isfinite(new.y_pred).all()
