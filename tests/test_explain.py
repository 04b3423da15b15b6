"""Contributions of features equal the average over all orders in which they can join."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinfold import api
from coinfold.learning import trees
from coinfold.learning.explain import contributions, explain
from coinfold.learning.models import complete_models, fit_models


def test_contributions_equal_the_average_over_all_orders():
    random = np.random.default_rng(5)
    x = random.normal(size=(30, 5)).round(1)
    x[random.random(x.shape) < 0.1] = np.nan
    y = np.nan_to_num(x[:, 0]) * np.nan_to_num(x[:, 1]) + np.nan_to_num(x[:, 2])
    model = trees.fit_bagged(x, y, trees.BoostParams(n_trees=12, max_depth=4), members=2)
    row = np.array([0.3, np.nan, -1.0, 2.0, 0.1])
    expected, orders = np.zeros(5), list(permutations(range(5)))
    for order in orders:
        rows = x.copy()
        worth = trees.predict_bagged(model, rows).mean()
        for feature in order:
            rows[:, feature] = row[feature]
            before, worth = worth, trees.predict_bagged(model, rows).mean()
            expected[feature] += (worth - before) / len(orders)
    assert contributions(model, row, x) == pytest.approx(expected, abs=1e-12)


def test_new_assets_are_explained_against_the_months_of_all(spark):
    months = [f"2024-{m:02d}-01" for m in range(1, 9)]
    rows = [(asset, month, "train", float(k * sign), 1.0, float(k * sign)) for asset, sign in (("A", 1), ("B", -3))
            for k, month in enumerate(months)]
    columns = "asset string, trade_date string, split string, up double, flat double, y double"
    labelled = spark.createDataFrame(rows, columns).withColumn("trade_date", F.to_date("trade_date"))
    newest = spark.createDataFrame([(a, "2024-09-01", 7.0, None) for a in "AC"], "asset string, trade_date string, up double, flat double") \
        .withColumn("trade_date", F.to_date("trade_date"))
    models = complete_models(fit_models(labelled, ["up", "flat"], "y"), newest, labelled, ["up", "flat"], "y")
    found = {(r.asset, r.feature): r for r in explain(newest, models, labelled, ["up", "flat"], "y").collect()}
    assert set(found) == {("A", "up"), ("A", "flat"), ("C", "up"), ("C", "flat")}
    assert found["A", "up"].base_value == pytest.approx(3.5) and found["C", "up"].base_value == pytest.approx(-3.5)
    for asset in "AC":
        up, flat = found[asset, "up"], found[asset, "flat"]
        assert (up.rank, flat.rank, flat.contribution) == (1, 2, 0.0)
        assert up.base_value + up.contribution == pytest.approx(up.forecast)


def test_contributions_add_up_to_the_forecast(spark, sf0001):
    rows = api.forecast_explanation(spark, sf0001).collect()
    forecasts = {r.asset: r for r in api.one_step_forecast(spark, sf0001).collect()}
    assert {r.asset for r in rows} == set(forecasts)
    for asset, told in forecasts.items():
        own = [r for r in rows if r.asset == asset]
        assert len({r.feature for r in own}) == len(own) == 102 and {r.forecast_month for r in own} == {told.forecast_month}
        assert own[0].forecast == pytest.approx(told.forecast)
        assert own[0].base_value + sum(r.contribution for r in own) == pytest.approx(told.forecast, abs=1e-6)
