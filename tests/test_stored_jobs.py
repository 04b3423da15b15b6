"""Jobs of several steps that keep tables: the daily refresh, feature selection and sketched drift."""

from __future__ import annotations

import datetime as dt

import pytest

from coinfold import api
from coinfold.plans import refresh
from coinfold.sources.tables import read_table

from compare import assert_same, spark_rows


def test_daily_refresh_keeps_the_tables_of_its_parts(spark, sf0001, tmp_path):
    counts = [{r.table: r.n_rows for r in refresh.monthly_data_update(spark, sf0001, api.RUN_DATE, str(tmp_path)).collect()}
              for _ in range(2)]
    assert counts[0] == counts[1]
    parts = {"market_daily": api.refresh_market_metrics, "price_daily": api.refresh_price_history, "macro_daily": api.refresh_macro_metrics}
    for name, job in parts.items():
        expected = job(spark, sf0001)
        assert_same(spark_rows(spark.read.parquet(str(tmp_path / name)), expected.columns), spark_rows(expected, expected.columns))
        assert counts[0][name] == expected.count()


def test_selected_features_are_stored_beside_earlier_sets(spark, sf0001):
    landed = {(r.name, r.version_date): r.x_cols for r in read_table(spark, sf0001, "feature_sets").collect()}
    day = api.TRAINING_RUN_DATE
    expected: dict[str, list[str]] = {}
    for row in api.combined_screen(spark, sf0001).collect():
        expected.setdefault(f"{row.asset.lower()}_spot_close_change", []).append(row.feature)
    stored = {(r.name, r.version_date): r.x_cols for r in api.feature_set_store(spark, sf0001).collect()}
    assert expected and stored == landed | {(name, day): sorted(own) for name, own in expected.items()}
    # A version of the same day is replaced.
    version = max(v for _, v in landed)
    again = {(r.name, r.version_date): r.x_cols for r in api.feature_set_store(spark, sf0001, version).collect()}
    assert isinstance(version, dt.date) and again == landed | {(name, version): sorted(own) for name, own in expected.items()}


def test_two_stage_selection_keeps_lags_of_surviving_measures_only(spark, sf0001):
    landed = read_table(spark, sf0001, "feature_sets")
    found = api.feature_selection_two_stage(spark, sf0001)
    new = found.where(found.version_date == api.TRAINING_RUN_DATE).collect()
    assert found.count() == landed.where(landed.version_date != api.TRAINING_RUN_DATE).count() + len(new)
    for row in new:
        assert 0 < len(row.x_cols) <= 20 and row.x_cols == sorted(set(row.x_cols)) and row.y_col not in row.x_cols


def test_sketched_drift_is_close_to_the_exact_one(spark, sf001):
    exact = {(r.asset, r.feature): r for r in api.column_drift_wasserstein(spark, sf001).collect()}
    sketched = api.approx_drift_wasserstein(spark, sf001).collect()
    assert exact and len(sketched) == len(exact)
    for row in sketched:
        other = exact[row.asset, row.feature]
        assert (row.n_ref, row.n_cur) == (other.n_ref, other.n_cur)
        assert row.score == pytest.approx(other.score, rel=0.05, abs=0.01)
