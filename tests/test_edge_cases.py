"""Edge cases of the operators on small tables built here (values are made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from coinfold.functions.columns import fear_greed_band, percent_change, premium_rate, zone_date
from coinfold.functions.dates import scan_bounds, time_intervals
from coinfold.operators.timeseries import (add_changes, forward_fill, next_period_label,
                                           resample_mean)
from coinfold.plans.prices import join_and_fill
from coinfold.plans.selection import correlation_long
from coinfold.sources.sinks import upsert

D = dt.date


def test_time_intervals_delayed_and_not():
    train, test = time_intervals(D(2025, 3, 21), 3, "year", 3, "month", True)
    assert (train.start, train.end) == (D(2021, 11, 1), D(2024, 10, 31))
    assert (test.start, test.end) == (D(2024, 11, 1), D(2025, 1, 31))
    train, test = time_intervals(D(2025, 3, 21), 3, "year", 3, "month", False)
    assert (train.start, train.end) == (D(2021, 12, 1), D(2024, 11, 30))
    assert (test.start, test.end) == (D(2024, 12, 1), D(2025, 2, 28))
    with pytest.raises(ValueError):
        time_intervals(D(2025, 3, 21), 3, "week")


def test_scan_bounds_keep_the_warm_up_month():
    train, test = time_intervals(D(2025, 3, 21))
    scan = scan_bounds(train, test)
    assert (scan.start, scan.end) == (D(2020, 10, 1), D(2025, 2, 28))


def test_fear_greed_bands(spark):
    vals = [75.0, 74.9, 55.0, 54.9, 45.0, 44.9, 25.0, 24.9, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(fear_greed_band("v")).collect()]
    assert got == ["Extreme Greed", "Greed", "Greed", "Neutral", "Neutral", "Fear", "Fear",
                   "Extreme Fear", "Extreme Fear"]


def test_zone_date_moves_east_of_utc_midnights_back(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 5, 0),), (dt.datetime(2025, 3, 2, 16, 0),)],
                               "ts timestamp")
    got = [r[0] for r in df.select(zone_date("ts", "UTC")).collect()]
    assert got == [D(2025, 3, 3), D(2025, 3, 2)]


def test_premium_daily_and_monthly(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), 100.0, 110.0), (D(2024, 1, 2), 200.0, 200.0)],
                               "d date, s double, f double")
    daily = [r[0] for r in df.select(premium_rate("f", "s")).orderBy("d").collect()]
    assert daily == [pytest.approx(10.0), pytest.approx(0.0)]
    m = df.agg(F.avg("s").alias("s"), F.avg("f").alias("f")).select(premium_rate("f", "s"))
    assert m.first()[0] == pytest.approx(3.333333, rel=1e-6)
    zero = spark.createDataFrame([(0.0, 5.0)], "s double, f double").select(premium_rate("f", "s"))
    assert zero.first()[0] is None


def test_forward_fill_keeps_leading_gaps(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([None, 1.0, None, None, 4.0])],
                               "k string, t int, x double")
    got = [r.x for r in forward_fill(df, ["k"], "t", ["x"]).orderBy("t").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 4.0]


def test_join_and_fill_is_not_an_as_of_join(spark):
    prices = spark.createDataFrame(
        [("A", D(2024, 1, 1)) + (1.0,) * 11, ("A", D(2024, 1, 3)) + (1.0,) * 11],
        "asset string, trade_date date, " + ", ".join(
            f"{c} double" for c in ["spot_open", "spot_high", "spot_low", "spot_close",
                                    "spot_volume", "futures_open", "futures_high", "futures_low",
                                    "futures_close", "futures_volume", "premium_rate"]))
    macro = spark.createDataFrame([(D(2024, 1, 1), 5.0, 1.0, 1.0, 1.0),
                                   (D(2024, 1, 2), 7.0, 1.0, 1.0, 1.0)],
                                  "trade_date date, fed_rate double, sp500_index double, "
                                  "vix_index double, dxy_index double")
    out = {r.trade_date: r.fed_rate for r in join_and_fill(prices, macro).collect()}
    assert out == {D(2024, 1, 1): 5.0, D(2024, 1, 3): 5.0}


def test_resample_keeps_empty_months(spark):
    df = spark.createDataFrame([("A", D(2024, 1, 10), 1.0), ("A", D(2024, 1, 20), 3.0),
                                ("A", D(2024, 3, 5), 5.0)], "k string, d date, x double")
    got = {r.trade_date: r.x for r in resample_mean(df, ["k"], "d", ["x"]).collect()}
    assert got == {D(2024, 1, 31): 2.0, D(2024, 2, 29): None, D(2024, 3, 31): 5.0}


def test_percent_change_conventions(spark):
    vals = [100.0, 110.0, None, 121.0, 0.0, 0.0, 5.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, t int, x double")
    got = [r.x_change for r in add_changes(df, ["k"], "t", ["x"]).orderBy("t").collect()]
    assert got[:6] == [0.0, pytest.approx(10.0), 0.0, pytest.approx(10.0), pytest.approx(-100.0),
                       0.0]
    assert math.isinf(got[6]) and got[6] > 0
    neg = spark.createDataFrame([(-3.0, 0.0)], "x double, p double")
    assert neg.select(percent_change("x", "p")).first()[0] == float("-inf")


def test_next_month_label_drops_the_last_row(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 31), 1.0), ("a", D(2024, 2, 29), 2.0),
                                ("a", D(2024, 3, 31), 3.0), ("a", D(2024, 5, 31), 9.0)],
                               "asset string, trade_date date, y double")
    got = {r.trade_date: r.y_next
           for r in next_period_label(df, ["asset"], "trade_date", "y").collect()}
    assert got == {D(2024, 1, 31): 2.0, D(2024, 2, 29): 3.0, D(2024, 3, 31): None,
                   D(2024, 5, 31): None}


def test_correlation_pairwise_complete_and_constant(spark):
    rows = [("a", "x", float(v) if v is not None else None, float(y))
            for v, y in zip([1, 2, 3, 4, None], [2, 1, 4, 3, 100])]
    rows += [("a", "c", 7.0, float(y)) for y in [2, 1, 4, 3]]
    df = spark.createDataFrame(rows, "asset string, feature string, value double, label double")
    got = {r.feature: r.r for r in correlation_long(df).collect()}
    assert got["x"] == pytest.approx(0.6)
    assert got["c"] is None


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("d1", 1.0), ("d2", 2.0)], "k string, v double")
    update = spark.createDataFrame([("d2", None), ("d3", 3.0)], "k string, v double")
    once = upsert(stored, update, ["k"])
    twice = upsert(once, update, ["k"])
    expect = [("d1", 1.0), ("d2", None), ("d3", 3.0)]
    assert sorted(tuple(r) for r in once.collect()) == expect
    assert sorted(tuple(r) for r in twice.collect()) == expect


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from coinfold import api
    from compare import rows_of
    base = api.monthly_feature_table(spark, sf001)
    cols = base.columns[:20]
    a = rows_of([tuple(r) for r in base.select(*cols).collect()])
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of([tuple(r) for r in api.monthly_feature_table(spark, sf001).select(*cols)
                     .collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert a == b


def test_payload_values_and_retries(spark):
    from coinfold.sources.payloads import payload_extract, snapshot_assembly
    t0 = dt.datetime(2024, 5, 1, 4, 0, 0)
    later = dt.datetime(2024, 5, 1, 4, 0, 5)
    # Provider responses made up for the test: a failed call, an empty answer,
    # a retry, a zero string and a usdt body.
    rows = [
        (1, t0, "A", "spot_price", 503, t0, None),
        (2, t0, "A", "spot_price", 200, later, '{"price":"0.00000000"}'),
        (3, t0, "A", "funding_rate", 200, t0, "[]"),
        (4, t0, "A", "funding_rate", 200, later, '[{"fundingRate":"0.0001"}]'),
        (5, t0, "A", "fear_greed_index", 200, t0,
         '{"data":[{"value":"54","value_classification":"Neutral"}]}'),
        (6, t0, "A", "usdt_supply", 200, t0,
         '{"symbol":"usdt","market_data":{"circulating_supply":1.5e11,"market_cap":{"usd":2e11}}}'),
        (7, t0, "A", "open_interest", 200, t0, '{"openInterest":"oops"}'),
        (7, t0, "A", "open_interest", 200, t0, '{"openInterest":"oops"}'),
    ]
    df = spark.createDataFrame(rows, "payload_id long, poll_ts timestamp, asset string, "
                                     "source string, status int, fetched_at timestamp, body string")
    ext = {r.payload_id: r for r in payload_extract(df).collect()}
    assert len(ext) == 7
    assert ext[1].value is None and ext[2].value == 0.0 and ext[3].value is None
    assert ext[5].value == 54.0 and ext[5].label == "Neutral"
    assert ext[6].label == "USDT" and ext[6].market_cap == 2e11 and ext[7].value is None
    snap = snapshot_assembly(payload_extract(df)).first()
    assert snap.spot_price == 0.0 and snap.funding_rate == 0.0001
    assert snap.fear_greed_value == 54 and snap.usdt_symbol == "USDT"
    assert snap.open_interest is None and snap.leverage_ratio is None
