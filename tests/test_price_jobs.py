"""Price repair, technical indicators and model promotion, on small made-up rows and against direct evaluation."""

from __future__ import annotations

import datetime as dt
import math
import random

from coinfold import api
from coinfold.operators import indicators, promotion
from coinfold.plans.price_repair import repaired_prices

from compare import assert_same, rows_of, spark_rows

BAR = "asset string, market string, bar_date date, open double, high double, low double, close double, volume double, " \
      "ingested_at timestamp, bar_id long"
NAN, DAY = float("nan"), dt.date(2024, 5, 1)


def bar(day: int, high: float | None, low: float | None, close: float | None, asset: str = "A", bar_id: int = 0) -> tuple:
    return asset, "spot", DAY + dt.timedelta(day), close, high, low, close, 1.0, dt.datetime(2024, 6, 1), bar_id


def test_unusable_days_are_rebuilt_from_snapshots(spark):
    bars = spark.createDataFrame([
        bar(0, 12.0, 9.0, 10.0), bar(1, 12.0, 9.0, 0.0), bar(2, NAN, None, 10.0), bar(3, 5.0, NAN, 5.0), bar(4, 3.0, 2.0, NAN)], BAR)
    # Times are local to the producer, eight hours ahead of the bars' days.
    polls = [(0, 8, 13.0), (0, 9, 12.0), (0, 10, 1.0), (1, 7, 8.0), (1, 8, 7.0), (1, 8, 6.0), (1, 20, 9.0), (2, 12, 99.0), (3, 12, 1.0),
             (5, 12, 4.0), (5, 13, None)]
    scan = spark.createDataFrame([("A", k, dt.datetime(2024, 5, 1 + day, hour), price) for k, (day, hour, price) in enumerate(polls)],
                                 "asset string, doc_id long, snapshot_time timestamp, spot_price double")
    found = {(r.trade_date - DAY).days: tuple(r)[2:] for r in repaired_prices(scan, bars).collect()}
    assert found[0] == ("bar", 10.0, 12.0, 9.0, 10.0, 4, 3)
    assert found[1] == ("snapshots", 7.0, 9.0, 6.0, 9.0, 3, 0)
    assert found[2][5:] == found[3][5:] == (1, 0)
    assert found[4][0] == "bar" and math.isnan(found[4][4]) and found[4][5:] == (0, 0)
    assert found[5] == ("snapshots", 4.0, 4.0, 4.0, 4.0, 1, 0) and len(found) == 6


def direct_indicators(rows: list[tuple[float, float, float]]) -> list[dict[str, float | None]]:
    """The indicators by their definitions, bar after bar."""
    closes = [c for _, _, c in rows]
    changes = [b - a for a, b in zip(closes, closes[1:])]
    ranges = [max(h, c) - min(low, c) for (h, low, _), c in zip(rows[1:], closes)]

    def average(values: list[float], n: int, weight: float) -> float | None:
        if len(values) < n:
            return None
        level = sum(values[:n]) / n
        for v in values[n:]:
            level = level + (v - level) * weight
        return level

    out, macds = [], []
    for n in range(1, len(rows) + 1):
        latest = closes[max(0, n - 20):n]
        mean = sum(latest) / 20 if n >= 20 else None
        spread = math.sqrt(sum((c - mean) ** 2 for c in latest) / 20) if n >= 20 else None
        fast, slow = average(closes[:n], 12, 2 / 13), average(closes[:n], 26, 2 / 27)
        macd = fast - slow if n >= 26 else None
        macds += [macd] if n >= 26 else []
        up = average([max(c, 0) for c in changes[:n - 1]], 14, 1 / 14)
        down = average([max(-c, 0) for c in changes[:n - 1]], 14, 1 / 14)
        out.append({"sma_20": mean, "band_upper": mean and mean + 2 * spread, "band_lower": mean and mean - 2 * spread,
                    "ema_12": fast, "ema_26": slow, "macd": macd, "macd_signal": average(macds, 9, 0.2),
                    "rsi_14": None if up is None else 100 * up / (up + down) if up + down else 50.0,
                    "atr_14": average(ranges[:n - 1], 14, 1 / 14)})
    return out


def test_indicators_equal_their_definitions(spark):
    pick = random.Random(4)
    rows = [(c + pick.random(), c - pick.random(), c) for c in (pick.uniform(5, 20) for _ in range(60))]
    flat = [(2.0, 2.0, 2.0)] * 16
    bars = [bar(2 * k, *r) for k, r in enumerate(rows)] + [bar(k, *r, asset="B") for k, r in enumerate(flat)]
    bars += [bar(1, 1.0, 1.0, 0.0), bar(3, None, 1.0, 1.0), bar(5, 1.0, NAN, 1.0), bar(7, float("inf"), 1.0, 1.0)]
    found = indicators.technical_indicators(spark.createDataFrame(bars, BAR).orderBy("close"))
    columns = ["asset", "trade_date", "close", *indicators.INDICATORS]
    expected = [(asset, DAY + dt.timedelta(step * k), own[k][2], *[values[c] for c in indicators.INDICATORS])
                for asset, own, step in (("A", rows, 2), ("B", flat, 1)) for k, values in enumerate(direct_indicators(own))]
    assert_same(spark_rows(found, columns), rows_of(expected))


def test_stored_indicators_stay_the_same_after_a_rerun(spark, sf0001, tmp_path):
    columns = ["asset", "trade_date", "close", *indicators.INDICATORS]
    first = spark_rows(api.technical_indicators(spark, sf0001, str(tmp_path)), columns)
    assert first and first == spark_rows(api.technical_indicators(spark, sf0001, str(tmp_path)), columns)
    assert len({r[:2] for r in first}) == len(first)


def test_a_run_serves_once_it_beats_the_serving_one(spark):
    months = [dt.date(2024, m, 28) for m in range(1, 6)]
    # For each run: start, and errors by month.
    runs = {"r1": (1, {0: 2.0, 1: 2.0}), "r2": (2, {1: 2.0, 2: 0.0}), "r3": (3, {1: 1.0, 2: 9.0}), "r4": (3, {3: 5.0}),
            "r5": (4, {3: NAN, 4: 1.0}), "r6": (5, {}), "r7": (6, {0: 1.0})}
    rows = [(run, "A", "test", months[m], 1.0, 1.0 + e) for run, (_, errors) in runs.items() for m, e in errors.items()]
    rows += [(run, "A", "train", months[0], 1.0, 1.0) for run in [*runs, "unseen"]] + [("r1", "B", "test", months[0], 1.0, None)]
    predictions = spark.createDataFrame(rows, "run_id string, asset string, split string, trade_date date, y_true double, y_pred double")
    samples = spark.createDataFrame([(run, dt.datetime(2024, 6, day + late)) for run, (day, _) in runs.items() for late in (0, 9)],
                                    "run_id string, ts timestamp")
    out = promotion.model_promotion(predictions, samples)
    found = {(r.asset, r.run_id): tuple(r)[3:] for r in out.collect()}
    assert found == {
        ("A", "r1"): (None, 0, None, None, True), ("A", "r2"): ("r1", 1, 2.0, 2.0, False), ("A", "r3"): ("r1", 1, 1.0, 2.0, True),
        ("A", "r4"): ("r3", 0, None, None, True), ("A", "r5"): ("r4", 0, None, None, True), ("A", "r6"): ("r5", 0, None, None, True),
        ("A", "r7"): ("r6", 0, None, None, True), ("B", "r1"): (None, 0, None, None, True)}
    assert {(r.asset, r.run_id) for r in promotion.serving_runs(out).collect()} == {("A", "r7"), ("B", "r1")}


def test_promotion_of_stored_runs_follows_from_their_rows(spark, sf001, tmp_path):
    rows = sorted(api.model_promotion(spark, sf001, str(tmp_path)).collect(), key=lambda r: (r.asset, r.started_at, r.run_id))
    serving: dict[str, str] = {}
    for r in rows:
        assert r.serving_run_id == serving.get(r.asset)
        assert r.promoted == (r.n_months == 0 or r.new_rmse < r.serving_rmse)
        if r.promoted:
            serving[r.asset] = r.run_id
    stored = spark.read.parquet(str(tmp_path / "serving_runs")).collect()
    assert len(rows) > len(serving) and {r.asset: r.run_id for r in stored} == serving
