"""Alert episodes agree with a direct minute-by-minute evaluation in plain Python."""

from __future__ import annotations

import datetime as dt

from coinfold import api
from coinfold.sources.tables import read_table

MIN = dt.timedelta(minutes=1)


def _floor(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def _episodes(minutes: list[dt.datetime], cond: dict, hold_s: int, alert: str, series: str):
    out, run_start = [], None
    for i, t in enumerate(minutes + [None]):
        ok = t is not None and cond.get(t, False)
        if ok and run_start is None:
            run_start = t
        if not ok and run_start is not None:
            end = minutes[i - 1]
            fired = run_start + dt.timedelta(minutes=hold_s // 60)
            if fired <= end:
                out.append((alert, series, fired, t))
            run_start = None
    return out


def _expected(spark, root):
    samples = read_table(spark, root, "metric_samples").dropDuplicates(["sample_id"]).toPandas()
    rules = read_table(spark, root, "alert_rules").toPandas()
    samples["ts"] = samples["ts"].dt.tz_localize(None) if samples["ts"].dt.tz else samples["ts"]
    out = []
    for _, rule in rules.iterrows():
        op = (lambda v, th: v > th) if rule.op == ">" else (lambda v, th: v < th)
        s = samples[samples.metric == rule.metric]
        if rule.alert == "FeatureDriftAlert":
            for (asset, feat), g in s.groupby(["asset", "feature_name"]):
                ts = list(g.ts.dt.to_pydatetime())
                vals = list(g.value)
                lo, hi = _floor(min(ts)), _floor(max(ts)) + MIN
                minutes, cond, t = [], {}, lo
                while t <= hi:
                    inside = [(x, v) for x, v in zip(ts, vals) if t - dt.timedelta(hours=1) < x <= t]
                    if inside:
                        mean = sum(v for _, v in inside) / len(inside)
                        newest = max(x for x, _ in inside)
                        cond[t] = (mean > rule.threshold
                                   and (t - newest).total_seconds() <= rule.max_age_seconds)
                    minutes.append(t)
                    t += MIN
                out += _episodes(minutes, cond, int(rule.hold_seconds), rule.alert,
                                 f"{asset}/{feat}")
        else:
            for run_id, g in s.groupby("run_id"):
                g = g.sort_values(["ts", "sample_id"])
                ts = list(g.ts.dt.to_pydatetime())
                vals = list(g.value)
                lo, hi = _floor(min(ts)), _floor(max(ts))
                minutes, cond, t = [], {}, lo
                while t <= hi:
                    inside = [(x, v) for x, v in zip(ts, vals) if t - 5 * MIN < x <= t]
                    cond[t] = bool(inside) and op(inside[-1][1], rule.threshold)
                    minutes.append(t)
                    t += MIN
                out += _episodes(minutes, cond, int(rule.hold_seconds), rule.alert, run_id)
    return sorted(out)


def test_alert_episodes_match_direct_evaluation(spark, sf0001):
    got = sorted((r.alert, r.series, r.fired_at, r.resolved_at)
                 for r in api.alert_episodes(spark, sf0001).collect())
    assert got, "the table should produce episodes"
    assert got == _expected(spark, sf0001)
