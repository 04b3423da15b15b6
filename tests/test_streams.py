"""Streaming jobs agree with batch plans, also after a restart with more landed files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coinfold.functions.columns import json_object, variant_number
from coinfold.schemas import MARKET_MEASURES
from coinfold.sources.snapshots import (classify_documents, daily_market_rollup,
                                        late_limit_micros, latest_snapshot, snapshot_scan)
from coinfold.sources.tables import read_table
from coinfold.streaming.ingest import (drift_alert_stream, latest_metrics_stream,
                                       snapshot_ingest_stream)

from compare import assert_same, rows_of


def _batch_closed_days(files):
    docs = classify_documents(files).where(F.col("reason").isNull())
    limit = late_limit_micros("trade_date")
    counted = docs.where(F.unix_micros("landed_at") <= limit)
    newest = files.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    final = counted.where(limit < F.lit(newest))
    return daily_market_rollup(final)


def _split_landing(spark, src_root, name, cut):
    """Copy a landed table into two part files split at landing time ``cut``."""
    root = tempfile.mkdtemp(prefix="coinfold-landing-")
    df = read_table(spark, src_root, name)
    first = os.path.join(root, f"{name}.parquet")
    df.where(F.col("landed_at") <= F.lit(cut)).coalesce(1).write.parquet(first)
    return root, df.where(F.col("landed_at") > F.lit(cut))


def test_ingest_stream_equals_batch_after_restart(spark, sf0001):
    files = read_table(spark, sf0001, "snapshot_files")
    cut = files.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    root, rest = _split_landing(spark, sf0001, "snapshot_files", cut)
    out = tempfile.mkdtemp(prefix="coinfold-ingest-")
    snapshot_ingest_stream(spark, root, out_dir=out).collect()
    rest.coalesce(1).write.mode("append").parquet(os.path.join(root, "snapshot_files.parquet"))
    got = snapshot_ingest_stream(spark, root, out_dir=out)
    expect = _batch_closed_days(files)
    cols = ["asset", "trade_date", *MARKET_MEASURES, "fear_greed_cls"]
    assert_same(rows_of([tuple(r[c] for c in cols) for r in got.collect()]),
                rows_of([tuple(r[c] for c in cols) for r in expect.collect()]))


def test_latest_metrics_stream_equals_batch(spark, sf0001):
    got = latest_metrics_stream(spark, sf0001, out_dir=tempfile.mkdtemp())
    expect = latest_snapshot(snapshot_scan(read_table(spark, sf0001, "snapshot_files")))
    cols = ["asset", "file_date", "file_number", "spot_price", "fear_greed_value",
            "funding_rate", "leverage_ratio"]
    assert_same(rows_of([tuple(r[c] for c in cols) for r in got.collect()]),
                rows_of([tuple(r[c] for c in cols) for r in expect.collect()]))


def test_drift_alert_stream_equals_batch(spark, sf0001):
    got = drift_alert_stream(spark, sf0001, out_dir=tempfile.mkdtemp())
    s = (read_table(spark, sf0001, "metric_samples").where("metric = 'data_drift_score'")
         .dropDuplicates(["sample_id"]))
    w = (Window.partitionBy("asset", "feature_name").orderBy(F.unix_micros("ts"))
         .rangeBetween(-3_599_999_999, 0))
    expect = (s.withColumn("window_mean", F.avg("value").over(w))
              .where("window_mean > 0.3").select("sample_id", "window_mean"))
    assert_same(rows_of([tuple(r) for r in got.select("sample_id", "window_mean").collect()]),
                rows_of([tuple(r) for r in expect.collect()]))
    assert got.count() > 0 or expect.count() == 0


def test_ingest_stream_loses_nothing_when_files_land_out_of_order(spark, sf0001):
    files = read_table(spark, sf0001, "snapshot_files")
    root, out = tempfile.mkdtemp(prefix="coinfold-landing-"), tempfile.mkdtemp(prefix="coinfold-ingest-")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    for k in range(3):
        files.where(part == k).coalesce(1).write.mode("append").parquet(os.path.join(root, "snapshot_files.parquet"))
        got = snapshot_ingest_stream(spark, root, out_dir="file://" + out)
    cols = ["asset", "trade_date", *MARKET_MEASURES, "fear_greed_cls"]
    assert_same(rows_of([tuple(r[c] for c in cols) for r in got.collect()]),
                rows_of([tuple(r[c] for c in cols) for r in _batch_closed_days(files).collect()]))


def test_only_a_lone_object_and_plain_numbers_are_read(spark):
    # Made-up bodies that are almost valid.
    bodies = ['{"a": "1.5"}', ' {"a": 2e1} ', '{"a": 1} x', '{"a": 1}{"a": 1}', '{"a": 1},{"a": 1}', '{"a": 1},0', '[1]',
              '{"a": "NaN"}', '{"a": "1d"}', '{"a": true}', '{"a": "Infinity"}', None, ""]
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    found = rows.select("k", json_object("body").alias("v")).select(
        F.col("v").isNotNull(), variant_number(F.col("v"), "$.a")).collect()
    assert [bool(r[0]) for r in found] == [True, True] + [False] * 5 + [True] * 4 + [False] * 2
    assert [r[1] for r in found] == [1.5, 20.0] + [None] * 11


def test_latest_metrics_stream_keeps_the_newest_after_a_restart(spark, sf0001):
    files = read_table(spark, sf0001, "snapshot_files")
    # The older half of the files lands last.
    cut = files.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    root, out = tempfile.mkdtemp(prefix="coinfold-landing-"), tempfile.mkdtemp(prefix="coinfold-latest-")
    for part in (files.where(F.col("landed_at") > F.lit(cut)), files.where(F.col("landed_at") <= F.lit(cut))):
        part.coalesce(1).write.mode("append").parquet(os.path.join(root, "snapshot_files.parquet"))
        got = latest_metrics_stream(spark, root, out_dir=out)
    expect = latest_snapshot(snapshot_scan(files)).select(got.columns)
    assert_same(rows_of([tuple(r) for r in got.collect()]), rows_of([tuple(r) for r in expect.collect()]))


def test_drift_alert_stream_takes_late_samples_after_a_restart(spark, sf0001):
    samples = read_table(spark, sf0001, "metric_samples")
    root, out = tempfile.mkdtemp(prefix="coinfold-landing-"), tempfile.mkdtemp(prefix="coinfold-alerts-")
    for k in range(2):
        samples.where(F.pmod(F.xxhash64("sample_id"), F.lit(2)) == k).coalesce(1).write.mode("append").parquet(
            os.path.join(root, "metric_samples.parquet"))
        got = drift_alert_stream(spark, root, out_dir=out, threshold=0.0)
    expect = drift_alert_stream(spark, sf0001, out_dir=tempfile.mkdtemp(), threshold=0.0)
    assert_same(rows_of([tuple(r) for r in got.collect()]), rows_of([tuple(r) for r in expect.collect()]))


def test_streams_over_empty_tables_have_no_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="coinfold-landing-")
    for name in ("snapshot_files", "metric_samples"):
        read_table(spark, sf0001, name).limit(0).write.parquet(os.path.join(root, f"{name}.parquet"))
    for stream in (snapshot_ingest_stream, latest_metrics_stream, drift_alert_stream):
        assert stream(spark, root).count() == 0


def test_sentiment_values_are_whole_numbers(spark):
    # Made-up snapshots with odd sentiment values.
    values = ["54", '"54"', "54.6", '"54.6"', "true", '"high"', "null"]
    body = '{"timestamp": "2024/05/01 10:00:00", "fear_greed_index": {"value": %s}}'
    path = "landing/snapshots/asset=KVR/20240501_kvr_data_%d.json"
    files = spark.createDataFrame([(k, "KVR", path % k, None, body % v) for k, v in enumerate(values)],
                                  "doc_id long, asset string, path string, landed_at timestamp, body string")
    found = {r.doc_id: r.fear_greed_value for r in snapshot_scan(files).collect()}
    assert [found[k] for k in range(7)] == [54, 54, 54, 54, None, None, None]
