"""Writes: idempotent refreshes, replace-by-run logs, same-day feature sets, JSON export."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from coinfold import api
from coinfold.sources.feature_sets import store_feature_sets
from coinfold.sources.sinks import write_partitioned_upsert
from coinfold.sources.snapshots import read_snapshot_json

from compare import assert_same, rows_of


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def test_refresh_rerun_changes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="coinfold-refresh-")
    first = _rows(api.refresh_market_metrics(spark, sf0001, out_dir=out))
    second = _rows(api.refresh_market_metrics(spark, sf0001, out_dir=out))
    assert_same(first, second)
    prices = tempfile.mkdtemp(prefix="coinfold-prices-")
    a = _rows(api.refresh_price_history(spark, sf0001, out_dir=prices))
    b = _rows(api.refresh_price_history(spark, sf0001, out_dir=prices))
    assert_same(a, b)


def test_replace_by_group_drops_rows_a_rerun_no_longer_has(spark):
    table = tempfile.mkdtemp(prefix="coinfold-log-") + "/log"
    old = spark.createDataFrame([("r1", "train_rmse", 1.0, 0), ("r1", "test_rmse", 2.0, 0),
                                 ("r2", "test_rmse", 3.0, 0)], "run_id string, metric string, "
                                "value double, part int")
    write_partitioned_upsert(spark, old, table, ["run_id", "metric"], "part", ["run_id"])
    rerun = spark.createDataFrame([("r1", "train_rmse", 5.0, 0)],
                                  "run_id string, metric string, value double, part int")
    out = write_partitioned_upsert(spark, rerun, table, ["run_id", "metric"], "part", ["run_id"])
    got = sorted((r.run_id, r.metric, r.value) for r in out.collect())
    assert got == [("r1", "train_rmse", 5.0), ("r2", "test_rmse", 3.0)]


def test_same_day_feature_set_is_replaced(spark):
    schema = "name string, version_date date, x_cols array<string>, y_col string, time_col string"
    stored = spark.createDataFrame([("a_t", dt.date(2025, 1, 1), ["x"], "t", "d"),
                                    ("a_t", dt.date(2025, 2, 1), ["y"], "t", "d")], schema)
    new = spark.createDataFrame([("a_t", dt.date(2025, 2, 1), ["z", "w"], "t", "d")], schema)
    got = {(r.name, r.version_date): r.x_cols for r in store_feature_sets(stored, new).collect()}
    assert got == {("a_t", dt.date(2025, 1, 1)): ["x"], ("a_t", dt.date(2025, 2, 1)): ["z", "w"]}


def test_json_export_reads_back_as_assembled(spark, sf0001):
    out = tempfile.mkdtemp(prefix="coinfold-export-")
    docs = api.snapshot_json_export(spark, sf0001, out_dir=out)
    assembled = api.snapshot_assembly(spark, sf0001)
    expect = (assembled.join(docs.select("asset", "poll_ts", "file_name"), ["asset", "poll_ts"])
              .select("file_name",
                      *[F.when(F.col(c) != 0, F.col(c)).alias(c)
                        for c in ["spot_price", "open_interest", "leverage_ratio"]],
                      "funding_rate", "fear_greed_value", "fear_greed_cls", "usdt_supply",
                      "usdt_market_cap"))
    back = read_snapshot_json(spark, out).select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        "spot_price", "open_interest", "leverage_ratio", "funding_rate", "fear_greed_value",
        "fear_greed_cls", "usdt_supply", "usdt_market_cap")
    assert docs.count() == assembled.count()
    assert_same(_rows(back), _rows(expect))


def test_every_document_is_scanned_or_quarantined_once(spark, data_root):
    from coinfold.sources.snapshots import snapshot_quarantine, snapshot_scan
    from coinfold.sources.tables import read_table
    files = read_table(spark, f"{data_root}/odd", "snapshot_files")
    ok = {r.doc_id for r in snapshot_scan(files).select("doc_id").collect()}
    bad = [r.doc_id for r in snapshot_quarantine(files).select("doc_id").collect()]
    assert not ok & set(bad) and len(bad) == len(set(bad))
    assert ok | set(bad) == {r.doc_id for r in files.select("doc_id").distinct().collect()}
