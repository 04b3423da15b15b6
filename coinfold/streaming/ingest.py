"""Structured Streaming jobs: snapshot ingest, latest values, rolling drift alerts.

All three read landed rows as a file stream with a fixed schema, keep their
progress and state in a checkpoint under the shared work folder, and write
through ``foreachBatch`` with keyed upserts, so a batch replayed after a
failure rewrites the same rows (exactly-once effect on the result tables).
They run with ``trigger(availableNow=True)``: everything landed so far is
processed and the query stops; run on a schedule, or use a processing-time
trigger to keep it running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from coinfold.functions.columns import fear_greed_band, json_object
from coinfold.schemas import MARKET_MEASURES, TABLE_SCHEMAS
from coinfold.session import materialize, work_path
from coinfold.sources.sinks import is_folder, table_exists, write_partitioned_upsert
from coinfold.sources.snapshots import classify_documents, file_name_fields, flatten_snapshot_fields, late_limit_micros

MARKET_OUT = ["asset", "trade_date", *MARKET_MEASURES, "fear_greed_cls"]


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream over landed table ``name`` under ``root``.

    ``root/name.parquet`` may be a folder of part files (new parts are picked
    up as they land) or a single file, matched through a glob.
    """
    path = os.path.join(root, f"{name}.parquet")
    if not is_folder(spark, path):
        path = os.path.join(root, f"{name}.parq[u]et")
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(path)


def valid_snapshots_stream(files: DataFrame) -> DataFrame:
    """Per-row validation and flattening of streamed snapshot documents."""
    v = json_object("body")
    parsed = files.select("doc_id", "asset", "path", "landed_at", *file_name_fields("path"),
                          v.isNotNull().alias("_ok"), *flatten_snapshot_fields(v))
    valid = (F.col("file_date").isNotNull() & F.col("file_number").isNotNull() & F.col("_ok")
             & F.col("snapshot_time").isNotNull())
    return (parsed.where(valid).drop("_ok")
            .withColumn("trade_date", F.to_date("snapshot_time")))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ closed daily metrics

COUNTED_SCHEMA = ("doc_id long, asset string, trade_date date, " + ", ".join(f"{c} double" for c in MARKET_MEASURES)
                  + ", batch long, month string")
DAY_SCHEMA = T.StructType([T.StructField("asset", T.StringType()),
                           T.StructField("trade_date", T.DateType())]
                          + [T.StructField(c, T.DoubleType()) for c in MARKET_MEASURES]
                          + [T.StructField("fear_greed_cls", T.StringType())])


def snapshot_ingest_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                           grace_hours: int = 24) -> DataFrame:
    """Consume landed snapshots once and keep final daily market metrics per asset.

    A file counts if it lands at most ``grace_hours`` after the end of its
    producer-local day, whatever landed before it; later files are dropped.  A day is
    final once some file has landed past that limit.  Each batch stores its counted
    rows by month and its newest landing under its own number, so a replayed batch
    replaces itself.  Days that became final, and final days that got more rows, are
    then averaged again over distinct documents and merged into the daily table.
    """
    out_dir = out_dir or work_path(spark, "snapshot-ingest")
    counted_dir, landed_dir, table_dir = (f"{out_dir}/{name}" for name in ("counted", "landed", "market_daily"))
    limit, month = late_limit_micros("trade_date", grace_hours), F.date_format("trade_date", "yyyy-MM")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.agg(F.max(F.unix_micros("landed_at")).alias("newest")) \
            .write.mode("overwrite").parquet(f"{landed_dir}/batch={batch_id}")
        rows = classify_documents(batch).where(F.col("reason").isNull() & (F.unix_micros("landed_at") <= limit))
        rows.select("doc_id", "asset", "trade_date", *MARKET_MEASURES, F.lit(batch_id).alias("batch"), month.alias("month")) \
            .hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch", "month").parquet(counted_dir)
        if not table_exists(session, counted_dir):
            return
        landings = session.read.schema("newest long, batch long").parquet(landed_dir)
        newest, before = landings.agg(F.max("newest"), F.max(F.when(F.col("batch") < batch_id, F.col("newest")))).first()
        counted = session.read.schema(COUNTED_SCHEMA).parquet(counted_dir)
        changed = counted.where((limit < F.lit(newest)) & ((F.col("batch") == batch_id) | (limit >= F.lit(before or 0)))) \
            .select("month", "trade_date").distinct()
        # The month is a partition column, so only the folders of these months are read.
        days = counted.join(changed, ["month", "trade_date"], "left_semi").dropDuplicates(["doc_id"])
        means = days.groupBy("asset", "trade_date").agg(*[F.avg(c).alias(c) for c in MARKET_MEASURES]) \
            .withColumn("fear_greed_cls", fear_greed_band("fear_greed_value"))
        if not means.isEmpty():
            write_partitioned_upsert(session, means.withColumn("month", month), table_dir,
                                     ["asset", "trade_date"], "month")

    _run(table_stream(spark, root, "snapshot_files").writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint")
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], DAY_SCHEMA)
    return spark.read.parquet(table_dir).select(*MARKET_OUT)


# ------------------------------------------------------------ latest headline values

LATEST_OUT = ["asset", "file_date", "file_number", "spot_price", "fear_greed_value",
              "funding_rate", "leverage_ratio"]


def latest_metrics_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per asset, the four headline values of the newest valid snapshot, kept as state.

    Newest means greatest (file date, file number, doc id), so a late-landing
    older file never replaces a newer one; the aggregation state is kept in
    the checkpoint and each batch upserts the changed assets.
    """
    out_dir = out_dir or work_path(spark, "latest-metrics")
    table_dir, ckpt = os.path.join(out_dir, "latest"), os.path.join(out_dir, "_checkpoint")
    snaps = valid_snapshots_stream(table_stream(spark, root, "snapshot_files"))
    order = F.struct("file_date", "file_number", "doc_id")
    latest = snaps.groupBy("asset").agg(F.max_by(F.struct(*LATEST_OUT[1:]), order).alias("s"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("asset", "s.*").withColumn("bucket", F.lit(0))
        if not rows.isEmpty():
            write_partitioned_upsert(spark, rows, table_dir, ["asset"], "bucket")

    _run(latest.writeStream.outputMode("update").foreachBatch(merge), ckpt)
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], snaps.select("asset", *LATEST_OUT[1:]).schema)
    return spark.read.parquet(table_dir).select(*LATEST_OUT)


# ------------------------------------------------------------ rolling drift alerts

HOUR_US = 3_600_000_000
SAMPLE_SCHEMA = "sample_id long, asset string, feature_name string, ts timestamp, value double, day date"


def drift_alert_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       threshold: float = 0.3, metric: str = "data_drift_score") -> DataFrame:
    """Rolling one-hour mean of each drift gauge at every sample, as samples arrive.

    Samples and means are stored by day.  Each batch appends its new samples and
    averages again only the series and days that they can affect, which includes the
    next day for a sample of the last hour.  Other days are neither read nor rewritten,
    and a late sample still lands in the right windows, however late it is.
    """
    out_dir = out_dir or work_path(spark, "drift-alerts")
    store, results = os.path.join(out_dir, "samples"), os.path.join(out_dir, "means")
    ckpt = os.path.join(out_dir, "_checkpoint")
    keys = ["asset", "feature_name"]
    samples = (table_stream(spark, root, "metric_samples").where(F.col("metric") == metric)
               .select("sample_id", *keys, "ts", "value"))
    us = F.unix_micros("ts")
    own_day = F.to_date("ts")
    # The days whose windows hold a sample.
    days = F.array_distinct(F.array(own_day, F.to_date(F.timestamp_micros(us + HOUR_US - 1))))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch.dropDuplicates(["sample_id"]))
        if new.isEmpty():
            return
        new.withColumn("day", own_day).hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(store)
        changed = new.select(*keys, F.explode(days).alias("window_day")).distinct()
        read = changed.select(F.explode(F.array("window_day", F.date_sub("window_day", 1))).alias("day")).distinct()
        stored = batch.sparkSession.read.schema(SAMPLE_SCHEMA).parquet(store).join(read, "day", "left_semi") \
            .dropDuplicates(["sample_id"])
        # A null feature is a series too.
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*keys, "window_day"]]
        nearby = stored.withColumn("window_day", F.explode(days)).alias("s").join(changed.alias("c"), same, "left_semi")
        frame = Window.partitionBy(*keys, "window_day").orderBy(us).rangeBetween(-(HOUR_US - 1), 0)
        means = (nearby.withColumn("window_mean", F.avg("value").over(frame)).where(F.col("window_day") == own_day)
                 .select("sample_id", *keys, "ts", "window_mean", F.col("window_day").alias("day")))
        write_partitioned_upsert(batch.sparkSession, means, results, ["sample_id"], "day")

    _run(samples.writeStream.foreachBatch(merge), ckpt)
    out = spark.read.parquet(results) if table_exists(spark, results) else None
    if out is None:
        return spark.createDataFrame([], "sample_id long, asset string, feature_name string, "
                                         "ts timestamp, window_mean double")
    return out.where(F.col("window_mean") > threshold).select("sample_id", *keys, "ts",
                                                              "window_mean")


__all__ = ["snapshot_ingest_stream", "latest_metrics_stream", "drift_alert_stream",
           "table_stream", "valid_snapshots_stream"]
