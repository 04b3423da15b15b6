"""Whether features should be selected again, judged after every training run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coinfold.operators.alerts import distinct_samples
from coinfold.operators.stats import regression_metrics

DAY_US = 86_400_000_000


def reselection_check(samples: DataFrame, predictions: DataFrame, days: int = 30, worse_by: float = 1.5,
                      drifted_above: float = 0.3, share: float = 0.5) -> DataFrame:
    """One row per run: is its model much worse than the asset's recent ones, or did its inputs drift?

    A model is worse if its test RMSE is over ``worse_by`` times the mean of the asset's
    other runs started in the ``days`` before.  Inputs drifted if at least ``share`` of the
    features with drift samples have a mean above ``drifted_above``.  Missing figures decide
    nothing.  Only earlier runs count, so later ones never change a row.
    """
    samples = distinct_samples(samples)
    runs = samples.groupBy("run_id").agg(F.min_by(F.struct("asset", "ts"), F.struct("ts", "sample_id")).alias("first")) \
        .select("run_id", "first.asset", F.col("first.ts").alias("started_at"))
    tests = regression_metrics(predictions.where("split = 'test'"), ["run_id"]).select("run_id", F.col("rmse").alias("test_rmse"))
    before = Window.partitionBy("asset").orderBy(F.unix_micros("started_at")).rangeBetween(-days * DAY_US, -1)
    runs = runs.join(tests, "run_id", "left").withColumn("baseline_rmse", F.avg("test_rmse").over(before))
    drift = samples.where("metric = 'data_drift_score' and feature_name is not null").groupBy("run_id", "feature_name").agg(
        F.avg("value").alias("score")).groupBy("run_id").agg(
        F.avg((F.col("score") > drifted_above).cast("double")).alias("drift_share"))
    no = F.lit(False)
    worse = F.coalesce(F.col("test_rmse") > worse_by * F.col("baseline_rmse"), no)
    return runs.join(drift, "run_id", "left").select(
        "run_id", "asset", "started_at", "test_rmse", "baseline_rmse", worse.alias("worse"), "drift_share",
        (worse | F.coalesce(F.col("drift_share") >= share, no)).alias("reselect"))


# Reference SQL (DuckDB) for the check, used to test it.
RESELECTION_CHECK_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM metric_samples),
runs AS (SELECT run_id, arg_min(asset, (ts, sample_id)) AS asset, min(ts) AS started_at FROM s GROUP BY run_id),
tests AS (SELECT run_id, sqrt(avg((y_true - y_pred) ** 2)) AS test_rmse FROM run_predictions
          WHERE split = 'test' AND y_pred IS NOT NULL GROUP BY run_id),
r AS (SELECT * FROM runs LEFT JOIN tests USING (run_id)),
base AS (SELECT r.run_id, avg(o.test_rmse) AS baseline_rmse FROM r LEFT JOIN r AS o
         ON o.asset = r.asset AND o.run_id <> r.run_id AND o.started_at < r.started_at
            AND o.started_at >= r.started_at - INTERVAL 30 DAY GROUP BY r.run_id),
f AS (SELECT run_id, feature_name, avg(value) AS score FROM s
      WHERE metric = 'data_drift_score' AND feature_name IS NOT NULL GROUP BY ALL),
d AS (SELECT run_id, count_if(score > 0.3) / count(*) AS drift_share FROM f GROUP BY run_id)
SELECT run_id, asset, started_at, test_rmse, baseline_rmse,
       coalesce(test_rmse > 1.5 * baseline_rmse, false) AS worse, drift_share,
       coalesce(test_rmse > 1.5 * baseline_rmse, false) OR coalesce(drift_share >= 0.5, false) AS reselect
FROM r JOIN base USING (run_id) LEFT JOIN d USING (run_id)
"""
