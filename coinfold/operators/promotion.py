"""Which training run serves: every new run has to beat the serving one on the months of both."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("asset string, run_id string, started_at timestamp, serving_run_id string, n_months long, new_rmse double, "
          "serving_rmse double, promoted boolean")


def model_promotion(predictions: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per run: the run serving before it, both errors on their common test months, and the verdict.

    An asset's runs are taken by their first sample, ties by run_id; runs without samples
    never served.  The first one serves.  A later one is promoted if its error is strictly
    lower, or if no test month is common.  Rows with a missing or infinite value don't
    count.  Squared errors are summed by month before the runs are put in order.  A
    task then reads an asset's runs one after another and holds only the serving
    one, so any number of runs fits.
    """
    started = samples.groupBy("run_id").agg(F.min("ts").alias("started_at"))
    usable = (F.col("split") == "test") & (F.abs("y_true") < float("inf")) & (F.abs("y_pred") < float("inf"))
    # NaN is greater than infinity, so such rows aren't usable either.
    months = predictions.groupBy("asset", "run_id", "trade_date").agg(
        F.count_if(usable).alias("n"), F.sum(F.when(usable, F.pow(F.col("y_true") - F.col("y_pred"), 2))).alias("squares"))
    runs = months.groupBy("asset", "run_id").agg(
        F.collect_list(F.when((F.col("n") > 0) & F.col("trade_date").isNotNull(), F.struct(
            F.unix_date("trade_date").alias("day"), "n", "squares"))).alias("months")).join(started, "run_id")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asset, serving, best = None, None, {}
        for part in batches:
            out = []
            for row in part.itertuples(index=False):
                own = {m["day"]: (m["n"], m["squares"]) for m in row.months}
                if serving is None or row.asset != asset:
                    asset, serving, best, common = row.asset, None, {}, []
                else:
                    common = own.keys() & best.keys()
                errors = [math.sqrt(math.fsum(run[d][1] for d in common) / sum(run[d][0] for d in common)) if common else None
                          for run in (own, best)]
                promoted = not common or errors[0] < errors[1]
                out.append((row.asset, row.run_id, row.started_at, serving, len(common), *errors, promoted))
                if promoted:
                    serving, best = row.run_id, own
            yield pd.DataFrame(out, columns=["asset", "run_id", "started_at", "serving_run_id", "n_months", "new_rmse",
                                             "serving_rmse", "promoted"]).astype({"new_rmse": float, "serving_rmse": float})

    return runs.select("asset", "run_id", "started_at", "months").repartition("asset") \
        .sortWithinPartitions("asset", "started_at", "run_id").mapInPandas(compared, SCHEMA)


def serving_runs(promotions: DataFrame) -> DataFrame:
    """The run that serves each asset after all of these: asset, run_id and started_at."""
    newest = F.max_by(F.struct("run_id", "started_at"), F.struct("started_at", "run_id"))
    return promotions.where("promoted").groupBy("asset").agg(newest.alias("run")).select("asset", "run.*")
