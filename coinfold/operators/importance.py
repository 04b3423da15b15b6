"""Feature importances of fitted (possibly bagged) models and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ensemble_importance(importances: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Importance per (run, feature) averaged over the run's ensemble members.

    A member without a row for a feature counts as 0, so the sum is divided
    by the run's member count rather than averaged over present rows.
    """
    members = importances.groupBy(run_col).agg(F.count_distinct("member").alias("members"))
    sums = importances.groupBy(run_col, "feature").agg(F.sum("importance").alias("_sum"))
    return (sums.join(members, run_col)
            .select(run_col, "feature", (F.col("_sum") / F.col("members")).alias("importance"),
                    F.col("members").cast("long").alias("members")))


def top_k(df: DataFrame, keys: Sequence[str], k: int = 5, score: str = "importance",
          name: str = "feature", min_score: float | None = None) -> DataFrame:
    """The ``k`` best rows per key by score (descending, ties by name), ranked from 1."""
    if min_score is not None:
        df = df.where(F.col(score) >= min_score)
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(name).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# Reference SQL (DuckDB) for run importances, used to test them.
ENSEMBLE_IMPORTANCE_SQL = """
WITH m AS (SELECT run_id, count(DISTINCT member) AS members FROM model_importances
           GROUP BY run_id)
SELECT i.run_id, i.feature, sum(i.importance) / m.members AS importance, m.members
FROM model_importances i JOIN m USING (run_id)
GROUP BY i.run_id, i.feature, m.members
"""

TOP_K_FEATURES_SQL = f"""
WITH e AS ({ENSEMBLE_IMPORTANCE_SQL}),
r AS (SELECT run_id, feature, importance,
             CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature)
                  AS INTEGER) AS rank FROM e)
SELECT * FROM r WHERE rank <= 5
"""
