"""The versioned feature-set store: one selection per name and run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.sources.sinks import upsert

FEATURE_SET_KEY = ["name", "version_date"]
FEATURE_SET_COLUMNS = ["name", "version_date", "x_cols", "y_col", "time_col"]


def feature_set_name(asset_col: str = "asset", target: str = "spot_close_change"):
    return F.concat(F.lower(F.col(asset_col)), F.lit(f"_{target}"))


def latest_feature_set(sets: DataFrame) -> DataFrame:
    """The newest stored selection of each name, with its feature count."""
    newest = sets.groupBy("name").agg(
        F.max_by(F.struct(*FEATURE_SET_COLUMNS), "version_date").alias("s"))
    return newest.select("s.name", "s.version_date", "s.x_cols",
                         F.size("s.x_cols").cast("int").alias("n_features"),
                         "s.y_col", "s.time_col")


def selections_to_sets(selected: DataFrame, run_date: dt.date, target: str = "spot_close_change",
                       time_col: str = "trade_date") -> DataFrame:
    """Turn (asset, feature) selections into feature-set rows, features sorted by name."""
    grouped = selected.groupBy("asset").agg(F.sort_array(F.collect_list("feature")).alias("x_cols"))
    return grouped.select(feature_set_name("asset", target).alias("name"),
                          F.lit(run_date).alias("version_date"), "x_cols",
                          F.lit(target).alias("y_col"), F.lit(time_col).alias("time_col"))


def store_feature_sets(stored: DataFrame, new_sets: DataFrame) -> DataFrame:
    """Store selections under (name, run date); a same-day earlier one is replaced."""
    return upsert(stored.select(*FEATURE_SET_COLUMNS), new_sets.select(*FEATURE_SET_COLUMNS),
                  FEATURE_SET_KEY)


# Reference SQL (DuckDB) for the newest feature set per name, used to test it.
LATEST_FEATURE_SET_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version_date DESC) AS k
           FROM feature_sets)
SELECT name, version_date, x_cols, CAST(len(x_cols) AS INTEGER) AS n_features, y_col, time_col
FROM r WHERE k = 1
"""
