"""Daily refresh jobs: market metrics from snapshots, price history, macro table.

Each refresh is a lazy plan producing the rows to store, plus a job that
upserts them into a Parquet table partitioned by month (only touched months
are rewritten, through a staged copy).  Re-running a job on the same input
rewrites the same rows, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.plans.prices import daily_prices
from coinfold.session import work_path
from coinfold.sources.macro import daily_macro
from coinfold.sources.sinks import table_exists, upsert, write_partitioned_upsert
from coinfold.sources.snapshots import (ROLLUP_SELECT_SQL, SCAN_COLUMNS, SNAPSHOT_DOCS_CTE,
                                        FEAR_GREED_BAND_SQL, classify_documents,
                                        daily_market_rollup)
from coinfold.sources.tables import read_table

MARKET_KEY = ["asset", "trade_date"]


def closed_day_snapshots(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Valid snapshots whose file-name date is before ``as_of`` (closed days).

    ``docs`` is the output of ``classify_documents``.
    """
    return (docs.where(F.col("reason").isNull() & (F.col("file_date") < F.lit(as_of)))
            .select(*SCAN_COLUMNS))


def market_metrics_update(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily market rows of closed days, ready to upsert."""
    return daily_market_rollup(closed_day_snapshots(docs, as_of))


def refresh_market_metrics(files: DataFrame, stored: DataFrame, as_of: dt.date) -> DataFrame:
    """The stored daily market table after upserting the closed days' rollup."""
    update = market_metrics_update(classify_documents(files), as_of)
    return upsert(stored, update.select(*stored.columns), MARKET_KEY)


def quarantine(docs: DataFrame) -> DataFrame:
    """Rejected documents with their reason, for the quarantine table."""
    return docs.where(F.col("reason").isNotNull()).select("doc_id", "asset", "path", "reason",
                                                          "landed_at")


def _with_month(df: DataFrame, col: str = "trade_date") -> DataFrame:
    """Partition daily tables by year: one asset's year of days is a small file."""
    return df.withColumn("month", F.date_format(col, "yyyy"))


def upsert_job(spark: SparkSession, updates: DataFrame, table_dir: str,
               keys: list[str]) -> DataFrame:
    """Upsert rows into a month-partitioned table; empty updates are skipped."""
    updates = _with_month(updates).cache()
    if updates.isEmpty():
        updates.unpersist()
        return spark.read.parquet(table_dir) if table_exists(spark, table_dir) else updates
    out = write_partitioned_upsert(spark, updates, table_dir, keys, "month")
    updates.unpersist()
    return out


def monthly_data_update(spark: SparkSession, root: str, as_of: dt.date,
                        out_dir: str | None = None) -> DataFrame:
    """Refresh the daily market, price and macro tables in one run.

    The stored market table is seeded from ``market_daily`` the first time;
    each refresh then upserts its rows by key, skipping empty inputs, and the
    table of quarantined documents is written anew.  Returns one
    summary row per table with its row count after the run.
    """
    out_dir = out_dir or work_path(spark, "daily-tables")
    market_dir, price_dir, macro_dir = (f"{out_dir}/market_daily", f"{out_dir}/price_daily",
                                        f"{out_dir}/macro_daily")
    docs = classify_documents(read_table(spark, root, "snapshot_files")).cache()
    if not table_exists(spark, market_dir):
        upsert_job(spark, read_table(spark, root, "market_daily"), market_dir, MARKET_KEY)
    market = upsert_job(spark, market_metrics_update(docs, as_of), market_dir, MARKET_KEY)
    quarantine(docs).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    docs.unpersist()
    prices = upsert_job(spark, daily_prices(read_table(spark, root, "price_bars")), price_dir,
                        MARKET_KEY)
    macro = upsert_job(spark, daily_macro(read_table(spark, root, "macro_quotes")), macro_dir,
                       ["trade_date"])
    counts = [("market_daily", market.count()), ("price_daily", prices.count()),
              ("macro_daily", macro.count())]
    return spark.createDataFrame(counts, "table string, n_rows long")


# Reference SQL (DuckDB) for the market-table refresh at the default run date, used to test it.
REFRESH_MARKET_METRICS_SQL = "WITH " + SNAPSHOT_DOCS_CTE + f""",
daily AS ({ROLLUP_SELECT_SQL} FROM docs WHERE reason IS NULL AND file_date < DATE '2025-03-31'
          GROUP BY asset, trade_date),
upd AS (SELECT *, {FEAR_GREED_BAND_SQL} AS fear_greed_cls FROM daily)
SELECT * FROM upd
UNION ALL
SELECT m.* FROM market_daily m ANTI JOIN upd USING (asset, trade_date)
"""
