"""Daily price bars: version resolution, restatement audit and latest rows.

A bar may be restated (a later ``ingested_at`` for the same asset, market
and date) or delivered twice.  One grouped aggregation resolves all of it:
``max_by``/``min_by`` keyed on ``(ingested_at, bar_id)`` pick the last and
first versions, with partial aggregation before the shuffle so copies and
versions collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.functions.columns import relative_change
from coinfold.schemas import BAR_FIELDS

BAR_KEY = ["asset", "market", "bar_date"]


def bar_versions(bars: DataFrame) -> DataFrame:
    """Per bar key: the last and first versions and the number of distinct bar ids."""
    order = F.struct("ingested_at", "bar_id")
    values = F.struct(*BAR_FIELDS, "ingested_at")
    return bars.groupBy(*BAR_KEY).agg(
        F.max_by(values, order).alias("last"),
        F.min_by(values, order).alias("first"),
        F.count_distinct("bar_id").alias("versions"))


def latest_bar_version(bars: DataFrame) -> DataFrame:
    """The last ingested version of every (asset, market, bar_date), NULLs kept."""
    return bar_versions(bars).select(*BAR_KEY, *[F.col(f"last.{f}").alias(f) for f in BAR_FIELDS],
                                     F.col("last.ingested_at").alias("ingested_at"), "versions")


def resolved_bars(bars: DataFrame) -> DataFrame:
    """Resolved bars without bookkeeping columns (one aggregation, no distinct count)."""
    order = F.struct("ingested_at", "bar_id")
    return (bars.groupBy(*BAR_KEY).agg(F.max_by(F.struct(*BAR_FIELDS), order).alias("b"))
            .select(*BAR_KEY, "b.*"))


def restatement_audit(bars: DataFrame) -> DataFrame:
    """Bars restated after first ingestion, with the first and last close."""
    v = bar_versions(bars).where(F.col("versions") >= 2)
    return v.select(
        *BAR_KEY, "versions",
        F.col("first.close").alias("first_close"), F.col("last.close").alias("last_close"),
        relative_change(F.col("last.close"), F.col("first.close")).alias("close_change_pct"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("last.ingested_at").alias("last_ingested_at"))


def latest_row_per_series(bars: DataFrame) -> DataFrame:
    """The newest resolved bar of each (asset, market), whatever its values."""
    resolved = resolved_bars(bars)
    latest = resolved.groupBy("asset", "market").agg(
        F.max_by(F.struct("bar_date", *BAR_FIELDS), "bar_date").alias("r"))
    return latest.select("asset", "market", "r.*")


# Reference SQL (DuckDB) for the bar queries, used to test them.
RESOLVED_BARS_CTE = """
d AS (SELECT DISTINCT * FROM price_bars),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset, market, bar_date
                               ORDER BY ingested_at DESC, bar_id DESC) AS rn_last,
            row_number() OVER (PARTITION BY asset, market, bar_date
                               ORDER BY ingested_at ASC, bar_id ASC) AS rn_first
  FROM d),
versions AS (SELECT asset, market, bar_date, count(DISTINCT bar_id) AS versions
             FROM d GROUP BY asset, market, bar_date),
resolved AS (SELECT r.*, v.versions FROM ranked r JOIN versions v USING (asset, market, bar_date)
             WHERE rn_last = 1)
"""

LATEST_BAR_VERSION_SQL = "WITH " + RESOLVED_BARS_CTE + """
SELECT asset, market, bar_date, open, high, low, close, volume, ingested_at, versions
FROM resolved
"""

LATEST_ROW_PER_SERIES_SQL = "WITH " + RESOLVED_BARS_CTE + """,
newest AS (SELECT *, row_number() OVER (PARTITION BY asset, market ORDER BY bar_date DESC) AS k
           FROM resolved)
SELECT asset, market, bar_date, open, high, low, close, volume FROM newest WHERE k = 1
"""

RESTATEMENT_AUDIT_SQL = "WITH " + RESOLVED_BARS_CTE + """,
firsts AS (SELECT asset, market, bar_date, close AS first_close, ingested_at AS first_ingested_at
           FROM ranked WHERE rn_first = 1)
SELECT r.asset, r.market, r.bar_date, r.versions, f.first_close, r.close AS last_close,
       CASE WHEN f.first_close IS NULL OR f.first_close = 0 OR r.close IS NULL THEN NULL
            ELSE (r.close / f.first_close - 1) * 100 END AS close_change_pct,
       f.first_ingested_at, r.ingested_at AS last_ingested_at
FROM resolved r JOIN firsts f USING (asset, market, bar_date)
WHERE r.versions >= 2
"""
