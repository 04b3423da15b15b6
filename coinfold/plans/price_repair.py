"""Complete daily spot prices: days without a usable bar are rebuilt from intraday snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.sources.bars import RESOLVED_BARS_CTE, resolved_bars
from coinfold.sources.snapshots import PRODUCER_UTC_OFFSET_HOURS, SNAPSHOT_DOCS_CTE

PRICES = ["open", "high", "low", "close"]


def usable_price(price: Column) -> Column:
    """Whether a price is finite and neither missing nor zero."""
    return F.coalesce((F.abs(price) < float("inf")) & (price != 0), F.lit(False))


def repaired_prices(scan: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per asset and UTC day with a spot bar or a snapshot price.

    ``scan`` holds valid snapshots, whose producer-local times are shifted to UTC days.  A
    day whose bar has no usable close takes its first, highest, lowest and last snapshot
    price; without prices the bar stays as it is.  ``n_outside`` counts the prices that
    contradict a usable bar: those above its high or below its low, where it has them.
    Prices meet the bar of their day in one join on (asset, day), and are then counted
    where they are, so a hot asset is spread over its days.
    """
    keys = ["asset", "trade_date"]
    day = F.to_date(F.col("snapshot_time") - F.expr(f"INTERVAL {PRODUCER_UTC_OFFSET_HOURS} HOURS"))
    prices = scan.where(F.col("spot_price").isNotNull()).select(
        "asset", day.alias("trade_date"), "spot_price", F.struct("snapshot_time", "doc_id").alias("at"))
    daily = resolved_bars(bars.where("market = 'spot'")).select(
        "asset", F.col("bar_date").alias("trade_date"), F.struct(*PRICES).alias("bar"))
    price = F.col("spot_price")
    # NaN is greater than any number, so it is left out by its own test.
    outside = (price > F.col("bar.high")) | ((price < F.col("bar.low")) & ~F.isnan("bar.low"))
    days = prices.join(daily, keys, "full").groupBy(*keys).agg(
        F.first("bar").alias("bar"), F.count("spot_price").alias("n_prices"), F.count_if(outside).alias("n_outside"),
        F.struct(F.min_by("spot_price", "at").alias("open"), F.max("spot_price").alias("high"), F.min("spot_price").alias("low"),
                 F.max_by("spot_price", "at").alias("close")).alias("seen"))
    rebuilt = (F.col("n_prices") > 0) & ~usable_price(F.col("bar.close"))
    return days.select(
        *keys, F.when(rebuilt, "snapshots").otherwise("bar").alias("source"),
        *[F.when(rebuilt, F.col(f"seen.{c}")).otherwise(F.col(f"bar.{c}")).alias(c) for c in PRICES],
        "n_prices", F.when(rebuilt, 0).otherwise(F.col("n_outside")).alias("n_outside"))


# Reference SQL (DuckDB) for the repaired prices, used to test them.
REPAIRED_PRICES_SQL = "WITH " + SNAPSHOT_DOCS_CTE + ", " + RESOLVED_BARS_CTE + """,
priced AS (
  SELECT asset, CAST(snapshot_time - INTERVAL 8 HOUR AS DATE) AS trade_date, spot_price AS p, snapshot_time AS t, doc_id
  FROM docs WHERE reason IS NULL AND spot_price IS NOT NULL),
seen AS (
  SELECT asset, trade_date, count(*) AS n, arg_min(p, (t, doc_id)) AS open, max(p) AS high, min(p) AS low,
         arg_max(p, (t, doc_id)) AS close
  FROM priced GROUP BY ALL),
bar AS (
  SELECT asset, bar_date AS trade_date, open, high, low, close,
         coalesce(isfinite(close) AND close <> 0, false) AS usable
  FROM resolved WHERE market = 'spot'),
outside AS (
  SELECT asset, trade_date, count(*) AS n FROM priced JOIN bar USING (asset, trade_date)
  WHERE usable AND ((NOT isnan(high) AND p > high) OR (NOT isnan(low) AND p < low)) GROUP BY ALL)
SELECT asset, trade_date, 'bar' AS source, b.open, b.high, b.low, b.close,
       coalesce(s.n, 0) AS n_prices, coalesce(o.n, 0) AS n_outside
FROM bar b LEFT JOIN seen s USING (asset, trade_date) LEFT JOIN outside o USING (asset, trade_date)
WHERE usable OR s.n IS NULL
UNION ALL
SELECT asset, trade_date, 'snapshots', s.open, s.high, s.low, s.close, s.n, 0
FROM seen s LEFT JOIN bar b USING (asset, trade_date) WHERE NOT coalesce(usable, false)
"""
