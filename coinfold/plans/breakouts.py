"""Alerts for intraday prices that leave last month's or last year's range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.sources.bars import RESOLVED_BARS_CTE, resolved_bars
from coinfold.sources.snapshots import SNAPSHOT_DOCS_CTE

LEVELS = ["month_high", "month_low", "year_high", "year_low"]


def price_levels(bars: DataFrame, unit: str) -> DataFrame:
    """Highest high and lowest low of each spot series per ``unit``, dated one ``unit`` later."""
    following = F.add_months(F.trunc("bar_date", unit), 1 if unit == "month" else 12)
    return (resolved_bars(bars.where("market = 'spot'")).groupBy("asset", following.alias(unit))
            .agg(F.max("high").alias(f"{unit}_high"), F.min("low").alias(f"{unit}_low")))


def price_breakouts(scan: DataFrame, bars: DataFrame) -> DataFrame:
    """First break of each price level per asset and month, and the number of breaks.

    ``scan`` holds valid snapshots.  The levels are a few rows per asset, and the
    snapshots are counted per month before the shuffle, so a hot asset isn't collected.
    A period without bars sets no level.
    """
    prices = scan.where(F.col("spot_price").isNotNull()).select(
        "asset", "doc_id", "snapshot_time", "spot_price",
        F.trunc("trade_date", "month").alias("month"), F.trunc("trade_date", "year").alias("year"))
    prices = (prices.join(price_levels(bars, "month"), ["asset", "month"], "left")
              .join(price_levels(bars, "year"), ["asset", "year"], "left"))

    def broken(level: str) -> F.Column:
        price = F.col("spot_price")
        return price > F.col(level) if level.endswith("high") else price < F.col(level)

    seen = F.struct("snapshot_time", "doc_id", "spot_price")
    months = prices.groupBy("asset", "month").agg(
        F.count("*").alias("n_prices"),
        *[F.struct(F.lit(level).alias("level"), F.max(level).alias("level_price"),
                   F.min(F.when(broken(level), seen)).alias("first"),
                   F.count_if(broken(level)).alias("n_breaks")).alias(level) for level in LEVELS])
    return (months.select("asset", F.last_day("month").alias("month"), "n_prices",
                          F.explode(F.array(*LEVELS)).alias("b")).where("b.n_breaks > 0")
            .select("asset", "month", "b.level", "b.level_price",
                    F.col("b.first.snapshot_time").alias("first_time"),
                    F.col("b.first.spot_price").alias("first_price"), "b.n_breaks", "n_prices"))


# Reference SQL (DuckDB) for the breakouts, used to test them.
PRICE_BREAKOUTS_SQL = "WITH " + SNAPSHOT_DOCS_CTE + ", " + RESOLVED_BARS_CTE + """,
spot AS (SELECT * FROM resolved WHERE market = 'spot'),
levels AS (
  SELECT asset, 'month' AS unit, date_trunc('month', bar_date) + INTERVAL 1 MONTH AS since,
         max(high) AS high, min(low) AS low FROM spot GROUP BY ALL
  UNION ALL
  SELECT asset, 'year', date_trunc('year', bar_date) + INTERVAL 1 YEAR, max(high), min(low)
  FROM spot GROUP BY ALL),
sides AS (
  SELECT asset, unit, since, unit || '_high' AS level, high AS level_price, 1 AS sign FROM levels
  UNION ALL SELECT asset, unit, since, unit || '_low', low, -1 FROM levels),
priced AS (
  SELECT *, last_day(trade_date) AS month, count(*) OVER (PARTITION BY asset, last_day(trade_date)) AS n_prices
  FROM docs WHERE reason IS NULL AND spot_price IS NOT NULL)
SELECT p.asset, p.month, s.level, any_value(s.level_price) AS level_price,
       arg_min(p.snapshot_time, (p.snapshot_time, p.doc_id)) AS first_time,
       arg_min(p.spot_price, (p.snapshot_time, p.doc_id)) AS first_price,
       count(*) AS n_breaks, any_value(p.n_prices) AS n_prices
FROM priced p JOIN sides s ON s.asset = p.asset AND s.since = date_trunc(s.unit, p.trade_date)
WHERE sign * p.spot_price > sign * s.level_price
GROUP BY p.asset, p.month, s.level
"""
