"""Daily and monthly price tables per asset.

``daily_prices`` is the gap-aligned daily table: every calendar day from an
asset's first to last spot bar, with that day's resolved spot and futures
bars side by side and the futures premium.  Resolution and the market pivot
are one aggregation keyed on (asset, bar_date); the calendar spine joins it
on the same key, so Spark reuses that partitioning instead of reshuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.functions.columns import premium_rate
from coinfold.functions.dates import refresh_window
from coinfold.operators.timeseries import (add_changes, daily_spine, fill_gaps, forward_fill,
                                           resample_mean)
from coinfold.schemas import BAR_FIELDS, MACRO_SERIES, PRICE_COLUMNS
from coinfold.sources.bars import RESOLVED_BARS_CTE
from coinfold.sources.macro import DAILY_MACRO_CTE, daily_macro

KEYS = ["asset"]
TIME = "trade_date"
DAILY_COLUMNS = PRICE_COLUMNS + MACRO_SERIES


def daily_prices(bars: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    """The aligned daily spot/futures table with premium, one row per (asset, day).

    Every day from an asset's first to last spot bar (cut to ``start`` and
    ``end`` when given); gaps stay NULL, futures days outside the spot range
    are dropped, assets without spot bars have no rows.  Bars are resolved and
    pivoted in one aggregation (partial aggregation collapses copies and
    versions before the shuffle).  The spot range comes from a narrow
    aggregate of (asset, market, bar_date); the date cut is applied to the
    bar scan itself, so Parquet skips rows outside it; missing days are then
    generated inside the asset partition, which later windows reuse.
    """
    order = F.struct("ingested_at", "bar_id")

    def market(m: str):
        return F.max_by(F.struct(*BAR_FIELDS), F.when(F.col("market") == m, order)).alias(m)

    bounds = (bars.where(F.col("market") == "spot").groupBy("asset")
              .agg(F.min("bar_date").alias("_lo"), F.max("bar_date").alias("_hi")))
    if start is not None:
        bars = bars.where(F.col("bar_date") >= F.lit(start))
        bounds = bounds.withColumn("_lo", F.greatest("_lo", F.lit(start)))
    if end is not None:
        bars = bars.where(F.col("bar_date") <= F.lit(end))
        bounds = bounds.withColumn("_hi", F.least("_hi", F.lit(end)))
    day = (bars.groupBy("asset", F.col("bar_date").alias(TIME))
           .agg(market("spot"), market("futures")))
    ranged = (day.join(bounds.where(F.col("_lo") <= F.col("_hi")), "asset")
              .where(F.col(TIME).between(F.col("_lo"), F.col("_hi"))))
    cols = ([F.col(f"spot.{f}").alias(f"spot_{f}") for f in BAR_FIELDS]
            + [F.col(f"futures.{f}").alias(f"futures_{f}") for f in BAR_FIELDS])
    flat = ranged.select("asset", TIME, *cols, "_lo", "_hi")
    out = fill_gaps(flat, KEYS, TIME, "day", lo="_lo", hi="_hi")
    return out.withColumn("premium_rate", premium_rate("futures_close", "spot_close"))


def calendar_spine(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily calendar per asset for the default refresh window.

    From the first day of the month before ``as_of``'s month to the asset's
    last spot bar; assets whose last spot bar is earlier get no rows.
    """
    start = refresh_window(as_of).start
    ends = (bars.where(F.col("market") == "spot").groupBy("asset")
            .agg(F.max("bar_date").alias("_hi")))
    return daily_spine(ends, KEYS, F.lit(start), F.col("_hi"), TIME)


def join_and_fill(prices: DataFrame, macro: DataFrame,
                  keys: list[str] | None = None) -> DataFrame:
    """Attach each day's macro row to each asset's daily prices, then forward fill.

    Macro rows on dates without a price row are never used (this is not an
    as-of join).  The macro side has at most one row per calendar day, a
    bound fixed by the calendar, so it is broadcast; the fill is one window
    per asset ordered by date.
    """
    keys = keys or KEYS
    joined = prices.join(F.broadcast(macro.select(TIME, *MACRO_SERIES)), TIME, "left")
    filled = forward_fill(joined, keys, TIME, DAILY_COLUMNS)
    return filled.select(*keys, TIME, *DAILY_COLUMNS)


def monthly_resample(prices: DataFrame, period: str = "month") -> DataFrame:
    """Monthly (or yearly) means of the 11 daily price columns, empty periods kept."""
    return resample_mean(prices, KEYS, TIME, PRICE_COLUMNS, period=period, out_col=TIME)


def monthly_premium_spread(monthly: DataFrame) -> DataFrame:
    """Premium from monthly mean closes beside the mean of daily premiums, and ranges."""
    return monthly.select(
        "asset", TIME,
        premium_rate("futures_close", "spot_close").alias("premium_rate"),
        F.col("premium_rate").alias("mean_daily_premium"),
        (F.col("spot_high") - F.col("spot_low")).alias("spot_high_low_range"),
        (F.col("futures_high") - F.col("futures_low")).alias("futures_high_low_range"))


def monthly_price_change(bars_resolved: DataFrame) -> DataFrame:
    """Each month's mean spot close per asset and its percent change."""
    spot = bars_resolved.where(F.col("market") == "spot").select(
        "asset", F.col("bar_date").alias(TIME), F.col("close").alias("spot_close"))
    monthly = resample_mean(spot, KEYS, TIME, ["spot_close"], "month", TIME)
    return add_changes(monthly, KEYS, TIME, ["spot_close"])


def monthly_change_all_measures(daily: DataFrame) -> DataFrame:
    """Month-over-month percent change of the 15 daily measures, no lags or drops."""
    monthly = resample_mean(daily, KEYS, TIME, DAILY_COLUMNS, "month", TIME)
    return add_changes(monthly, KEYS, TIME, DAILY_COLUMNS, keep_inputs=False)


def daily_feature_input(bars: DataFrame, quotes: DataFrame, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Daily prices joined to daily macro and filled, optionally cut to a date range.

    The date range is applied before the fill, as the stored tables would be
    read, so Parquet-level pushdown of the range applies to both inputs.
    """
    prices = daily_prices(bars, start, end)
    macro = daily_macro(quotes)
    if start is not None:
        macro = macro.where(F.col(TIME) >= F.lit(start))
    if end is not None:
        macro = macro.where(F.col(TIME) <= F.lit(end))
    return join_and_fill(prices, macro)


__all__ = ["daily_prices", "calendar_spine", "join_and_fill", "monthly_resample",
           "monthly_premium_spread", "monthly_price_change", "monthly_change_all_measures",
           "daily_feature_input"]


# Reference SQL (DuckDB) for the daily and monthly price queries, used to test them.

_DAILY_CTE = RESOLVED_BARS_CTE + """,
bounds AS (SELECT asset, min(bar_date) AS lo, max(bar_date) AS hi FROM resolved
           WHERE market = 'spot' GROUP BY asset),
spine AS (SELECT asset, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date
          FROM bounds),
daily AS (
  SELECT s.asset, s.trade_date,
         sp.open AS spot_open, sp.high AS spot_high, sp.low AS spot_low, sp.close AS spot_close,
         sp.volume AS spot_volume,
         fu.open AS futures_open, fu.high AS futures_high, fu.low AS futures_low,
         fu.close AS futures_close, fu.volume AS futures_volume,
         CASE WHEN sp.close = 0 THEN NULL ELSE (fu.close - sp.close) / sp.close * 100 END
           AS premium_rate
  FROM spine s
  LEFT JOIN resolved sp ON sp.asset = s.asset AND sp.bar_date = s.trade_date AND sp.market = 'spot'
  LEFT JOIN resolved fu ON fu.asset = s.asset AND fu.bar_date = s.trade_date
                       AND fu.market = 'futures')
"""

DAILY_PRICES_SQL = "WITH " + _DAILY_CTE + "SELECT * FROM daily"

CALENDAR_SPINE_SQL = """
WITH ends AS (SELECT asset, max(bar_date) AS hi FROM price_bars WHERE market = 'spot'
              GROUP BY asset)
SELECT asset, CAST(unnest(generate_series(DATE '2025-02-01', hi, INTERVAL 1 DAY)) AS DATE)
       AS trade_date
FROM ends WHERE hi >= DATE '2025-02-01'
"""

_PRICE_AVGS = ", ".join(f"avg({c}) AS {c}" for c in PRICE_COLUMNS)


def _resample_sql(label: str, step: str, start: str) -> str:
    return "WITH " + _DAILY_CTE + f""",
period_means AS (SELECT asset, {label} AS trade_date, {_PRICE_AVGS} FROM daily GROUP BY ALL),
period_bounds AS (SELECT asset, min(trade_date) AS lo, max(trade_date) AS hi
                  FROM period_means GROUP BY asset),
periods AS (SELECT asset, unnest(generate_series({start}, hi, INTERVAL {step})) AS p
            FROM period_bounds),
period_spine AS (SELECT asset, CAST({label.replace('trade_date', 'p')} AS DATE) AS trade_date
                 FROM periods)
SELECT s.asset, s.trade_date, {', '.join(PRICE_COLUMNS)}
FROM period_spine s LEFT JOIN period_means USING (asset, trade_date)
"""


MONTHLY_RESAMPLE_SQL = _resample_sql("last_day(trade_date)", "1 MONTH",
                                     "CAST(date_trunc('month', lo) AS DATE)")
YEARLY_RESAMPLE_SQL = _resample_sql("make_date(year(trade_date), 12, 31)", "1 YEAR", "lo")

MONTHLY_PREMIUM_SPREAD_SQL = f"""
WITH m AS ({MONTHLY_RESAMPLE_SQL})
SELECT asset, trade_date,
       CASE WHEN spot_close = 0 THEN NULL ELSE (futures_close - spot_close) / spot_close * 100 END
         AS premium_rate,
       premium_rate AS mean_daily_premium,
       spot_high - spot_low AS spot_high_low_range,
       futures_high - futures_low AS futures_high_low_range
FROM m
"""

MONTHLY_PRICE_CHANGE_SQL = "WITH " + RESOLVED_BARS_CTE + """,
spot AS (SELECT asset, last_day(bar_date) AS trade_date, avg(close) AS spot_close
         FROM resolved WHERE market = 'spot' GROUP BY ALL),
month_bounds AS (SELECT asset, min(trade_date) AS lo, max(trade_date) AS hi FROM spot
                 GROUP BY asset),
months AS (SELECT asset, unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), hi,
                                                INTERVAL 1 MONTH)) AS p FROM month_bounds),
month_spine AS (SELECT asset, CAST(last_day(p) AS DATE) AS trade_date FROM months),
m AS (SELECT s.asset, s.trade_date, spot.spot_close FROM month_spine s LEFT JOIN spot
      USING (asset, trade_date)),
f AS (SELECT *, last_value(spot_close IGNORE NULLS) OVER w AS x FROM m
      WINDOW w AS (PARTITION BY asset ORDER BY trade_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, lag(x) OVER (PARTITION BY asset ORDER BY trade_date) AS prev FROM f)
SELECT asset, trade_date, spot_close,
       CASE WHEN x IS NULL OR prev IS NULL THEN 0.0
            WHEN prev = 0 AND x > 0 THEN 'infinity'::DOUBLE
            WHEN prev = 0 AND x < 0 THEN '-infinity'::DOUBLE
            WHEN prev = 0 THEN 0.0
            ELSE (x / prev - 1) * 100 END AS spot_close_change
FROM p
"""

_FILL = ",\n".join(
    f"last_value({c} IGNORE NULLS) OVER fill_w AS {c}" for c in DAILY_COLUMNS)

JOIN_AND_FILL_SQL = ("WITH " + _DAILY_CTE + ",\n" + DAILY_MACRO_CTE + f""",
joined AS (SELECT d.*, m.fed_rate, m.sp500_index, m.vix_index, m.dxy_index
           FROM daily d LEFT JOIN daily_macro m USING (trade_date))
SELECT asset, trade_date, {_FILL}
FROM joined
WINDOW fill_w AS (PARTITION BY asset ORDER BY trade_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

_DAILY_AVGS = ", ".join(f"avg({c}) AS {c}" for c in DAILY_COLUMNS)
_PADS = ", ".join(f"last_value({c} IGNORE NULLS) OVER pad_w AS {c}" for c in DAILY_COLUMNS)
_CHANGES = ",\n".join(
    f"""CASE WHEN {c} IS NULL OR prev_{c} IS NULL THEN 0.0
            WHEN prev_{c} = 0 AND {c} > 0 THEN 'infinity'::DOUBLE
            WHEN prev_{c} = 0 AND {c} < 0 THEN '-infinity'::DOUBLE
            WHEN prev_{c} = 0 THEN 0.0
            ELSE ({c} / prev_{c} - 1) * 100 END AS {c}_change""" for c in DAILY_COLUMNS)
_PREVS = ", ".join(f"lag({c}) OVER lag_w AS prev_{c}" for c in DAILY_COLUMNS)

MONTHLY_CHANGE_ALL_MEASURES_SQL = f"""
WITH filled AS ({JOIN_AND_FILL_SQL}),
means AS (SELECT asset, last_day(trade_date) AS trade_date, {_DAILY_AVGS} FROM filled GROUP BY ALL),
mb AS (SELECT asset, min(trade_date) AS lo, max(trade_date) AS hi FROM means GROUP BY asset),
ms AS (SELECT asset, CAST(last_day(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE),
                                                         hi, INTERVAL 1 MONTH))) AS DATE)
              AS trade_date FROM mb),
spine AS (SELECT s.asset, s.trade_date, {', '.join(DAILY_COLUMNS)}
          FROM ms s LEFT JOIN means USING (asset, trade_date)),
padded AS (SELECT asset, trade_date, {_PADS} FROM spine
           WINDOW pad_w AS (PARTITION BY asset ORDER BY trade_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
withprev AS (SELECT *, {_PREVS} FROM padded
             WINDOW lag_w AS (PARTITION BY asset ORDER BY trade_date))
SELECT asset, trade_date, {_CHANGES}
FROM withprev
"""
