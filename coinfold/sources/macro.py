"""Macro quotes: UTC dating, per-day resolution and the daily macro tables.

``macro_quotes`` is a fixed dimension (four series, one quote per series and
trading day), so its daily tables are bounded by the calendar: at most one
row per day.  That bound is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coinfold.functions.columns import zone_date
from coinfold.schemas import MACRO_SERIES

DRIVER_SERIES = "fed_rate"


def dated_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with ``trade_date``, the UTC calendar date of the quote instant.

    The instant is converted to UTC before the time is dropped, whatever the
    exchange zone says, so a New York midnight stays on its own date while an
    Asian midnight moves to the previous one.
    """
    return quotes.withColumn("trade_date", zone_date("quote_time", "UTC"))


def daily_macro(quotes: DataFrame) -> DataFrame:
    """The daily macro table on the policy-rate calendar, nothing filled.

    One row per date on which fed_rate has a quote (even a NULL one); indices
    are that day's quote (greatest quote_id), NULL when absent.
    """
    q = dated_quotes(quotes)

    def pick(series: str):
        return F.max_by("value", F.when(F.col("series") == series, F.col("quote_id"))).alias(series)

    has_driver = F.max(F.when(F.col("series") == DRIVER_SERIES, 1)).alias("_has_driver")
    day = q.groupBy("trade_date").agg(*[pick(s) for s in MACRO_SERIES], has_driver)
    return day.where(F.col("_has_driver") == 1).select("trade_date", *MACRO_SERIES)


def macro_asof_daily(quotes: DataFrame) -> DataFrame:
    """Every calendar day, each series at its latest known non-NULL quote on or before it.

    Worked in long form (series, day) so the forward fill runs as one window
    partition per series instead of a single global window.
    """
    q = dated_quotes(quotes).where(F.col("value").isNotNull())
    per_day = q.groupBy("series", "trade_date").agg(F.max_by("value", "quote_id").alias("value"))
    bounds = per_day.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    series = F.array(*[F.lit(s) for s in MACRO_SERIES])
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day")))
                          .alias("trade_date")).select(F.explode(series).alias("series"),
                                                        "trade_date")
    w = (Window.partitionBy("series").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (spine.join(per_day, ["series", "trade_date"], "left")
              .withColumn("value", F.last("value", ignorenulls=True).over(w)))
    return (filled.groupBy("trade_date")
            .agg(*[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s)
                   for s in MACRO_SERIES]))


# Reference SQL (DuckDB) for the macro queries, used to test them.
_QUOTES_CTE = """
quotes_once AS (SELECT DISTINCT * FROM macro_quotes),
quotes_dated AS (SELECT series, CAST(timezone('UTC', quote_time) AS DATE) AS trade_date, value,
                        quote_id FROM quotes_once)
"""

DAILY_MACRO_CTE = _QUOTES_CTE + """,
macro_ranked AS (SELECT *, row_number() OVER (PARTITION BY series, trade_date
                                              ORDER BY quote_id DESC) AS k FROM quotes_dated),
macro_day AS (SELECT series, trade_date, value FROM macro_ranked WHERE k = 1),
daily_macro AS (
  SELECT f.trade_date, f.value AS fed_rate, s.value AS sp500_index, v.value AS vix_index,
         x.value AS dxy_index
  FROM macro_day f
  LEFT JOIN macro_day s ON s.series = 'sp500_index' AND s.trade_date = f.trade_date
  LEFT JOIN macro_day v ON v.series = 'vix_index' AND v.trade_date = f.trade_date
  LEFT JOIN macro_day x ON x.series = 'dxy_index' AND x.trade_date = f.trade_date
  WHERE f.series = 'fed_rate')
"""

DAILY_MACRO_SQL = "WITH " + DAILY_MACRO_CTE + "SELECT * FROM daily_macro"

MACRO_ASOF_DAILY_SQL = "WITH " + _QUOTES_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY series, trade_date ORDER BY quote_id DESC) AS k
      FROM quotes_dated WHERE value IS NOT NULL),
p AS (SELECT series, trade_date, value FROM r WHERE k = 1),
cal AS (SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))
                    AS DATE) AS trade_date FROM p),
fed AS (SELECT * FROM p WHERE series = 'fed_rate'),
spx AS (SELECT * FROM p WHERE series = 'sp500_index'),
vix AS (SELECT * FROM p WHERE series = 'vix_index'),
dxy AS (SELECT * FROM p WHERE series = 'dxy_index'),
a AS (SELECT cal.trade_date, fed.value AS fed_rate FROM cal
      ASOF LEFT JOIN fed ON cal.trade_date >= fed.trade_date),
b AS (SELECT a.*, spx.value AS sp500_index FROM a
      ASOF LEFT JOIN spx ON a.trade_date >= spx.trade_date),
c AS (SELECT b.*, vix.value AS vix_index FROM b
      ASOF LEFT JOIN vix ON b.trade_date >= vix.trade_date)
SELECT c.*, dxy.value AS dxy_index FROM c ASOF LEFT JOIN dxy ON c.trade_date >= dxy.trade_date
"""
