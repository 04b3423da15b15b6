"""The monthly feature table and the labelled, time-split training rows.

Feature table (per asset, month-end ``trade_date``):

1. training and test windows from the run date (``time_intervals``);
2. daily prices and macro cut to the scan bounds (lag warm-up, one change
   month, one label month) and forward filled;
3. monthly means of the 15 daily measures; high-low ranges; the premium
   recomputed from the monthly mean closes;
4. percent change of those 17 measures, then lags 6 and 12 of all 34;
5. rows with any missing feature dropped.

Every step after the daily join is a window over the asset partition, so
the whole table costs one shuffle by asset on monthly-sized data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.functions.columns import premium_rate
from coinfold.functions.dates import Interval, scan_bounds, time_intervals
from coinfold.operators.timeseries import add_changes, add_lags, next_period_label, resample_mean
from coinfold.plans.prices import DAILY_COLUMNS, KEYS, TIME, daily_feature_input
from coinfold.schemas import MONTHLY_MEASURES
from coinfold.session import materialize

TARGET = "spot_close_change"
LABEL = f"{TARGET}_next"
DEFAULT_LAGS = (6, 12)


def feature_names(lags: Sequence[int] = DEFAULT_LAGS,
                  measures: Sequence[str] = MONTHLY_MEASURES) -> list[str]:
    """Feature columns in table order: measures, their changes, then lags of both."""
    base = list(measures) + [f"{m}_change" for m in measures]
    return base + [f"{c}_lag_{n}" for c in base for n in lags]


FEATURES = feature_names()


def monthly_measures(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The 17 monthly measures per series from a filled daily table."""
    monthly = resample_mean(daily, keys, TIME, DAILY_COLUMNS, "month", TIME)
    return monthly.select(
        *keys, TIME, *[c for c in DAILY_COLUMNS if c != "premium_rate"],
        premium_rate("futures_close", "spot_close").alias("premium_rate"),
        (F.col("spot_high") - F.col("spot_low")).alias("spot_high_low_range"),
        (F.col("futures_high") - F.col("futures_low")).alias("futures_high_low_range"),
    ).select(*keys, TIME, *MONTHLY_MEASURES)


def monthly_feature_table(bars: DataFrame, quotes: DataFrame, as_of: dt.date,
                          train_years: int = 3, test_months: int = 3,
                          delay_one_month: bool = True, lags: Sequence[int] = DEFAULT_LAGS,
                          drop_incomplete: bool = True) -> DataFrame:
    """The wide monthly feature table for one run date (see module docstring)."""
    train, test = time_intervals(as_of, train_years, "year", test_months, "month",
                                 delay_one_month)
    scan = scan_bounds(train, test)
    daily = daily_feature_input(bars, quotes, scan.start, scan.end)
    return feature_table_from_daily(daily, lags, drop_incomplete)


def feature_table_from_daily(daily: DataFrame, lags: Sequence[int] = DEFAULT_LAGS,
                             drop_incomplete: bool = True,
                             keys: Sequence[str] = KEYS) -> DataFrame:
    """Monthly measures, changes and lags from a filled daily table (series ``keys``)."""
    keys = list(keys)
    monthly = monthly_measures(daily, keys)
    with_changes = add_changes(monthly, keys, TIME, MONTHLY_MEASURES)
    base = MONTHLY_MEASURES + [f"{m}_change" for m in MONTHLY_MEASURES]
    table = add_lags(with_changes, keys, TIME, base, lags) if lags else with_changes
    features = feature_names(lags)
    if drop_incomplete:
        table = table.na.drop("any", subset=features)
    return table.select(*keys, TIME, *features)


def assign_split(df: DataFrame, train: Interval, test: Interval) -> DataFrame:
    """Tag rows 'train' or 'test' by window; rows outside both are dropped."""
    t = F.col(TIME)
    split = (F.when(t.between(F.lit(train.start), F.lit(train.end)), F.lit("train"))
             .when(t.between(F.lit(test.start), F.lit(test.end)), F.lit("test")))
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def labelled_rows(table: DataFrame, train: Interval, test: Interval,
                  target: str = TARGET, keys: Sequence[str] = KEYS) -> DataFrame:
    """Feature rows with next month's target as label, split by time window.

    The label is the target of the following calendar month's row; rows
    whose next month is missing are dropped, so a dropped month never pairs
    a row with a later month's label.
    """
    label = f"{target}_next"
    labelled = next_period_label(table, list(keys), TIME, target, label).where(
        F.col(label).isNotNull())
    return assign_split(labelled, train, test)


class FeatureRun:
    """One run date's feature table and labelled rows, built lazily and shared."""

    def __init__(self, bars: DataFrame, quotes: DataFrame, as_of: dt.date,
                 train_years: int = 3, test_months: int = 3, delay_one_month: bool = True):
        self.as_of = as_of
        self.train, self.test = time_intervals(as_of, train_years, "year", test_months,
                                               "month", delay_one_month)
        self.table = monthly_feature_table(bars, quotes, as_of, train_years, test_months,
                                           delay_one_month)
        self.labelled = labelled_rows(self.table, self.train, self.test)

    def stored(self) -> FeatureRun:
        """This run with its table and labelled rows computed once and read from the stored copies."""
        self.table = materialize(self.table)
        self.labelled = materialize(labelled_rows(self.table, self.train, self.test))
        return self

    @property
    def features(self) -> list[str]:
        return FEATURES


def split_profile(labelled: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows per (asset, split) and the number of columns each split carries.

    A split carries the features, the label and the time column.
    """
    n_columns = len(features) + 2
    return (labelled.groupBy("asset", "split").agg(F.count("*").alias("n_rows"))
            .withColumn("n_columns", F.lit(n_columns).cast("int")))


# Reference SQL (DuckDB) for the feature table and the queries built on it, at the
# default run date (2025-03-21, 3 training years, 3 test months, delayed); used to test them.
def _reference_sql(as_of: dt.date = dt.date(2025, 3, 21)) -> dict[str, str]:
    from coinfold.plans.prices import _DAILY_CTE
    from coinfold.sources.macro import DAILY_MACRO_CTE

    train, test = time_intervals(as_of)
    scan = scan_bounds(train, test)
    lo, hi = f"DATE '{scan.start}'", f"DATE '{scan.end}'"
    base = MONTHLY_MEASURES + [f"{m}_change" for m in MONTHLY_MEASURES]
    fill = ", ".join(f"last_value({c} IGNORE NULLS) OVER fw AS {c}" for c in DAILY_COLUMNS)
    avgs = ", ".join(f"avg({c}) AS {c}" for c in DAILY_COLUMNS)
    measures = ", ".join(
        [c for c in DAILY_COLUMNS if c != "premium_rate"]
        + ["CASE WHEN spot_close = 0 THEN NULL ELSE (futures_close - spot_close) / spot_close"
           " * 100 END AS premium_rate",
           "spot_high - spot_low AS spot_high_low_range",
           "futures_high - futures_low AS futures_high_low_range"])
    pads = ", ".join(f"last_value({m} IGNORE NULLS) OVER pw AS p_{m}" for m in MONTHLY_MEASURES)
    changes = ", ".join(
        f"""CASE WHEN p_{m} IS NULL OR q_{m} IS NULL THEN 0.0
                 WHEN q_{m} = 0 AND p_{m} > 0 THEN 'infinity'::DOUBLE
                 WHEN q_{m} = 0 AND p_{m} < 0 THEN '-infinity'::DOUBLE
                 WHEN q_{m} = 0 THEN 0.0
                 ELSE (p_{m} / q_{m} - 1) * 100 END AS {m}_change""" for m in MONTHLY_MEASURES)
    prevs = ", ".join(f"lag(p_{m}) OVER lw AS q_{m}" for m in MONTHLY_MEASURES)
    lags = ", ".join(f"lag({c}, {n}) OVER lw AS {c}_lag_{n}" for c in base for n in DEFAULT_LAGS)
    complete = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    table = ("WITH " + _DAILY_CTE + ",\n" + DAILY_MACRO_CTE + f""",
cut AS (SELECT * FROM daily WHERE trade_date BETWEEN {lo} AND {hi}),
mcut AS (SELECT * FROM daily_macro WHERE trade_date BETWEEN {lo} AND {hi}),
joined AS (SELECT c.*, m.fed_rate, m.sp500_index, m.vix_index, m.dxy_index
           FROM cut c LEFT JOIN mcut m USING (trade_date)),
filled AS (SELECT asset, trade_date, {fill} FROM joined
           WINDOW fw AS (PARTITION BY asset ORDER BY trade_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
means AS (SELECT asset, last_day(trade_date) AS trade_date, {avgs} FROM filled GROUP BY ALL),
mb AS (SELECT asset, min(trade_date) AS mlo, max(trade_date) AS mhi FROM means GROUP BY asset),
ms AS (SELECT asset, CAST(last_day(unnest(generate_series(CAST(date_trunc('month', mlo) AS DATE),
                                                         mhi, INTERVAL 1 MONTH))) AS DATE)
              AS trade_date FROM mb),
monthly AS (SELECT s.asset, s.trade_date, {', '.join(DAILY_COLUMNS)}
            FROM ms s LEFT JOIN means USING (asset, trade_date)),
meas AS (SELECT asset, trade_date, {measures} FROM monthly),
padded AS (SELECT *, {pads} FROM meas
           WINDOW pw AS (PARTITION BY asset ORDER BY trade_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
prevd AS (SELECT *, {prevs} FROM padded WINDOW lw AS (PARTITION BY asset ORDER BY trade_date)),
chg AS (SELECT asset, trade_date, {', '.join(MONTHLY_MEASURES)}, {changes} FROM prevd),
lagged AS (SELECT *, {lags} FROM chg WINDOW lw AS (PARTITION BY asset ORDER BY trade_date)),
feature_table AS (SELECT asset, trade_date, {', '.join(FEATURES)} FROM lagged
                  WHERE {complete}),
labelled AS (
  SELECT *, CASE WHEN trade_date BETWEEN DATE '{train.start}' AND DATE '{train.end}'
                 THEN 'train'
                 WHEN trade_date BETWEEN DATE '{test.start}' AND DATE '{test.end}'
                 THEN 'test' END AS split
  FROM (SELECT *, CASE WHEN lead(trade_date) OVER lw2 = last_day(trade_date + INTERVAL 1 MONTH)
                       THEN lead(spot_close_change) OVER lw2 END AS {LABEL}
        FROM feature_table WINDOW lw2 AS (PARTITION BY asset ORDER BY trade_date))
  WHERE {LABEL} IS NOT NULL),
splits AS (SELECT * FROM labelled WHERE split IS NOT NULL)
""")
    finite = ", ".join(f"CASE WHEN isinf({f}) OR isnan({f}) THEN NULL ELSE {f} END AS {f}"
                       for f in FEATURES)
    long = f"""long AS (UNPIVOT (SELECT asset, trade_date, split, {LABEL}, {finite} FROM splits)
               ON {', '.join(FEATURES)} INTO NAME feature VALUE x)"""
    corr = f""",
{long},
agg AS (SELECT asset, feature, regr_count({LABEL}, x) AS n, regr_sxx({LABEL}, x) AS sxx,
               regr_syy({LABEL}, x) AS syy, regr_sxy({LABEL}, x) AS sxy
        FROM long GROUP BY asset, feature),
corr AS (SELECT asset, feature,
                CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
                     THEN least(greatest(sxy / sqrt(sxx * syy), -1.0), 1.0) END AS r FROM agg)
"""
    train_rows = "(SELECT * FROM splits WHERE split = 'train')"
    return {
        "monthly_feature_table": table + "SELECT * FROM feature_table",
        "labelled_splits": table + f"SELECT asset, trade_date, split, {LABEL} FROM splits",
        "split_profile": table + f"""SELECT asset, split, count(*) AS n_rows,
            CAST({len(FEATURES) + 2} AS INTEGER) AS n_columns FROM splits GROUP BY ALL""",
        "drift_baseline_rows": table + f"""SELECT asset, trade_date, recency FROM (
            SELECT asset, trade_date, CAST(row_number() OVER (PARTITION BY asset
                   ORDER BY trade_date DESC) AS INTEGER) AS recency FROM {train_rows})
            WHERE recency <= 6""",
        "contiguous_folds": table + f"""SELECT asset, trade_date,
            CAST(ntile(5) OVER (PARTITION BY asset ORDER BY trade_date) - 1 AS INTEGER) AS fold
            FROM {train_rows}""",
        "expanding_folds": table + f""",
pos AS (SELECT asset, trade_date, row_number() OVER (PARTITION BY asset ORDER BY trade_date) AS p,
               count(*) OVER (PARTITION BY asset) AS n FROM {train_rows}),
f AS (SELECT pos.*, CAST(k AS INTEGER) AS fold, n - 3 + k AS v
      FROM pos, (SELECT unnest([1, 2, 3]) AS k))
SELECT asset, fold, trade_date, CASE WHEN p = v THEN 'validate' ELSE 'train' END AS role
FROM f WHERE v >= 2 AND p <= v""",
        "target_correlation": table + corr + "SELECT asset, feature, r, abs(r) AS abs_r FROM corr",
        "correlation_screen": table + corr + """SELECT asset, feature, abs(r) AS abs_r,
            CAST(row_number() OVER (PARTITION BY asset ORDER BY abs(r) DESC, feature)
                 AS INTEGER) AS rank
            FROM corr WHERE abs(r) > 0.05""",
        "standardise": table + f""",
{long},
st AS (SELECT *, avg(CASE WHEN split = 'train' THEN x END) OVER w AS mu,
              stddev_pop(CASE WHEN split = 'train' THEN x END) OVER w AS sd
       FROM long WINDOW w AS (PARTITION BY asset, feature))
SELECT asset, trade_date, feature, split,
       (x - mu) / CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS z FROM st""",
    }


FEATURE_QUERIES_SQL = _reference_sql()
MONTHLY_FEATURE_TABLE_SQL = FEATURE_QUERIES_SQL["monthly_feature_table"]
LABELLED_SPLITS_SQL = FEATURE_QUERIES_SQL["labelled_splits"]
SPLIT_PROFILE_SQL = FEATURE_QUERIES_SQL["split_profile"]
DRIFT_BASELINE_ROWS_SQL = FEATURE_QUERIES_SQL["drift_baseline_rows"]
CONTIGUOUS_FOLDS_SQL = FEATURE_QUERIES_SQL["contiguous_folds"]
EXPANDING_FOLDS_SQL = FEATURE_QUERIES_SQL["expanding_folds"]
TARGET_CORRELATION_SQL = FEATURE_QUERIES_SQL["target_correlation"]
CORRELATION_SCREEN_SQL = FEATURE_QUERIES_SQL["correlation_screen"]
STANDARDISE_SQL = FEATURE_QUERIES_SQL["standardise"]
