"""Per-series time-series operators: spine, forward fill, resample, change, lags.

Every operator takes the series key columns (``keys``) and a time column and
works on all series at once.  Windows are partitioned by the keys and
ordered by time, so one shuffle by key serves a whole chain of them.  With
``keys=[]`` the window is a single partition, which only suits one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from coinfold.functions.columns import percent_change


def series_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time_col)


def running_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    return series_window(keys, time_col).rowsBetween(Window.unboundedPreceding,
                                                    Window.currentRow)


def daily_spine(bounds: DataFrame, keys: Sequence[str], start: str | Column, end: str | Column,
                out_col: str = "trade_date") -> DataFrame:
    """One row per key and calendar day from ``start`` to ``end`` (both included).

    Keys whose end is before their start get no rows.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (bounds.where(s <= e)
            .select(*keys, F.explode(F.sequence(s, e, F.expr("interval 1 day"))).alias(out_col)))


def forward_fill(df: DataFrame, keys: Sequence[str], time_col: str,
                 cols: Sequence[str]) -> DataFrame:
    """Carry each column's last non-NULL value forward in time; leading NULLs stay."""
    w = running_window(keys, time_col)
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])


def period_end(time_col: str, period: str) -> Column:
    """Label of the month (its last day) or year (31 December) containing a date."""
    t = F.col(time_col)
    if period == "month":
        return F.last_day(t)
    if period == "year":
        return F.make_date(F.year(t), F.lit(12), F.lit(31))
    raise ValueError(f"period must be 'month' or 'year', got {period!r}")


def fill_gaps(df: DataFrame, keys: Sequence[str], time_col: str, step: str = "day",
              cols: Sequence[str] | None = None, lo: str | None = None,
              hi: str | None = None) -> DataFrame:
    """Add rows (other columns NULL) for every missing day, month or year of each series.

    Each row carries the periods since the previous row of its series
    (``lag`` over the key partition) and is exploded into them, its own
    values landing on its own period only.  One pass, no calendar joined
    back, and the output keeps the key partitioning for later windows.  For
    days, optional ``lo``/``hi`` columns (constant per series) extend the
    series to those bounds before its first and after its last row.
    """
    bound_cols = [c for c in (lo, hi) if c]
    cols = [c for c in (cols or df.columns) if c not in (*keys, time_col, *bound_cols)]
    w = Window.partitionBy(*keys).orderBy(time_col)
    t, p = F.col(time_col), F.col("_prev")
    if step == "day":
        first = F.date_add(p, 1)
        first = F.coalesce(first, F.least(F.col(lo), t)) if lo else F.coalesce(first, t)
        last = F.when(F.col("_next").isNull(), F.greatest(F.col(hi), t)).otherwise(t) if hi else t
        periods = F.sequence(first, last, F.expr("interval 1 day"))
    elif step == "month":
        n = F.coalesce(F.months_between(t, p).cast("int"), F.lit(1))
        periods = F.transform(F.sequence(F.lit(1), n),
                              lambda k: F.last_day(F.add_months(F.coalesce(p, F.add_months(t, -1)),
                                                                k)))
    elif step == "year":
        first = F.coalesce(F.year(p) + 1, F.year(t))
        periods = F.transform(F.sequence(first, F.year(t)),
                              lambda y: F.make_date(y, F.lit(12), F.lit(31)))
    else:
        raise ValueError(f"step must be 'day', 'month' or 'year', got {step!r}")
    prev = df.select(*keys, time_col, *cols, *bound_cols,
                     F.lag(time_col).over(w).alias("_prev"), F.lead(time_col).over(w).alias("_next"))
    spread = prev.select(*keys, time_col, *cols, F.explode(periods).alias("_period"))
    own = F.col("_period") == t
    return spread.select(*keys, F.col("_period").alias(time_col),
                         *[F.when(own, F.col(c)).alias(c) for c in cols])


def resample_mean(df: DataFrame, keys: Sequence[str], time_col: str, cols: Sequence[str],
                  period: str = "month", out_col: str = "trade_date") -> DataFrame:
    """Mean of every column per key and period, labelled by the period's last day.

    Every period from a key's first to its last appears; a period without
    values (or without rows) has NULL means.  Grouping by (keys, period)
    reuses an input already partitioned by the keys.
    """
    labelled = df.select(*keys, period_end(time_col, period).alias(out_col), *cols)
    agg = labelled.groupBy(*keys, out_col).agg(*[F.avg(c).alias(c) for c in cols])
    return fill_gaps(agg, keys, out_col, period, cols)


def add_changes(df: DataFrame, keys: Sequence[str], time_col: str, cols: Sequence[str],
                keep_inputs: bool = True) -> DataFrame:
    """Append (or, with ``keep_inputs=False``, return only) the change columns."""
    base = df.columns if keep_inputs else [*keys, time_col]
    # The padded value is materialised first so the lag reads a plain column.
    wr = running_window(keys, time_col)
    padded = df.select(*df.columns,
                       *[F.last(c, ignorenulls=True).over(wr).alias(f"_pad_{c}") for c in cols])
    w = series_window(keys, time_col)
    changes = [percent_change(F.col(f"_pad_{c}"), F.lag(f"_pad_{c}", 1).over(w))
               .alias(f"{c}_change") for c in cols]
    return padded.select(*base, *changes)


def add_lags(df: DataFrame, keys: Sequence[str], time_col: str, cols: Sequence[str],
             lags: Sequence[int] = (6, 12)) -> DataFrame:
    """Append ``{c}_lag_{n}``: the value ``n`` rows earlier in the series (row offsets)."""
    w = series_window(keys, time_col)
    return df.select(*df.columns,
                     *[F.lag(c, n).over(w).alias(f"{c}_lag_{n}") for c in cols for n in lags])


def next_period_label(df: DataFrame, keys: Sequence[str], time_col: str, target: str,
                      out_col: str | None = None) -> DataFrame:
    """Attach the target's value of the following calendar month as the label.

    A row whose next month is absent (the newest month, or a month before a
    gap) gets a NULL label.
    """
    out_col = out_col or f"{target}_next"
    w = series_window(keys, time_col)
    nxt_t = F.lead(time_col, 1).over(w)
    nxt_v = F.lead(target, 1).over(w)
    expected = F.last_day(F.add_months(F.col(time_col), 1))
    return df.withColumn(out_col, F.when(nxt_t == expected, nxt_v))
