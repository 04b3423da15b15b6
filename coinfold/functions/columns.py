"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  They are written for ANSI mode: no expression here divides
by a possible zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Sentiment bands on the 0-100 fear and greed scale, lower bounds inclusive.
FEAR_GREED_BANDS = [(75, "Extreme Greed"), (55, "Greed"), (45, "Neutral"), (25, "Fear")]
FEAR_GREED_FLOOR = "Extreme Fear"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fear_greed_band(value: str | Column, missing_label: str = FEAR_GREED_FLOOR) -> Column:
    """Band a fear and greed value; a missing value gets ``missing_label``."""
    v = col_(value)
    expr = F.when(v.isNull(), F.lit(missing_label))
    for lower, label in FEAR_GREED_BANDS:
        expr = expr.when(v >= lower, F.lit(label))
    return expr.otherwise(F.lit(FEAR_GREED_FLOOR))


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf dropped)."""
    v = col_(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(INF)), v)


def nonzero_or_null(c: str | Column) -> Column:
    """NULL for a zero reading, which some providers send instead of missing."""
    v = col_(c)
    return F.when(v != 0, v)


def percent_change(x: str | Column, prev: str | Column) -> Column:
    """``(x / prev - 1) * 100`` with the conventions of the monthly features.

    A missing side (first period, leading gap) gives 0, ``0 / 0`` gives 0 and
    a nonzero value over 0 gives +-infinity.
    """
    xv, pv = col_(x), col_(prev)
    ratio = (F.when(pv == 0,
                    F.when(xv > 0, F.lit(INF)).when(xv < 0, F.lit(-INF)).otherwise(F.lit(0.0)))
             .otherwise((xv / F.when(pv != 0, pv) - 1.0) * 100.0))
    return F.coalesce(ratio, F.lit(0.0))


def premium_rate(futures_close: str | Column, spot_close: str | Column) -> Column:
    """Futures premium over spot in percent; NULL when either side is missing or spot is 0."""
    f, s = col_(futures_close), col_(spot_close)
    return (f - s) / F.when(s != 0, s) * 100.0


def relative_change(new: str | Column, old: str | Column) -> Column:
    """``(new / old - 1) * 100``; NULL when either is missing or ``old`` is 0."""
    n, o = col_(new), col_(old)
    return (n / F.when(o != 0, o) - 1.0) * 100.0


def wall_clock(ts: str | Column, zone: str | Column) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in ``zone``.

    Independent of the session time zone: the instant is first read as the
    session's wall clock and then converted.
    """
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.current_timezone(), z, col_(ts).cast("timestamp_ntz"))


def zone_date(ts: str | Column, zone: str | Column = "UTC") -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def unix_micros_of_date(d: str | Column) -> Column:
    """Microseconds since the epoch of a date's midnight in UTC."""
    return F.unix_date(col_(d)).cast("long") * F.lit(86_400_000_000)


def two_decimals(c: str | Column) -> Column:
    """Text with exactly two decimals, halves rounded away from zero."""
    return F.format_string("%.2f", F.round(col_(c), 2))


#: A finite decimal number as text; "NaN", "1d" and "true" are none.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def variant_number(v: Column, path: str) -> Column:
    """The number at ``path`` of a VARIANT, also from numeric text; NULL for anything else."""
    text = F.try_variant_get(v, path, "string")
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def json_object(body: str) -> Column:
    """The VARIANT of a text that is one JSON object and nothing else, else NULL.

    The text is parsed as the first item of a list that a zero ends, so text after
    the object breaks the list or changes its second item.
    """
    items = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(",0]")))
    alone = (F.try_variant_get(items, "$[1]", "string") == "0") & F.try_variant_get(items, "$[2]", "string").isNull()
    return F.when(alone & F.col(body).rlike(r"^\s*\{"), F.try_variant_get(items, "$[0]", "variant"))
