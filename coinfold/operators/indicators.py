"""Technical indicators of daily bars: averages, momentum, price bands and volatility."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.session import ship_package

INDICATORS = ["sma_20", "band_upper", "band_lower", "ema_12", "ema_26", "macd", "macd_signal", "rsi_14", "atr_14"]
SCHEMA = "asset string, trade_date date, close double, " + ", ".join(f"{c} double" for c in INDICATORS)


def smoothed(values: np.ndarray, periods: int, weight: float) -> np.ndarray:
    """The mean of the first ``periods`` numbers, then moved towards each next one by ``weight``.

    NaN until then.  Leading NaN are skipped.
    """
    out = np.full(len(values), np.nan)
    start = int(np.isnan(values).sum())
    first = start + periods
    if len(values) >= first:
        level = values[start:first].mean()
        out[first - 1] = level
        for k in range(first, len(values)):
            level += (values[k] - level) * weight
            out[k] = level
    return out


def indicators_of(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
    """All indicators for bars in date order; NaN where there aren't enough bars yet."""
    mean, deviation = np.full(len(close), np.nan), np.full(len(close), np.nan)
    if len(close) >= 20:
        latest = np.lib.stride_tricks.sliding_window_view(close, 20)
        mean[19:], deviation[19:] = latest.mean(axis=1), latest.std(axis=1)
    fast, slow = smoothed(close, 12, 2 / 13), smoothed(close, 26, 2 / 27)
    change, before = np.diff(close, prepend=np.nan), np.concatenate(([np.nan], close[:-1]))
    # Comparing with NaN gives NaN here, so the first bar has neither a change nor a range.
    rises, falls = smoothed(np.maximum(change, 0), 14, 1 / 14), smoothed(np.maximum(-change, 0), 14, 1 / 14)
    moves = rises + falls
    strength = np.where(moves == 0, 50.0, 100 * rises / np.where(moves == 0, 1, moves))
    return {"sma_20": mean, "band_upper": mean + 2 * deviation, "band_lower": mean - 2 * deviation,
            "ema_12": fast, "ema_26": slow, "macd": fast - slow, "macd_signal": smoothed(fast - slow, 9, 2 / 10),
            "rsi_14": strength, "atr_14": smoothed(np.maximum(high, before) - np.minimum(low, before), 14, 1 / 14)}


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Indicators at every usable bar: asset, trade_date, close and the indicators.

    ``bars`` has one row per asset and bar_date.  Bars whose high, low or close isn't a finite
    number above zero are left out, and periods count the others.  A row depends on
    earlier bars only.  The averages run on from the first bar, so an asset's days are
    one group; there is at most one a day, whatever the size of the other tables.
    """
    ship_package(bars.sparkSession)
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("high", "low", "close")]
    rows = bars.where(usable[0] & usable[1] & usable[2]).select("asset", F.col("bar_date").alias("trade_date"), "high", "low", "close")

    def computed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("trade_date")
        found = indicators_of(*[part[c].to_numpy(float) for c in ("high", "low", "close")])
        return part[["asset", "trade_date", "close"]].assign(**found)

    found = rows.groupBy("asset").applyInPandas(computed, SCHEMA)
    return found.select("asset", "trade_date", "close", *[F.nanvl(c, F.lit(None)).alias(c) for c in INDICATORS])
