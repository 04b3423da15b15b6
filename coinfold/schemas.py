"""Explicit schemas of the landed tables and of the snapshot document.

Reading with a fixed schema keeps jobs independent of file footers, lets the
Parquet reader prune columns, and makes a drifting producer fail loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                      T.TimestampType(), T.DateType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "snapshot_files": _struct(("doc_id", L), ("asset", S), ("path", S), ("landed_at", TS),
                              ("body", S)),
    "provider_payloads": _struct(("payload_id", L), ("poll_ts", TS), ("asset", S), ("source", S),
                                 ("status", I), ("fetched_at", TS), ("body", S)),
    "price_bars": _struct(("bar_id", L), ("asset", S), ("market", S), ("bar_date", DT),
                          ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
                          ("ingested_at", TS)),
    "macro_quotes": _struct(("quote_id", L), ("series", S), ("quote_time", TS),
                            ("exchange_tz", S), ("value", D)),
    "market_daily": _struct(("asset", S), ("trade_date", DT), ("funding_rate", D),
                            ("open_interest", D), ("leverage_ratio", D), ("fear_greed_value", D),
                            ("usdt_supply", D), ("usdt_market_cap", D), ("fear_greed_cls", S)),
    "feature_sets": _struct(("name", S), ("version_date", DT), ("x_cols", T.ArrayType(S, True)),
                            ("y_col", S), ("time_col", S)),
    "run_predictions": _struct(("pred_id", L), ("run_id", S), ("asset", S), ("split", S),
                               ("trade_date", DT), ("y_true", D), ("y_pred", D)),
    "model_importances": _struct(("run_id", S), ("member", I), ("feature", S),
                                 ("importance", D)),
    "metric_samples": _struct(("sample_id", L), ("run_id", S), ("asset", S), ("ts", TS),
                              ("metric", S), ("feature_name", S), ("value", D)),
    "alert_rules": _struct(("alert", S), ("metric", S), ("op", S), ("threshold", D),
                           ("hold_seconds", I), ("max_age_seconds", I), ("severity", S)),
}

# The snapshot document as the producer writes it (fields the jobs read).
SNAPSHOT_BODY_SCHEMA = T.StructType([
    T.StructField("timestamp", S),
    T.StructField("spot_price", D),
    T.StructField("funding_rate", _struct(("fundingRate", S))),
    T.StructField("open_interest", D),
    T.StructField("leverage_ratio", D),
    T.StructField("fear_greed_index", _struct(("value", S), ("value_classification", S))),
    T.StructField("usdt_supply", _struct(("symbol", S), ("circulating_supply", D),
                                         ("market_cap", D))),
])

# Typed paths into a parsed snapshot document: column -> (JSON path, type).
SNAPSHOT_FIELDS: dict[str, tuple[str, str]] = {
    "timestamp": ("$.timestamp", "string"),
    "spot_price": ("$.spot_price", "double"),
    "funding_rate": ("$.funding_rate.fundingRate", "double"),
    "open_interest": ("$.open_interest", "double"),
    "leverage_ratio": ("$.leverage_ratio", "double"),
    "fear_greed_value": ("$.fear_greed_index.value", "int"),
    "fear_greed_cls": ("$.fear_greed_index.value_classification", "string"),
    "usdt_supply": ("$.usdt_supply.circulating_supply", "double"),
    "usdt_market_cap": ("$.usdt_supply.market_cap", "double"),
}

# Daily market measures averaged from snapshots, in table order.
MARKET_MEASURES = ["funding_rate", "open_interest", "leverage_ratio", "fear_greed_value",
                   "usdt_supply", "usdt_market_cap"]

# Daily price columns of the aligned price table, in table order.
BAR_FIELDS = ["open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ([f"spot_{f}" for f in BAR_FIELDS] + [f"futures_{f}" for f in BAR_FIELDS]
                 + ["premium_rate"])

# Macro series names; fed_rate is the calendar that drives the daily macro table.
MACRO_SERIES = ["fed_rate", "sp500_index", "vix_index", "dxy_index"]

# The 17 monthly measures of the feature table, in column order.
MONTHLY_MEASURES = PRICE_COLUMNS + MACRO_SERIES + ["spot_high_low_range",
                                                   "futures_high_low_range"]
