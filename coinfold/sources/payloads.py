"""Raw provider responses: value extraction, poll assembly, file naming, export.

Six providers are polled per asset and poll run.  Each response is parsed
once into a VARIANT and the one measured value is pulled from the
source-specific path.  Failed calls (non-200), empty or non-JSON bodies give
NULL values, so retries of the same poll are resolved by taking the first
response that carried a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coinfold.functions.columns import variant_number, wall_clock, zone_date
from coinfold.sources.snapshots import PRODUCER_ZONE

# JSON paths of each provider's value, label and market cap.
PAYLOAD_PATHS: dict[str, dict[str, str]] = {
    "funding_rate": {"value": "$[0].fundingRate"},
    "open_interest": {"value": "$.openInterest"},
    "leverage_ratio": {"value": "$[0].longShortRatio"},
    "fear_greed_index": {"value": "$.data[0].value", "label": "$.data[0].value_classification"},
    "spot_price": {"value": "$.price"},
    "usdt_supply": {"value": "$.market_data.circulating_supply", "label": "$.symbol",
                    "market_cap": "$.market_data.market_cap.usd"},
}
SOURCES = list(PAYLOAD_PATHS)


def _by_source(v: Column, field: str, typ: str) -> Column:
    expr = None
    for source, paths in PAYLOAD_PATHS.items():
        if field not in paths:
            continue
        value = variant_number(v, paths[field]) if typ == "double" else F.try_variant_get(v, paths[field], typ)
        expr = (F.when(F.col("source") == source, value) if expr is None
                else expr.when(F.col("source") == source, value))
    return expr


def payload_extract(payloads: DataFrame) -> DataFrame:
    """One row per distinct ``payload_id`` with its value, label and market cap."""
    ok = (F.col("status") == 200)
    v = F.when(ok, F.try_parse_json("body"))
    label = _by_source(v, "label", "string")
    label = F.when(F.col("source") == "usdt_supply", F.upper(label)).otherwise(label)
    return (payloads.select(
                "payload_id", "asset", "poll_ts", "source", "fetched_at",
                _by_source(v, "value", "double").alias("value"),
                label.alias("label"),
                _by_source(v, "market_cap", "double").alias("market_cap"))
            .dropDuplicates(["payload_id"]))


def snapshot_assembly(extracted: DataFrame) -> DataFrame:
    """One snapshot record per (asset, poll_ts) from its six provider responses.

    For each source the earliest response (by fetch time, then payload id)
    that carried a value wins; one aggregation pass, no pivot shuffle.
    """
    def pick(source: str) -> Column:
        order = F.when((F.col("source") == source) & F.col("value").isNotNull(),
                       F.struct("fetched_at", "payload_id"))
        return F.min_by(F.struct("value", "label", "market_cap"), order).alias(source)

    polls = extracted.groupBy("asset", "poll_ts").agg(*[pick(s) for s in SOURCES])
    return polls.select(
        "asset", "poll_ts",
        F.date_format(wall_clock("poll_ts", PRODUCER_ZONE), "yyyy/MM/dd HH:mm:ss")
         .alias("snapshot_time"),
        F.col("spot_price.value").alias("spot_price"),
        F.col("funding_rate.value").alias("funding_rate"),
        F.col("open_interest.value").alias("open_interest"),
        F.col("leverage_ratio.value").alias("leverage_ratio"),
        F.col("fear_greed_index.value").cast("int").alias("fear_greed_value"),
        F.col("fear_greed_index.label").alias("fear_greed_cls"),
        F.col("usdt_supply.label").alias("usdt_symbol"),
        F.col("usdt_supply.value").alias("usdt_supply"),
        F.col("usdt_supply.market_cap").alias("usdt_market_cap"))


def snapshot_file_numbering(payloads: DataFrame) -> DataFrame:
    """File names for polls: numbered from 1 within each asset and producer-local day."""
    polls = payloads.select("asset", "poll_ts").distinct()
    polls = polls.withColumn("local_date", zone_date("poll_ts", PRODUCER_ZONE))
    w = Window.partitionBy("asset", "local_date").orderBy("poll_ts")
    numbered = polls.withColumn("file_number", F.row_number().over(w))
    return numbered.withColumn("file_name", F.format_string(
        "%s_%s_data_%d.json", F.date_format("local_date", "yyyyMMdd"), F.lower("asset"),
        F.col("file_number")))


def _decimal_text(c: Column) -> Column:
    """Plain decimal text of a number (no exponent, trailing zeros removed)."""
    text = c.cast("decimal(38,18)").cast("string")
    return F.when(c.isNotNull(), F.regexp_replace(text, r"\.?0+$", ""))


def snapshot_documents(assembled: DataFrame, numbering: DataFrame) -> DataFrame:
    """The JSON document of each assembled poll, with its file name and day folder.

    A provider that gave nothing is written as a JSON null object; numeric
    text fields keep their decimal form so the reader parses them back exactly.
    """
    fr = F.when(F.col("funding_rate").isNotNull(),
                F.struct(_decimal_text(F.col("funding_rate")).alias("fundingRate")))
    fg = F.when(F.col("fear_greed_value").isNotNull() | F.col("fear_greed_cls").isNotNull(),
                F.struct(F.col("fear_greed_value").cast("string").alias("value"),
                         F.col("fear_greed_cls").alias("value_classification")))
    us = F.when(F.col("usdt_supply").isNotNull() | F.col("usdt_market_cap").isNotNull()
                | F.col("usdt_symbol").isNotNull(),
                F.struct(F.col("usdt_symbol").alias("symbol"),
                         F.col("usdt_supply").alias("circulating_supply"),
                         F.col("usdt_market_cap").alias("market_cap")))
    doc = F.struct(F.col("snapshot_time").alias("timestamp"), "spot_price", "open_interest",
                   "leverage_ratio", fr.alias("funding_rate"), fg.alias("fear_greed_index"),
                   us.alias("usdt_supply"))
    joined = assembled.join(numbering.select("asset", "poll_ts", "local_date", "file_name"),
                            ["asset", "poll_ts"])
    return joined.select("asset", "poll_ts", "local_date", "file_name",
                         F.to_json(doc, {"ignoreNullFields": "false"}).alias("body"))


# Reference SQL (DuckDB) for poll file numbering, used to test it.
SNAPSHOT_FILE_NUMBERING_SQL = """
WITH p AS (SELECT DISTINCT asset, poll_ts FROM provider_payloads),
l AS (SELECT asset, poll_ts, CAST(timezone('Asia/Taipei', poll_ts) AS DATE) AS local_date
      FROM p),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY asset, local_date ORDER BY poll_ts)
                     AS INTEGER) AS file_number FROM l)
SELECT asset, poll_ts, local_date, file_number,
       strftime(local_date, '%Y%m%d') || '_' || lower(asset) || '_data_'
         || CAST(file_number AS VARCHAR) || '.json' AS file_name
FROM n
"""

# Reference SQL (DuckDB) for value extraction and poll assembly, used to test them.
PAYLOAD_VALUES_CTE = """
pp AS (SELECT DISTINCT payload_id, asset, poll_ts, source, status, fetched_at, body
       FROM provider_payloads),
pj AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc FROM pp),
extracted AS (
  SELECT payload_id, asset, poll_ts, source, fetched_at,
         TRY_CAST(CASE source
             WHEN 'funding_rate' THEN json_extract_string(doc, '$[0].fundingRate')
             WHEN 'open_interest' THEN json_extract_string(doc, '$.openInterest')
             WHEN 'leverage_ratio' THEN json_extract_string(doc, '$[0].longShortRatio')
             WHEN 'fear_greed_index' THEN json_extract_string(doc, '$.data[0].value')
             WHEN 'spot_price' THEN json_extract_string(doc, '$.price')
             WHEN 'usdt_supply' THEN json_extract_string(doc, '$.market_data.circulating_supply')
           END AS DOUBLE) AS value,
         CASE source
             WHEN 'fear_greed_index' THEN json_extract_string(doc, '$.data[0].value_classification')
             WHEN 'usdt_supply' THEN upper(json_extract_string(doc, '$.symbol')) END AS label,
         CASE WHEN source = 'usdt_supply'
              THEN TRY_CAST(json_extract_string(doc, '$.market_data.market_cap.usd') AS DOUBLE)
              END AS market_cap
  FROM pj)
"""

PAYLOAD_EXTRACT_SQL = "WITH " + PAYLOAD_VALUES_CTE + """
SELECT payload_id, asset, poll_ts, source, value, label, market_cap FROM extracted
"""

SNAPSHOT_ASSEMBLY_SQL = "WITH " + PAYLOAD_VALUES_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY asset, poll_ts, source
                                        ORDER BY fetched_at, payload_id) AS k
           FROM extracted WHERE value IS NOT NULL),
firsts AS (SELECT * FROM ranked WHERE k = 1),
polls AS (SELECT DISTINCT asset, poll_ts FROM provider_payloads)
SELECT p.asset, p.poll_ts,
       strftime(timezone('Asia/Taipei', p.poll_ts), '%Y/%m/%d %H:%M:%S') AS snapshot_time,
       sp.value AS spot_price, fr.value AS funding_rate, oi.value AS open_interest,
       lr.value AS leverage_ratio, CAST(trunc(fg.value) AS INTEGER) AS fear_greed_value,
       fg.label AS fear_greed_cls, us.label AS usdt_symbol, us.value AS usdt_supply,
       us.market_cap AS usdt_market_cap
FROM polls p
LEFT JOIN firsts sp ON sp.asset = p.asset AND sp.poll_ts = p.poll_ts AND sp.source = 'spot_price'
LEFT JOIN firsts fr ON fr.asset = p.asset AND fr.poll_ts = p.poll_ts
                   AND fr.source = 'funding_rate'
LEFT JOIN firsts oi ON oi.asset = p.asset AND oi.poll_ts = p.poll_ts
                   AND oi.source = 'open_interest'
LEFT JOIN firsts lr ON lr.asset = p.asset AND lr.poll_ts = p.poll_ts
                   AND lr.source = 'leverage_ratio'
LEFT JOIN firsts fg ON fg.asset = p.asset AND fg.poll_ts = p.poll_ts
                   AND fg.source = 'fear_greed_index'
LEFT JOIN firsts us ON us.asset = p.asset AND us.poll_ts = p.poll_ts AND us.source = 'usdt_supply'
"""
