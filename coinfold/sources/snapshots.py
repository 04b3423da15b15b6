"""Landed intraday snapshots: validation, flattening, quarantine and reports.

A snapshot is one JSON document per poll, landed under a name
``YYYYMMDD_<asset>_data_<N>.json`` (date in the producer's Asia/Taipei wall
clock, ``N`` the file number within the asset and day).  Landing folders
also hold markers, manifests and partial uploads, and some bodies are
truncated, so every document is classified before use.

The body is parsed once into a VARIANT value; typed fields are then pulled
out by path (see ``schemas.SNAPSHOT_FIELDS``).  Parsing happens before
de-duplication so the shuffle that removes redelivered copies moves only the
narrow typed columns, never the raw documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.functions.columns import (fear_greed_band, json_object, nonzero_or_null,
                                        unix_micros_of_date, variant_number)
from coinfold.schemas import MARKET_MEASURES, SNAPSHOT_BODY_SCHEMA, SNAPSHOT_FIELDS

# Last path segment of a snapshot document.
NAME_PATTERN = r"^([0-9]{8})_([a-z0-9]+)_data_([0-9]+)\.json$"
# Producer timestamp text, Taipei wall clock.
TIMESTAMP_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PRODUCER_ZONE = "Asia/Taipei"
PRODUCER_UTC_OFFSET_HOURS = 8

SCAN_COLUMNS = ["doc_id", "asset", "path", "file_date", "file_number", "snapshot_time",
                "trade_date", "spot_price", "funding_rate", "open_interest", "leverage_ratio",
                "fear_greed_value", "fear_greed_cls", "usdt_supply", "usdt_market_cap"]


def file_name(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def file_name_fields(path_col: str = "path") -> list[Column]:
    name = file_name(path_col)
    date_text = F.regexp_extract(name, NAME_PATTERN, 1)
    file_date = F.when(date_text != "", F.try_to_date(date_text, "yyyyMMdd"))
    number = F.regexp_extract(name, NAME_PATTERN, 3)
    return [
        file_date.alias("file_date"),
        F.when(number != "", number.try_cast("long")).alias("file_number"),
    ]


def flatten_snapshot_fields(v: Column) -> list[Column]:
    def get(name: str) -> Column:
        path, typ = SNAPSHOT_FIELDS[name]
        return F.try_variant_get(v, path, typ) if typ == "string" else variant_number(v, path).try_cast(typ)

    ts_text = get("timestamp")
    snapshot_time = F.when(ts_text.rlike(TIMESTAMP_PATTERN),
                           F.regexp_replace(ts_text, "/", "-").try_cast("timestamp_ntz"))
    return [
        snapshot_time.alias("snapshot_time"),
        nonzero_or_null(get("spot_price")).alias("spot_price"),
        get("funding_rate").alias("funding_rate"),
        nonzero_or_null(get("open_interest")).alias("open_interest"),
        nonzero_or_null(get("leverage_ratio")).alias("leverage_ratio"),
        get("fear_greed_value").alias("fear_greed_value"),
        get("fear_greed_cls").alias("fear_greed_cls"),
        get("usdt_supply").alias("usdt_supply"),
        get("usdt_market_cap").alias("usdt_market_cap"),
    ]


def classify_documents(files: DataFrame) -> DataFrame:
    """Parse and classify every landed document, one row per distinct ``doc_id``.

    Adds ``file_date``, ``file_number``, the flattened typed fields and
    ``reason``: NULL for a valid snapshot, else the first failed check of
    'name' (file name), 'json' (body is not one JSON object) or 'timestamp'.
    """
    v = json_object("body")
    parsed = files.select(
        "doc_id", "asset", "path", "landed_at", *file_name_fields("path"),
        v.isNotNull().alias("_is_object"), *flatten_snapshot_fields(v))
    reason = (F.when(F.col("file_date").isNull() | F.col("file_number").isNull(), F.lit("name"))
              .when(~F.col("_is_object"), F.lit("json"))
              .when(F.col("snapshot_time").isNull(), F.lit("timestamp")))
    return (parsed.withColumn("reason", reason).drop("_is_object")
            .withColumn("trade_date", F.to_date("snapshot_time"))
            .dropDuplicates(["doc_id"]))


def snapshot_scan(files: DataFrame) -> DataFrame:
    """Valid snapshots flattened into typed columns, one row per ``doc_id``.

    Zero in spot price, open interest or leverage ratio means "no reading"
    and becomes NULL; a zero funding rate is a real value and stays.
    """
    return classify_documents(files).where(F.col("reason").isNull()).select(*SCAN_COLUMNS)


def snapshot_quarantine(files: DataFrame) -> DataFrame:
    """Documents that are not usable snapshots, with the first reason they fail."""
    return (classify_documents(files).where(F.col("reason").isNotNull())
            .select("doc_id", "asset", "path", "reason"))


def closed_day_filter(files: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct landed files of days closed before ``as_of``, judged by file name only."""
    name = file_name("path")
    date_text = F.substring(name, 1, 8)
    file_date = F.when(date_text.rlike("^2[0-9]{7}$"), F.try_to_date(date_text, "yyyyMMdd"))
    return (files.select("doc_id", "asset", "path", file_date.alias("file_date"))
            .where(F.col("file_date") < F.lit(as_of))
            .dropDuplicates(["doc_id"]))


def late_limit_micros(day: str | Column, grace_hours: int = 24) -> Column:
    """Epoch micros ``grace_hours`` after the end of a producer-local day."""
    return (unix_micros_of_date(day if isinstance(day, Column) else F.col(day))
            + F.lit((24 - PRODUCER_UTC_OFFSET_HOURS + grace_hours) * 3_600_000_000))


def snapshot_coverage_report(files: DataFrame) -> DataFrame:
    """Daily quality report per asset and file date over well-named documents."""
    docs = classify_documents(files).where(F.col("reason").isNull() | (F.col("reason") != "name"))
    valid = F.col("reason").isNull()
    late = F.unix_micros("landed_at") > late_limit_micros("file_date")
    return (docs.groupBy("asset", "file_date").agg(
        F.count("*").alias("n_files"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(~valid, 1)).alias("n_invalid"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(valid & F.col("spot_price").isNull(), 1)).alias("n_spot_missing"),
        F.max("file_number").alias("max_file_number")))


def daily_market_rollup(scan: DataFrame) -> DataFrame:
    """Daily means of the market measures per asset, sentiment banded from the mean.

    Means skip NULLs; partial aggregation runs before the shuffle, so a hot
    asset costs one pre-aggregated row per task and day.
    """
    out = scan.groupBy("asset", "trade_date").agg(
        *[F.avg(c).alias(c) for c in MARKET_MEASURES])
    return out.withColumn("fear_greed_cls", fear_greed_band("fear_greed_value"))


def latest_snapshot(scan: DataFrame) -> DataFrame:
    """Each asset's newest valid snapshot by file date, numeric file number, doc id."""
    order = F.struct("file_date", "file_number", "doc_id")
    latest = scan.groupBy("asset").agg(F.max_by(F.struct(*SCAN_COLUMNS), order).alias("s"))
    return latest.select("s.*")


def read_snapshot_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed snapshot files as multi-line JSON with a fixed schema.

    Keeps the source path, validates names and timestamps with the same rules
    as ``classify_documents`` and returns ``snapshot_scan`` columns (the file
    path serves as ``path``; ``doc_id`` is not known for raw files and is NULL).
    """
    raw = (spark.read.schema(SNAPSHOT_BODY_SCHEMA).option("multiLine", True)
           .option("recursiveFileLookup", True).json(path)
           .select("*", F.col("_metadata.file_path").alias("path")))
    ts_text = F.col("timestamp")
    snapshot_time = F.when(ts_text.rlike(TIMESTAMP_PATTERN),
                           F.regexp_replace(ts_text, "/", "-").try_cast("timestamp_ntz"))
    flat = raw.select(
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("string").alias("asset"),
        "path", *file_name_fields("path"),
        snapshot_time.alias("snapshot_time"),
        nonzero_or_null("spot_price").alias("spot_price"),
        F.col("funding_rate.fundingRate").try_cast("double").alias("funding_rate"),
        nonzero_or_null("open_interest").alias("open_interest"),
        nonzero_or_null("leverage_ratio").alias("leverage_ratio"),
        F.col("fear_greed_index.value").try_cast("int").alias("fear_greed_value"),
        F.col("fear_greed_index.value_classification").alias("fear_greed_cls"),
        F.col("usdt_supply.circulating_supply").alias("usdt_supply"),
        F.col("usdt_supply.market_cap").alias("usdt_market_cap"))
    return (flat.where(F.col("file_date").isNotNull() & F.col("file_number").isNotNull()
                       & F.col("snapshot_time").isNotNull())
            .withColumn("trade_date", F.to_date("snapshot_time"))
            .select(*SCAN_COLUMNS))


# Reference SQL (DuckDB) for the file-name based closed-day selection, used to test it.
CLOSED_DAY_FILTER_SQL = """
WITH n AS (SELECT DISTINCT doc_id, asset, path, regexp_extract(path, '([^/]*)$', 1) AS name
           FROM snapshot_files),
d AS (SELECT doc_id, asset, path,
             CASE WHEN regexp_matches(name, '^2[0-9]{7}')
                  THEN CAST(try_strptime(substr(name, 1, 8), '%Y%m%d') AS DATE) END AS file_date
      FROM n)
SELECT doc_id, asset, path, file_date FROM d WHERE file_date < DATE '2025-03-31'
"""

# Reference SQL (DuckDB) for the snapshot queries, used to test them: DuckDB's own
# JSON reader classifies and flattens every distinct document.
SNAPSHOT_DOCS_CTE = r"""
f AS (SELECT DISTINCT doc_id, asset, path, landed_at, body FROM snapshot_files),
n AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM f),
c AS (
  SELECT doc_id, asset, path, landed_at,
         CASE WHEN regexp_matches(name, '^[0-9]{8}_[a-z0-9]+_data_[0-9]+\.json$')
              THEN CAST(try_strptime(substr(name, 1, 8), '%Y%m%d') AS DATE) END AS file_date,
         CASE WHEN regexp_matches(name, '^[0-9]{8}_[a-z0-9]+_data_[0-9]+\.json$')
              THEN TRY_CAST(regexp_extract(name, '_data_([0-9]+)\.json$', 1) AS BIGINT)
              END AS file_number,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM n),
g AS (
  SELECT *,
         CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
               AND regexp_matches(json_extract_string(doc, '$.timestamp'),
                                  '^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(json_extract_string(doc, '$.timestamp'), '%Y/%m/%d %H:%M:%S')
              END AS snapshot_time,
         TRY_CAST(json_extract_string(doc, '$.spot_price') AS DOUBLE) AS sp,
         TRY_CAST(json_extract_string(doc, '$.open_interest') AS DOUBLE) AS oi,
         TRY_CAST(json_extract_string(doc, '$.leverage_ratio') AS DOUBLE) AS lr,
         TRY_CAST(json_extract_string(doc, '$.funding_rate.fundingRate') AS DOUBLE)
           AS funding_rate,
         TRY_CAST(json_extract_string(doc, '$.fear_greed_index.value') AS INTEGER)
           AS fear_greed_value,
         json_extract_string(doc, '$.fear_greed_index.value_classification') AS fear_greed_cls,
         TRY_CAST(json_extract_string(doc, '$.usdt_supply.circulating_supply') AS DOUBLE)
           AS usdt_supply,
         TRY_CAST(json_extract_string(doc, '$.usdt_supply.market_cap') AS DOUBLE)
           AS usdt_market_cap
  FROM c),
docs AS (
  SELECT doc_id, asset, path, landed_at, file_date, file_number, snapshot_time,
         CAST(snapshot_time AS DATE) AS trade_date,
         CASE WHEN sp <> 0 THEN sp END AS spot_price, funding_rate,
         CASE WHEN oi <> 0 THEN oi END AS open_interest,
         CASE WHEN lr <> 0 THEN lr END AS leverage_ratio,
         fear_greed_value, fear_greed_cls, usdt_supply, usdt_market_cap,
         CASE WHEN file_date IS NULL OR file_number IS NULL THEN 'name'
              WHEN NOT is_object THEN 'json'
              WHEN snapshot_time IS NULL THEN 'timestamp' END AS reason
  FROM g)
"""

SNAPSHOT_SCAN_SQL = "WITH " + SNAPSHOT_DOCS_CTE + f"""
SELECT {', '.join(SCAN_COLUMNS)} FROM docs WHERE reason IS NULL
"""

SNAPSHOT_QUARANTINE_SQL = "WITH " + SNAPSHOT_DOCS_CTE + """
SELECT doc_id, asset, path, reason FROM docs WHERE reason IS NOT NULL
"""

SNAPSHOT_COVERAGE_REPORT_SQL = "WITH " + SNAPSHOT_DOCS_CTE + """
SELECT asset, file_date, count(*) AS n_files,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(*) FILTER (WHERE epoch_us(landed_at)
                              > epoch_us(CAST(file_date AS TIMESTAMP)) + 40 * 3600000000)
         AS n_late,
       count(*) FILTER (WHERE reason IS NULL AND spot_price IS NULL) AS n_spot_missing,
       max(file_number) AS max_file_number
FROM docs WHERE reason IS NULL OR reason <> 'name'
GROUP BY asset, file_date
"""

FEAR_GREED_BAND_SQL = """CASE WHEN fear_greed_value >= 75 THEN 'Extreme Greed'
            WHEN fear_greed_value >= 55 THEN 'Greed'
            WHEN fear_greed_value >= 45 THEN 'Neutral'
            WHEN fear_greed_value >= 25 THEN 'Fear' ELSE 'Extreme Fear' END"""

ROLLUP_SELECT_SQL = f"""
SELECT asset, trade_date, avg(funding_rate) AS funding_rate, avg(open_interest) AS open_interest,
       avg(leverage_ratio) AS leverage_ratio, avg(fear_greed_value) AS fear_greed_value,
       avg(usdt_supply) AS usdt_supply, avg(usdt_market_cap) AS usdt_market_cap
"""

DAILY_MARKET_ROLLUP_SQL = "WITH " + SNAPSHOT_DOCS_CTE + f""",
daily AS ({ROLLUP_SELECT_SQL} FROM docs WHERE reason IS NULL GROUP BY asset, trade_date)
SELECT *, {FEAR_GREED_BAND_SQL} AS fear_greed_cls FROM daily
"""

LATEST_SNAPSHOT_SQL = "WITH " + SNAPSHOT_DOCS_CTE + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY asset
                                   ORDER BY file_date DESC, file_number DESC, doc_id DESC) AS k
      FROM docs WHERE reason IS NULL)
SELECT {', '.join(SCAN_COLUMNS)} FROM r WHERE k = 1
"""
