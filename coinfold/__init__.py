"""coinfold: monthly forecasting and monitoring of many market series on Spark.

The package turns landed market data (intraday JSON snapshots, raw provider
responses, daily price bars and macro quotes) into daily and monthly tables,
feature sets, boosted-tree forecasts, drift statistics and alerts.  Every
operator takes and returns Spark DataFrames and works on all assets at once;
the asset column is the series key throughout.

Layout:

* ``sources``   - explicit-schema readers, JSON flattening, upserts and sinks
* ``functions`` - column expressions (dates, bands, safe arithmetic)
* ``operators`` - reusable DataFrame -> DataFrame steps (windows, stats, drift)
* ``learning``  - per-asset model fitting, scoring and persistence
* ``plans``     - end-to-end jobs (refresh, feature table, selection, training)
* ``streaming`` - Structured Streaming versions of the ingest and monitors
"""

__version__ = "0.1.0"
