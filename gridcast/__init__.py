"""gridcast: hourly regional electricity-demand analytics and forecasting on Spark.

The package turns raw metering data, weather observations, holiday and lockdown
calendars and weather-forecast workbooks into hourly regional demand series,
model features, one boosted-tree model per region and a dated forecast table.

Layout:

* ``sources``   - readers and writers: declared-schema table reads, readings
  ingest with quarantine, station observation files, JDBC.
* ``functions`` - column expressions (time keys, rounding, name cleaning) and
  small numeric helpers (Savitzky-Golay coefficients).
* ``operators`` - DataFrame-to-DataFrame building blocks (star join, hourly
  aggregation, calendars, smoothing, reshaping, reading merges).
* ``plans``     - end-to-end jobs built from the operators (training set,
  models, forecasts, reports).
* ``streaming`` - Structured Streaming versions of the readings jobs.

Jobs are functions of ``(spark, root)``, where ``root`` is the folder holding the
input Parquet tables.
"""

__all__ = ["config", "runtime"]
