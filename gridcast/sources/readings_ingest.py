"""Validated ingest of raw meter readings with a quarantine table.

A reading is valid when its ``net_demand`` is present and both its hour
(``time_id``) and its demand point (``topology_id``) exist in their
dimensions.  Valid rows are written with their hour-ending timestamp and
region, partitioned by the day of that timestamp; every other row goes to the
quarantine table with the first failing reason.  Each row's outcome depends on
that row and the dimensions only, so the split does not depend on row order or
on how the input is divided into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timecols import hour_ending_ts
from gridcast.operators.readings import READING_COLUMNS
from gridcast.runtime import join_dim

REASONS = ("null_demand", "unknown_time", "unknown_point")


def classify_readings(readings: DataFrame, time_slots: DataFrame,
                      points: DataFrame) -> DataFrame:
    """Readings with ``ts``, ``region`` and ``reason`` (NULL when valid)."""
    slots = time_slots.select("time_id", "day", "hour_ending", F.lit(True).alias("_t"))
    pts = points.select("topology_id", "region", F.lit(True).alias("_p"))
    rows = join_dim(join_dim(readings.select(*READING_COLUMNS), slots, "time_id", "left"),
                    pts, "topology_id", "left")
    reason = (F.when(F.col("net_demand").isNull(), F.lit("null_demand"))
               .when(F.col("_t").isNull(), F.lit("unknown_time"))
               .when(F.col("_p").isNull(), F.lit("unknown_point")))
    return rows.select(*READING_COLUMNS,
                       hour_ending_ts("day", "hour_ending").alias("ts"),
                       "region", reason.alias("reason"))


def ingest_readings(readings: DataFrame, time_slots: DataFrame, points: DataFrame,
                    output_path: str) -> DataFrame:
    """Write clean and quarantined rows in one pass; return the clean rows as written.

    Rows are written under ``output_path`` partitioned by ``status`` (``valid``
    or the quarantine reason) and by the day of ``ts``; see :func:`read_clean`
    and :func:`read_quarantine`.  Rows are range-partitioned by (status, day,
    meter) first, so each task writes a few contiguous days (few files per
    day) and a heavy day is split across tasks.
    """
    spark = readings.sparkSession
    rows = classify_readings(readings, time_slots, points)
    out = rows.select(*READING_COLUMNS, "ts", "region",
                      F.coalesce(F.col("reason"), F.lit("valid")).alias("status"),
                      F.col("ts").cast("date").alias("day"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(parts, "status", "day", "meter_id")
        .write.mode("overwrite").partitionBy("status", "day").parquet(output_path))
    return read_clean(spark, output_path)


def read_clean(spark: SparkSession, output_path: str) -> DataFrame:
    """Valid readings with ts and region (partition column ``day`` dropped)."""
    return (spark.read.option("basePath", output_path).parquet(output_path)
            .filter(F.col("status") == "valid")
            .select(*READING_COLUMNS, "ts", "region"))


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Quarantined readings with their ``reason``."""
    return (spark.read.option("basePath", output_path).parquet(output_path)
            .filter(F.col("status") != "valid")
            .select(*READING_COLUMNS, F.col("status").alias("reason")))
