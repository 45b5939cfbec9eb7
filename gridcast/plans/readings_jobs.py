"""Jobs over individual readings, meters and demand points.

Per-meter sequences (gaps, outage runs) use windows partitioned by meter:
a meter reports at most one row per hour (plus a few repeats), so a meter's
partition is bounded by the length of its history, not by the data volume,
and the hot demand point is spread over its many meters.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.config import DEFAULT_SPEC, ForecastSpec
from gridcast.functions.timecols import hour_end_utc_micros, hour_ending_ts, month_start, utc_date
from gridcast.operators import demand
from gridcast.operators.readings import KEY, READING_COLUMNS, current_readings, orphan_flags
from gridcast.runtime import deal_out, fresh_path, join_dim
from gridcast.sources.current_table import CurrentReadingsTable
from gridcast.sources.readings_ingest import ingest_readings
from gridcast.sources.tables import Tables


# --------------------------------------------------------------------------
# landing
# --------------------------------------------------------------------------

def readings_ingest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Validate readings against their dimensions; write clean and quarantine rows.

    Returns the clean rows (five input columns, ``ts`` and ``region``).
    """
    t = Tables(spark, root)
    out = output_path or fresh_path(spark, "readings_ingest")
    return ingest_readings(t.meter_readings, t.time_slots, t.demand_points, out)


def ingest_audit_by_load_day(spark: SparkSession, root: str,
                             output_path: str | None = None) -> DataFrame:
    """Rows and meters per UTC load day and ingest outcome, read back from the ingest output.

    Runs the validated ingest, then counts what it wrote: ``status`` is
    ``valid`` or the quarantine reason, and ``day_share`` is the status's
    share of that load day's rows, so a day whose quarantine share jumps
    stands out.  Counting the written table (not the classification in
    memory) audits what downstream jobs will actually read.
    """
    t = Tables(spark, root)
    out = output_path or fresh_path(spark, "readings_ingest")
    ingest_readings(t.meter_readings, t.time_slots, t.demand_points, out)
    written = spark.read.option("basePath", out).parquet(out)
    agg = written.groupBy(utc_date("loaded_at").alias("load_day"), "status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("meter_id").alias("meters"))
    day = Window.partitionBy("load_day")
    return agg.select("load_day", "status", "rows", "meters",
                      (F.col("rows") / F.sum("rows").over(day)).alias("day_share"))


def readings_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge all readings into a persistent current-readings table and return it."""
    t = Tables(spark, root)
    table = CurrentReadingsTable(spark, table_path or fresh_path(spark, "current_readings"))
    table.merge(t.meter_readings)
    return table.read()


# --------------------------------------------------------------------------
# data quality
# --------------------------------------------------------------------------

def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Meter-hours with more than one row: copies, distinct rows and values, conflicts.

    The readings are shuffled once, by meter and hour.  Rows, values and hours are
    then counted one after the other within the same tasks.
    """
    rows = deal_out(Tables(spark, root).meter_readings.select(*READING_COLUMNS), *KEY)
    distinct = rows.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    values = distinct.groupBy(*KEY, "net_demand").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return values.groupBy(*KEY).agg(
        F.sum("copies").alias("copies"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_values"), F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"), (F.count(F.lit(1)) > 1).alias("conflict"),
    ).filter(F.col("copies") > 1)


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose hour or point is unknown, counted per kind and UTC load day."""
    t = Tables(spark, root)
    rows = orphan_flags(t.meter_readings.select("time_id", "topology_id", "meter_id", "loaded_at"),
                        t.time_slots, t.demand_points)
    rows = rows.filter(~F.col("_known_time") | ~F.col("_known_point"))
    kinds = F.filter(F.array(F.when(~F.col("_known_time"), F.lit("unknown_time")),
                             F.when(~F.col("_known_point"), F.lit("unknown_point"))),
                     lambda k: k.isNotNull())
    exploded = rows.select(F.explode(kinds).alias("kind"),
                           utc_date("loaded_at").alias("load_day"), "meter_id")
    return exploded.groupBy("kind", "load_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("meter_id").alias("meters"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late readings load after their hour ends, per UTC load day."""
    t = Tables(spark, root)
    slots = t.time_slots.select("time_id", "day", "hour_ending")
    rows = join_dim(t.meter_readings.select("time_id", "loaded_at"), slots, "time_id")
    late = ((F.unix_micros("loaded_at") - hour_end_utc_micros("day", "hour_ending"))
            / F.lit(3_600_000_000.0))
    rows = rows.select(utc_date("loaded_at").alias("load_day"), late.alias("h"))
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("h") > 24, 1)).alias("over_1d"),
        F.count(F.when(F.col("h") > 168, 1)).alias("over_7d"),
        F.max("h").alias("max_hours"),
    )


# --------------------------------------------------------------------------
# meters
# --------------------------------------------------------------------------

def by_meter(readings: DataFrame) -> DataFrame:
    """Readings hash-partitioned by meter.

    Per-meter jobs dedupe or pick current rows by (meter, hour) and then run
    windows by meter.  One shuffle by meter satisfies both steps, where
    letting each step shuffle would move the whole fact twice.  The number of
    parts follows the readings, so that no task holds more as they grow.
    """
    return deal_out(readings, "meter_id")


def meter_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of hours a meter missed between its first and last reading."""
    t = Tables(spark, root)
    slots = t.time_slots.select("time_id")
    ids = join_dim(by_meter(t.meter_readings.select("meter_id", "time_id")), slots,
                   "time_id").distinct()
    w = Window.partitionBy("meter_id").orderBy("time_id")
    gaps = ids.withColumn("_prev", F.lag("time_id").over(w)).filter(
        F.col("time_id") - F.col("_prev") > 1)
    gaps = gaps.select("meter_id", (F.col("_prev") + 1).alias("gap_start"),
                       (F.col("time_id") - 1).alias("gap_end"),
                       (F.col("time_id") - F.col("_prev") - 1).alias("hours"))
    days = t.time_slots.select(F.col("time_id").alias("gap_start"), F.col("day").alias("start_day"))
    return join_dim(gaps, days, "gap_start", "left").select(
        "meter_id", "gap_start", "gap_end", "hours", "start_day")


def meter_zero_runs(spark: SparkSession, root: str, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive reported hours whose current value is 0 or NULL."""
    t = Tables(spark, root)
    cur = current_readings(by_meter(t.meter_readings))
    cur = join_dim(cur, t.time_slots.select("time_id"), "time_id")
    dead = cur.filter(F.col("net_demand").isNull() | (F.col("net_demand") == 0)).select(
        "meter_id", "time_id")
    w = Window.partitionBy("meter_id").orderBy("time_id")
    grp = dead.withColumn("_g", F.col("time_id") - F.row_number().over(w))
    runs = grp.groupBy("meter_id", "_g").agg(F.min("time_id").alias("run_start"),
                                             F.max("time_id").alias("run_end"),
                                             F.count(F.lit(1)).alias("hours"))
    return runs.filter(F.col("hours") >= min_hours).drop("_g")


def meter_reading_spikes(spark: SparkSession, root: str, factor: float = 40.0) -> DataFrame:
    """Current readings at least ``factor`` times their meter's typical size.

    A meter's typical size is the exact median of the absolute values of its
    non-zero current readings; a reading is flagged when its absolute value
    reaches ``factor`` times that median.  Such spikes (unit slips, stuck
    multipliers) distort regional sums and model training long before they
    show in a regional series, because one meter is a small share of a
    point, and the hot point has many meters.  Readings whose hour is not in
    time_slots are kept with a NULL ``ts``.

    The median is a window over each meter's readings.  The readings are
    shuffled once, by meter, which serves both the choice of current rows
    and the window; a meter holds at most one current reading per hour, so
    no window grows with the data however many meters a point has.
    """
    t = Tables(spark, root)
    cur = current_readings(by_meter(t.meter_readings)).filter(F.col("net_demand").isNotNull())
    size = F.abs(F.col("net_demand").cast("double"))
    typical = F.median(F.when(size > 0, size)).over(Window.partitionBy("meter_id"))
    flagged = (cur.withColumn("meter_median", typical)
               .filter((F.col("meter_median") > 0) & (size >= factor * F.col("meter_median"))))
    slots = t.time_slots.select("time_id", hour_ending_ts("day", "hour_ending").alias("ts"))
    out = join_dim(flagged, slots, "time_id", "left")
    return out.select("meter_id", "topology_id", "time_id", "ts",
                      F.col("net_demand").cast("double").alias("net_demand"), "meter_median",
                      (size / F.col("meter_median")).alias("ratio"))


def stale_meters(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC,
                 silent_days: int = 7) -> DataFrame:
    """Meters whose latest reported day is more than ``silent_days`` before ``as_of``."""
    t = Tables(spark, root)
    slots = t.time_slots.select("time_id", "day")
    rows = join_dim(t.meter_readings.select("meter_id", "time_id", "topology_id", "loaded_at"),
                    slots, "time_id")
    last = rows.groupBy("meter_id").agg(
        F.max(F.struct("time_id", "loaded_at", "topology_id", "day")).alias("l"))
    last = last.select("meter_id", F.col("l.topology_id").alias("topology_id"),
                       F.col("l.day").alias("last_day"))
    cutoff = F.date_sub(F.lit(spec.as_of), silent_days)
    last = last.filter(F.col("last_day") < cutoff)
    pts = t.demand_points.select("topology_id", "region")
    out = join_dim(last, pts, "topology_id", "left")
    return out.select("meter_id", "topology_id", "region", "last_day",
                      F.datediff(F.lit(spec.as_of), F.col("last_day")).alias("days_silent"))


def region_hour_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Region-hours where fewer meters reported than were active that day."""
    t = Tables(spark, root)
    slots = t.time_slots.select("time_id", "day")
    pts = t.demand_points.select("topology_id", "region")
    rows = demand.readings_with_dims(t.meter_readings, slots, pts,
                                     columns=("time_id", "topology_id", "meter_id"))
    mh = rows.select("region", "day", "time_id", "meter_id").distinct()
    reporting = mh.groupBy("region", "day", "time_id").agg(F.count(F.lit(1)).alias("reporting"))
    active = mh.select("region", "day", "meter_id").distinct().groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("active"))
    out = reporting.join(active, ["region", "day"], "inner")
    return out.select("region", "time_id", "reporting", "active",
                      (F.col("reporting") == F.col("active")).alias("complete"))


# --------------------------------------------------------------------------
# current-value series
# --------------------------------------------------------------------------

def point_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net demand of every demand point from current readings."""
    t = Tables(spark, root)
    cur = current_readings(t.meter_readings)
    slots = t.time_slots.select("time_id", "day", "hour_ending")
    pts = t.demand_points.select("topology_id", "region")
    rows = demand.readings_with_dims(cur, slots, pts)
    agg = rows.groupBy("topology_id", "region", "day", "hour_ending").agg(
        F.sum("net_demand").alias("d"),
        F.count_distinct(F.when(F.col("net_demand").isNotNull(), F.col("meter_id"))).alias("meters"))
    return agg.select("topology_id", "region", hour_ending_ts("day", "hour_ending").alias("ts"),
                      F.col("d").cast("double").alias("demand"), "meters")


def corrected_regional_demand(spark: SparkSession, root: str,
                              spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Hourly regional demand over current readings (corrections replace, repeats once)."""
    t = Tables(spark, root)
    cur = current_readings(t.meter_readings)
    return demand.hourly_demand(cur, t.time_slots, t.demand_points, t.excluded_agents,
                                start_day=spec.history_start)


# --------------------------------------------------------------------------
# point names
# --------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def clean_point_name(name) -> F.Column:
    """NFC, trimmed, inner white space collapsed to one space, upper case; accents kept."""
    c = F.col(name) if isinstance(name, str) else name
    collapsed = F.regexp_replace(_nfc(c), r"(?U)\s+", " ")
    return F.upper(F.trim(collapsed))


def point_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned demand point names and how many points share each cleaned name."""
    pts = Tables(spark, root).demand_points
    cleaned = pts.select("topology_id", "region", clean_point_name("point_name").alias("clean_name"))
    counts = cleaned.groupBy("clean_name").agg(F.count(F.lit(1)).alias("same_name"))
    return cleaned.join(counts, "clean_name", "inner").select(
        "topology_id", "region", "clean_name", "same_name")
