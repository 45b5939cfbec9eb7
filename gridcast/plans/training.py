"""Model inputs: calendars, the labelled training set, the holdout split and
the per-region fill values.

The order of the training-set steps matters and is kept:

1. hourly regional demand over the history window;
2. left-join the dense holiday calendar and the lockdown weight by day of ts;
3. keep modelled regions, then drop rows with any NULL (days outside the
   holiday calendar go) - *before* the weather join;
4. inner-join the region's station observations on ts (repeated station hours
   multiply rows);
5. smooth the five weather measures per region over row position;
6. add temperature powers, month and weekday, then drop outage days.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_SPEC, FEATURES, LABEL, WEATHER_MEASURES, ForecastSpec
from gridcast.functions.timecols import month_of, weekday0
from gridcast.operators import calendars, weather
from gridcast.operators.series import sequence_numbers
from gridcast.plans.demand_reports import regional_hourly
from gridcast.plans.weather_jobs import region_weather
from gridcast.runtime import join_dim
from gridcast.sources.tables import Tables

TRAINING_COLUMNS = ("region", "ts", *FEATURES, LABEL)


# --------------------------------------------------------------------------
# calendars
# --------------------------------------------------------------------------

def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily holiday calendar with neighbour flags, as training uses it."""
    return calendars.holiday_calendar(Tables(spark, root).holidays)


def holiday_calendar_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily holiday calendar as forecasting uses it (blank flags stay NULL)."""
    return calendars.holiday_calendar_forecast(Tables(spark, root).holidays)


def regime_calendar(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Lockdown weight of every day of the time dimension, from the fixed ranges."""
    t = Tables(spark, root)
    return calendars.regime_calendar(t.time_slots, calendars.default_regimes(spark, spec))


def regime_daily_weights(spark: SparkSession, root: str) -> DataFrame:
    """Daily workbook lockdown weight of every forecast day (0 when missing)."""
    t = Tables(spark, root)
    return calendars.regime_daily(t.weather_forecasts.select("day"), t.regime_days)


# --------------------------------------------------------------------------
# training set
# --------------------------------------------------------------------------

def modelled_regions(region_stations: DataFrame) -> DataFrame:
    return region_stations.filter(F.col("model_order").isNotNull()).select("region", "model_order")


def build_training_set(t: Tables, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled hourly feature rows per modelled region (see the module notes)."""
    spark = t.spark
    hourly = regional_hourly(t, spec.history_start)
    rows = calendars.add_calendar(hourly, calendars.holiday_calendar(t.holidays))
    regime = calendars.regime_calendar(t.time_slots, calendars.default_regimes(spark, spec))
    rows = calendars.add_calendar(rows, regime)
    rows = join_dim(rows, modelled_regions(t.region_stations).select("region"), "region")
    rows = rows.na.drop("any")
    obs = region_weather(t).select("region", "ts", *WEATHER_MEASURES)
    rows = rows.join(obs, ["region", "ts"], "inner")
    rows = weather.savgol_smooth(rows, ["region"], ["ts", *WEATHER_MEASURES],
                                 window=spec.smoothing_window, degree=spec.smoothing_degree)
    rows = rows.withColumns({
        "temp2": F.col("temp") * F.col("temp"),
        "temp3": F.col("temp") * F.col("temp") * F.col("temp"),
        "month": month_of("ts"),
        "weekday": weekday0("ts"),
    })
    outage = calendars.outage_days_df(spark, spec.outage_days)
    rows = join_dim(rows, outage, "day", "left_anti")
    return rows.select(*TRAINING_COLUMNS)


def training_set(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled hourly feature rows per modelled region."""
    return build_training_set(Tables(spark, root), spec)


# --------------------------------------------------------------------------
# holdout split
# --------------------------------------------------------------------------

def split_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``is_holdout``: exactly ``ceil(fraction * n)`` rows per region.

    Rows are ranked per region by a 64-bit hash of the seed and the whole row
    (all columns break hash ties), so the split depends on the seed and row
    contents only - not on partitioning or row order - and is not
    chronological.  Ranking is distributed: rows are numbered within hash
    buckets whose offsets come from a small table of bucket counts.
    """
    cols = rows.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = rows.withColumn("_h", h)
    numbered = sequence_numbers(keyed, ["region"], ["_h", *cols],
                                bucket=F.shiftright(F.col("_h"), 52), with_count=True)
    limit = F.ceil(F.col("n") * F.lit(fraction))
    return numbered.withColumn("is_holdout", F.col("seq") < limit).drop("_h", "seq", "n")


def holdout_split(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Training-set rows of each region marked training or holdout (15%, seed 42)."""
    rows = split_rows(training_set(spark, root, spec), spec.holdout_fraction, spec.seed)
    return rows.select("region", "ts", "is_holdout")


# --------------------------------------------------------------------------
# fill values
# --------------------------------------------------------------------------

def lower_medians(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Per region and feature: the smallest value with at least half the non-NULL
    values at or below it (NULL when all are NULL).

    Exact, and computed on the distinct values with their counts, so each
    group's work scales with its number of distinct values.
    """
    long = rows.select("region", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])))
    counts = long.filter(F.col("value").isNotNull()).groupBy("region", "feature", "value").agg(
        F.count(F.lit(1)).alias("c"))
    from pyspark.sql import Window
    w = Window.partitionBy("region", "feature")
    cum = counts.select("region", "feature", "value",
                        F.sum("c").over(w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                        F.sum("c").over(w).alias("n"))
    med = cum.filter(F.col("cum") * 2 >= F.col("n")).groupBy("region", "feature").agg(
        F.min("value").alias("median"))
    keys = rows.select("region").distinct().select("region", F.explode(F.array(
        *[F.lit(f) for f in features])).alias("feature"))
    return keys.join(med, ["region", "feature"], "left")


def impute_medians(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-region lower medians of every feature over the training part of the split."""
    split = split_rows(training_set(spark, root, spec), spec.holdout_fraction, spec.seed)
    return lower_medians(split.filter(~F.col("is_holdout")))
