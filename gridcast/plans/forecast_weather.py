"""Bringing forecast weather and features in line with what the models learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_SPEC, FEATURES, WEATHER_SENTINEL, ForecastSpec
from gridcast.operators.series import running_totals
from gridcast.plans.forecasting import (build_forecast_features, check_columns, forecast_long, forecast_regions,
                                        required_columns)
from gridcast.plans.training import build_training_set, modelled_regions
from gridcast.plans.weather_jobs import region_weather
from gridcast.runtime import cut_lineage, join_dim
from gridcast.sources.tables import Tables

CORRECTED = ("temp", "pressure", "wind_speed", "humidity")


def _unpivot(df: DataFrame, keys: list[str], columns, value: str) -> DataFrame:
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias(value)) for c in columns])))


# --------------------------------------------------------------------------
# correction of forecast weather
# --------------------------------------------------------------------------

def linear_corrections(forecasts: DataFrame, observed: DataFrame, measures=CORRECTED) -> DataFrame:
    """``run_date``, ``region``, ``name`` of a measure, ``constant`` and ``slope``.

    They fit what was observed to what had been forecast, by least squares over
    all pairs that a run can know: from earlier runs, and for hours before the run
    date.  A run whose pairs hold fewer than two distinct forecasts gets slope 1
    and constant 0.

    Every pair counts from one certain date on.  Its moments are summed per date,
    and running sums over the dates give each run's fit without another look at
    the pairs.
    """
    keys = ["region", "name"]
    pairs = _unpivot(forecasts, ["run_date", "region", "ts"], measures, "x").join(
        _unpivot(observed, ["region", "ts"], measures, "y"), ["region", "ts", "name"])
    known_from = F.date_add(F.greatest("run_date", F.col("ts").cast("date")), 1)
    moments = pairs.where("x is not null and y is not null").groupBy(*keys, known_from.alias("run_date")).agg(
        F.count("x").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.min("x").alias("low"), F.max("x").alias("high"))
    runs = forecasts.select("region", "run_date").distinct().withColumn(
        "name", F.explode(F.array(*map(F.lit, measures)))).withColumn("asked", F.lit(True))
    dates = moments.join(runs, [*keys, "run_date"], "full")
    so_far = Window.partitionBy(*keys).orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    known = dates.select("asked", "run_date", *keys, F.min("low").over(so_far).alias("low"),
                         F.max("high").over(so_far).alias("high"),
                         *[F.sum(c).over(so_far).alias(c) for c in ("n", "x", "y", "xx", "xy")]).where("asked")
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    fits = (F.col("low") < F.col("high")) & (spread > 0)
    slope = F.when(fits, (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread).otherwise(1.0)
    return known.withColumn("slope", slope).select(
        "run_date", *keys, "slope",
        F.when(fits, (F.col("y") - F.col("slope") * F.col("x")) / F.col("n")).otherwise(0.0).alias("constant"))


def correct_weather(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Forecast weather per run, region and hour, corrected to the station's observations.

    Both tables have ``region``, ``ts`` and the weather measures; ``observations``
    may repeat hours and hold sentinels.  Wind directions stay as forecast.
    """
    observed = observations.groupBy("region", "ts").agg(*[
        F.avg(F.when(F.col(c) != WEATHER_SENTINEL, F.col(c))).alias(c) for c in CORRECTED])
    fits = linear_corrections(forecasts, observed).groupBy("run_date", "region").agg(*[
        F.max(F.when(F.col("name") == c, F.struct("constant", "slope"))).alias(f"fit_{c}") for c in CORRECTED])

    def corrected(c: str) -> Column:
        return (F.col(f"fit_{c}.constant") + F.col(f"fit_{c}.slope") * F.col(c)).alias(c)

    return join_dim(forecasts, fits, ["run_date", "region"]).select(
        "run_date", "region", "ts", corrected("temp"), corrected("pressure"), "wind_dir", corrected("wind_speed"),
        corrected("humidity"))


def forecast_weather_correction(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Every run's forecast weather, corrected by what earlier runs got wrong."""
    t = Tables(spark, root)
    regions = forecast_regions(t.region_stations)
    check_columns(t.weather_forecasts, required_columns([c for _, c in regions], spec.provider))
    forecasts = cut_lineage(forecast_long(t.weather_forecasts.distinct(), regions, spec.provider))
    return correct_weather(forecasts, region_weather(t))


# --------------------------------------------------------------------------
# skew between training and forecast features
# --------------------------------------------------------------------------

def feature_skew(train: DataFrame, forecast: DataFrame, regions: DataFrame, features=FEATURES) -> DataFrame:
    """How far each feature's values at forecast time are from those in training, per region.

    ``distance`` is the largest difference between the shares of values at or below
    any point (the two-sample Kolmogorov-Smirnov distance), with values rounded to
    six decimals.  It is taken over distinct values with their counts, and running
    totals are built from ranges of values, so no feature is sorted in one task.
    """
    sides = _unpivot(train, ["region"], features, "value").withColumn("new", F.lit(0)).unionByName(
        _unpivot(forecast, ["region"], features, "value").withColumn("new", F.lit(1)))
    side = lambda new, what=F.lit(1): F.when(F.col("new") == new, what)
    counts = cut_lineage(sides.groupBy("region", "name", F.round("value", 6).alias("value")).agg(
        F.count(side(0)).alias("old_n"), F.count(side(1)).alias("new_n"),
        F.sum(side(0, F.col("value"))).alias("old_sum"), F.sum(side(1, F.col("value"))).alias("new_sum")))
    known = F.col("value").isNotNull()
    totals = counts.groupBy("region", "name").agg(
        F.sum(F.when(known, F.col("old_n"))).alias("train_rows"), F.sum(F.when(known, F.col("new_n"))).alias("forecast_rows"),
        F.sum(F.when(~known, F.col("new_n"))).alias("forecast_nulls"),
        F.sum("old_sum").alias("old_sum"), F.sum("new_sum").alias("new_sum"))
    running = running_totals(counts.where(known), ["region", "name"], "value", ["old_n", "new_n"], F.floor("value"))
    gap = F.abs(F.col("old_n") / F.col("train_rows") - F.col("new_n") / F.col("forecast_rows"))
    distance = (join_dim(running, totals.where("train_rows > 0 and forecast_rows > 0"), ["region", "name"])
                .groupBy("region", "name").agg(F.max(gap).alias("distance")))
    every = regions.select("region", F.explode(F.array(*map(F.lit, features))).alias("name"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (every.join(totals, ["region", "name"], "left").join(distance, ["region", "name"], "left").select(
        "region", F.col("name").alias("feature"), count("train_rows"), count("forecast_rows"), count("forecast_nulls"),
        F.when(F.col("train_rows") > 0, F.col("old_sum") / F.col("train_rows")).alias("train_mean"),
        F.when(F.col("forecast_rows") > 0, F.col("new_sum") / F.col("forecast_rows")).alias("forecast_mean"), "distance"))


def forecast_feature_skew(spark: SparkSession, root: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Skew of every model feature between all forecast runs and the same months of training."""
    t = Tables(spark, root)
    forecast = cut_lineage(build_forecast_features(t, spec))
    months = forecast.select("region", "month").distinct()
    train = join_dim(build_training_set(t, spec), months, ["region", "month"], "left_semi")
    return feature_skew(train, forecast, modelled_regions(t.region_stations))
