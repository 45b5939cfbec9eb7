"""Weather jobs: station lookup, observation ingest, smoothing and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import WEATHER_MEASURES, WEATHER_SENTINEL
from gridcast.operators import weather
from gridcast.operators.interpolate import linear_between, nearest_observed
from gridcast.operators.series import epoch_hours
from gridcast.plans.demand_reports import regional_hourly
from gridcast.functions.timecols import month_start
from gridcast.sources.tables import Tables


def _valid(c: str) -> F.Column:
    """The measure, or NULL when missing or the station's 999.9 sentinel."""
    return F.when(F.col(c) != F.lit(WEATHER_SENTINEL), F.col(c))


def lookup_table(t: Tables) -> DataFrame:
    return weather.station_lookup(t.region_stations, t.stations)


def station_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each configured region's station, station name, file prefix and model order."""
    return lookup_table(Tables(spark, root))


def region_weather(t: Tables) -> DataFrame:
    return weather.region_rows(t.weather_obs, lookup_table(t))


def station_weather_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows attached to every region whose station prefix starts the file name."""
    return region_weather(Tables(spark, root))


def station_weather(t: Tables) -> DataFrame:
    return weather.station_rows(t.weather_obs, t.stations)


def weather_smoothing(spark: SparkSession, root: str, window: int = 11,
                      degree: int = 2) -> DataFrame:
    """Every station's hourly series smoothed with the quadratic 11-row filter."""
    rows = station_weather(Tables(spark, root))
    out = weather.savgol_smooth(rows, ["station_id"], ["ts", "source_file"],
                                window=window, degree=degree)
    return out.select("station_id", "ts", "source_file", *WEATHER_MEASURES)


def weather_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, span, missing and repeated hours, NULLs and sentinels per station."""
    rows = station_weather(Tables(spark, root))
    per_hour = rows.groupBy("station_id", "ts").agg(
        F.count(F.lit(1)).alias("c"),
        sum(F.sum(F.col(c).isNull().cast("long")) for c in WEATHER_MEASURES).alias("nulls"),
        sum(F.sum(F.coalesce((F.col(c) == F.lit(WEATHER_SENTINEL)).cast("long"), F.lit(0)))
            for c in WEATHER_MEASURES).alias("sent"),
    )
    agg = per_hour.groupBy("station_id").agg(
        F.sum("c").alias("rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("c") > 1, 1)).alias("repeated_hours"),
        F.sum("nulls").alias("null_values"),
        F.sum("sent").alias("sentinels"),
    )
    span = epoch_hours("last_ts") - epoch_hours("first_ts") + 1
    return agg.select("station_id", "rows", "first_ts", "last_ts",
                      (span - F.col("hours")).alias("missing_hours"),
                      "repeated_hours", "null_values", "sentinels")


def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: temperature range, mean wind and humidity, completeness."""
    rows = station_weather(Tables(spark, root))
    return rows.groupBy("station_id", F.col("ts").cast("date").alias("day")).agg(
        F.min(_valid("temp")).alias("min_temp"),
        F.max(_valid("temp")).alias("max_temp"),
        F.avg("wind_speed").alias("mean_wind_speed"),
        F.avg(_valid("humidity")).alias("mean_humidity"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ts").alias("distinct_hours"),
    )


def degree_days(t: Tables, base: float = 18.0) -> DataFrame:
    rows = station_weather(t)
    temps = rows.select("station_id", "ts", _valid("temp").alias("temp")).filter(
        F.col("temp").isNotNull()).distinct()
    agg = temps.groupBy("station_id", F.col("ts").cast("date").alias("day")).agg(
        F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).alias("hours"))
    return agg.select(
        "station_id", "day", "mean_temp",
        F.greatest(F.lit(base) - F.col("mean_temp"), F.lit(0.0)).alias("hdd"),
        F.greatest(F.col("mean_temp") - F.lit(base), F.lit(0.0)).alias("cdd"),
        "hours",
    )


def degree_days_by_station(spark: SparkSession, root: str, base: float = 18.0) -> DataFrame:
    """Daily heating and cooling degree days per station from hourly temperatures."""
    return degree_days(Tables(spark, root), base)


def weather_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """A complete hourly temperature series per station, gaps filled linearly in time."""
    rows = station_weather(Tables(spark, root))
    observed = rows.groupBy("station_id", "ts").agg(F.avg(_valid("temp")).alias("obs"))
    bounds = observed.filter(F.col("obs").isNotNull()).groupBy("station_id").agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    days = bounds.select("station_id", "lo", "hi", F.explode(F.sequence(
        F.col("lo").cast("date"), F.col("hi").cast("date"), F.expr("INTERVAL 1 DAY"))).alias("d"))
    grid = days.select("station_id", "lo", "hi", F.explode(F.sequence(
        F.col("d").cast("timestamp_ntz"),
        F.timestamp_add("HOUR", F.lit(23), F.col("d").cast("timestamp_ntz")),
        F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    grid = grid.filter(F.col("ts").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
    series = grid.join(observed, ["station_id", "ts"], "left").withColumns({
        "_t": epoch_hours("ts"), "_blk": month_start("ts")})
    near = nearest_observed(series, ["station_id"], "_t", "obs", "_blk")
    filled = F.col("obs").isNull()
    return near.select("station_id", "ts",
                       F.when(filled, linear_between("_t")).otherwise(F.col("obs")).alias("temp"),
                       filled.alias("filled"))


def _demand_with_temperature(t: Tables) -> DataFrame:
    """Hourly demand of every configured region joined to its station's valid temperatures."""
    temps = region_weather(t).select("region", "ts", _valid("temp").alias("temp")).filter(
        F.col("temp").isNotNull())
    return regional_hourly(t).join(temps, ["region", "ts"], "inner")


def temperature_band_demand(spark: SparkSession, root: str, width: float = 2.0) -> DataFrame:
    """Mean hourly demand per two-degree band of observed temperature, per configured region."""
    rows = _demand_with_temperature(Tables(spark, root))
    band = (F.floor(F.col("temp") / width) * width).cast("double")
    return rows.groupBy("region", band.alias("band")).agg(
        F.avg("demand").alias("avg_demand"), F.count(F.lit(1)).alias("hours"))


def demand_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of hourly demand and temperature per region and month."""
    rows = _demand_with_temperature(Tables(spark, root))
    agg = rows.groupBy("region", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("demand").alias("vd"), F.var_pop("temp").alias("vt"),
        F.covar_pop("demand", "temp").alias("cv"))
    agg = agg.filter(F.col("n") >= 3)
    corr = F.when((F.col("vd") > 0) & (F.col("vt") > 0),
                  F.col("cv") / F.sqrt(F.col("vd") * F.col("vt")))
    return agg.select("region", "month", "n", corr.alias("corr"))
