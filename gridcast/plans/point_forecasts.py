"""Regional demand forecasts broken down to demand points by their past year's load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_SPEC, ForecastSpec
from gridcast.functions.timecols import hour_ending_ts, ts_day, ts_hour
from gridcast.operators import demand
from gridcast.plans.forecasting import demand_forecast, forecast_home
from gridcast.runtime import cut_lineage, join_dim
from gridcast.sources.tables import Tables

YEAR = dt.timedelta(days=365)


def point_shares(t: Tables, run_dates: list[dt.date]) -> DataFrame:
    """``run_date``, ``region``, ``hour``, ``topology_id`` and ``share`` of the region's load at that hour of day.

    Shares are over the 365 days before each run date, from the readings that
    regional demand sums.  The readings are summed once per point, hour of day and
    day.  Running totals of these, read off at both ends of each run's year, then
    give all runs' sums, so more runs cost no further look at the readings.
    """
    if not run_dates:
        return t.spark.createDataFrame([], "run_date date, region string, hour int, topology_id long, share double")
    ts = hour_ending_ts("day", "hour_ending")
    slots = t.time_slots.select("time_id", ts_day(ts).alias("day"), ts_hour(ts).alias("hour")).where(
        F.col("day").between(min(run_dates) - YEAR, max(run_dates) - dt.timedelta(days=1)))
    fact = t.meter_readings.select("time_id", "topology_id", "net_demand").where("net_demand > 0")
    daily = join_dim(demand.restrict_time_range(fact, slots), slots, "time_id").groupBy(
        "topology_id", "hour", "day").agg(F.sum("net_demand").cast("decimal(38,3)").alias("load"))
    points = demand.eligible_points(t.demand_points, t.excluded_agents).select("topology_id", "region")
    keys = ["topology_id", "region", "hour"]
    nothing = F.lit(0).cast("decimal(38,3)")
    ends = [F.struct(F.lit(day).alias("day"), nothing.alias("load"), F.lit(run).alias("run_date"), F.lit(sign).alias("sign"))
            for run in run_dates for day, sign in ((run, 1), (run - YEAR, -1))]
    loads = join_dim(daily, points, "topology_id").groupBy(*keys).agg(F.collect_list(F.struct(
        "day", "load", F.lit(None).cast("date").alias("run_date"), F.lit(0).alias("sign"))).alias("days"))
    # An end comes before the load of its own day.
    so_far = Window.partitionBy(*keys).orderBy("day", F.col("run_date").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    sums = (loads.select(*keys, F.inline(F.concat("days", F.array(*ends))))
            .withColumn("load", F.sum("load").over(so_far)).where("run_date is not null")
            .groupBy(*keys, "run_date").agg(F.sum(F.col("load") * F.col("sign")).alias("load")).where("load > 0"))
    sums = cut_lineage(sums)
    regions = sums.groupBy("run_date", "region", "hour").agg(F.sum("load").alias("total"))
    return join_dim(sums, regions, ["run_date", "region", "hour"]).select(
        "run_date", "region", "hour", "topology_id",
        (F.col("load").cast("double") / F.col("total").cast("double")).alias("share"))


def split_forecasts(forecasts: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per regional forecast and point with a share at its hour of day."""
    rows = forecasts.withColumn("hour", ts_hour("ts"))
    return join_dim(shares, rows, ["run_date", "region", "hour"]).select(
        "run_date", "topology_id", "ts", "region", "share", (F.col("share") * F.col("forecast")).alias("forecast"))


def point_demand_forecast(spark: SparkSession, root: str, output_path: str | None = None,
                          spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Publish every point's part of the regional forecasts by run date; returns the rows written.

    A rerun replaces only its own run dates.  Rows are dealt out by run date and
    point, so a run with very many points is written by several tasks.
    """
    forecasts = demand_forecast(spark, root, spec=spec)
    runs = sorted(r[0] for r in forecasts.select("run_date").distinct().collect())
    rows = split_forecasts(forecasts, point_shares(Tables(spark, root), runs))
    out = output_path or forecast_home(spark, root, "point_forecasts")
    (rows.repartitionByRange("run_date", "topology_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(out))
    written = spark.read.schema(rows.schema).parquet(out)
    return written.where(F.col("run_date").isin(runs)).select(rows.columns)
