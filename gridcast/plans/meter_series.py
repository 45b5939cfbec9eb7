"""Complete hourly series of every meter: measured values and marked estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timecols import hour_ending_ts
from gridcast.operators.readings import current_readings
from gridcast.plans.readings_jobs import by_meter
from gridcast.runtime import cut_lineage, join_dim
from gridcast.sources.tables import Tables


def complete_series(readings: DataFrame, time_slots: DataFrame) -> DataFrame:
    """One row per meter and hour from its first to its last current reading.

    A current reading with a value stays as it is, zero and negative ones too.  An
    hour without one gets the median of the meter's own measured values at the same
    weekday and hour, else at the same hour of any day, else NULL, and is marked
    ``estimated``.  Hours that no meter reported are left out.

    The readings are shuffled once, by meter.  Missing hours are made from the gaps
    between a meter's readings, and the medians are taken within the same tasks.
    """
    reported = cut_lineage(time_slots.join(readings.select("time_id").distinct(), "time_id", "left_semi"))
    current = join_dim(current_readings(by_meter(readings)), reported.select("time_id"), "time_id")
    following = F.lead("time_id").over(Window.partitionBy("meter_id").orderBy("time_id"))
    spans = current.withColumn("last", F.coalesce(following - 1, "time_id"))
    hours = spans.select("meter_id", F.col("time_id").alias("measured"), "net_demand",
                         F.explode(F.sequence("time_id", "last")).alias("time_id"))
    hours = join_dim(hours, reported, "time_id").withColumn(
        "measured", F.when(F.col("time_id") == F.col("measured"), F.col("net_demand").cast("double")))
    hours = hours.withColumn("weekday", F.weekday("day"))
    same_hour = Window.partitionBy("meter_id", "hour_ending")
    same_hour_of_week = Window.partitionBy("meter_id", "hour_ending", "weekday")
    usual = F.coalesce(F.median("measured").over(same_hour_of_week), F.median("measured").over(same_hour))
    return hours.select("meter_id", "time_id", hour_ending_ts("day", "hour_ending").alias("ts"),
                        F.coalesce("measured", usual).alias("net_demand"),
                        F.col("measured").isNull().alias("estimated"))


def complete_meter_series(spark: SparkSession, root: str) -> DataFrame:
    """Every meter's complete hourly series, with estimates where values are missing."""
    t = Tables(spark, root)
    return complete_series(t.meter_readings, t.time_slots)
