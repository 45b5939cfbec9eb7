"""Daily calendars: holidays with neighbour-day flags and lockdown weights.

Calendars have one row per day, so they stay small (a few thousand rows for a
decade) and are joined to hourly rows by broadcast.  Neighbour flags are taken
with equi-joins on ``day +/- 1`` rather than an unpartitioned window, so no
step gathers the calendar into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.runtime import join_dim


def _checked_unique_days(listed: DataFrame, value: str) -> DataFrame:
    """One row per listed day; a day listed twice raises when evaluated."""
    agg = listed.groupBy("day").agg(F.count(F.lit(1)).alias("_n"),
                                    F.first(value, ignorenulls=False).alias(value))
    return agg.select(
        "day",
        F.when(F.col("_n") > 1,
               F.raise_error(F.concat(F.lit("day listed more than once: "),
                                      F.col("day").cast("string"))))
         .otherwise(F.col(value)).alias(value),
    )


def dense_days(listed: DataFrame) -> DataFrame:
    """Every day from the first to the last listed day, inclusive."""
    bounds = listed.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))


def densify_daily(listed: DataFrame, value: str, fill_listed: bool,
                  fill_inserted: bool = True) -> DataFrame:
    """Expand a sparse daily list to every day of its span.

    ``fill_listed`` replaces blank listed values with 0; ``fill_inserted``
    gives 0 to days that were not listed.  A repeated day is an error.
    """
    uniq = _checked_unique_days(listed.select("day", value), value)
    days = dense_days(listed)
    joined = days.join(uniq.withColumn("_listed", F.lit(True)), "day", "left")
    v = F.col(value)
    listed_flag = F.col("_listed").isNotNull()
    out = (F.when(listed_flag, F.coalesce(v, F.lit(0)) if fill_listed else v)
            .otherwise(F.lit(0) if fill_inserted else F.lit(None)))
    return joined.select("day", out.cast(listed.schema[value].dataType).alias(value))


def _with_neighbours(dense: DataFrame, flag: str) -> DataFrame:
    prev = dense.select((F.col("day") + 1).alias("day"), F.col(flag).alias("prev_" + flag))
    nxt = dense.select((F.col("day") - 1).alias("day"), F.col(flag).alias("next_" + flag))
    out = dense.join(prev, "day", "left").join(nxt, "day", "left")
    return out.select(
        "day", flag,
        F.coalesce(F.col("prev_" + flag), F.lit(0)).cast("int").alias("prev_" + flag),
        F.coalesce(F.col("next_" + flag), F.lit(0)).cast("int").alias("next_" + flag),
    )


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Dense training calendar: blanks and unlisted days are 0; neighbours 0 at the edges.

    Columns: day, holiday, prev_holiday, next_holiday.
    """
    dense = densify_daily(holidays.select("day", F.col("holiday").cast("int").alias("holiday")),
                          "holiday", fill_listed=True)
    return _with_neighbours(dense, "holiday")


def holiday_calendar_forecast(holidays: DataFrame) -> DataFrame:
    """Dense forecasting calendar: blank listed flags stay NULL, unlisted days are 0.

    Neighbour flags are 0 where the neighbour is outside the span or blank.
    """
    dense = densify_daily(holidays.select("day", F.col("holiday").cast("int").alias("holiday")),
                          "holiday", fill_listed=False)
    return _with_neighbours(dense, "holiday")


def regime_ranges_df(spark: SparkSession, regimes) -> DataFrame:
    """``(start_day, end_day, weight)`` rows from a list of tuples."""
    schema = T.StructType([
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
        T.StructField("weight", T.DoubleType()),
    ])
    return spark.createDataFrame([(s, e, float(w)) for s, e, w in regimes], schema)


def regime_by_day(ranges: DataFrame) -> DataFrame:
    """Sum of the weights of all ranges containing each day (ends inclusive).

    The range join becomes an equi-join: every range expands to its days.
    """
    days = ranges.select(
        F.explode(F.sequence("start_day", "end_day", F.expr("INTERVAL 1 DAY"))).alias("day"),
        "weight")
    return days.groupBy("day").agg(F.sum("weight").alias("regime"))


def regime_calendar(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Lockdown weight for each distinct day of ``days``; 0 outside every range."""
    weights = regime_by_day(ranges)
    out = join_dim(days.select("day").distinct(), weights, "day", "left")
    return out.select("day", F.coalesce(F.col("regime"), F.lit(0.0)).cast("double").alias("regime"))


def regime_daily(days: DataFrame, regime_days: DataFrame) -> DataFrame:
    """Daily workbook weight for each distinct day; 0 when unlisted or blank, no carry-forward."""
    weights = _checked_unique_days(regime_days.select("day", "regime"), "regime")
    out = join_dim(days.select("day").distinct(), weights, "day", "left")
    return out.select("day", F.coalesce(F.col("regime"), F.lit(0.0)).cast("double").alias("regime"))


def add_calendar(df: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """Left-join a daily calendar onto rows by day (broadcast when small)."""
    cal = calendar.withColumnRenamed("day", day_col) if day_col != "day" else calendar
    return join_dim(df, cal, day_col, "left")


def default_regimes(spark: SparkSession, spec) -> DataFrame:
    return regime_ranges_df(spark, spec.regimes)


def outage_days_df(spark: SparkSession, days) -> DataFrame:
    schema = T.StructType([T.StructField("day", T.DateType())])
    return spark.createDataFrame([(d,) for d in days], schema)


__all__ = [
    "densify_daily", "holiday_calendar", "holiday_calendar_forecast",
    "regime_ranges_df", "regime_by_day", "regime_calendar", "regime_daily",
    "add_calendar", "default_regimes", "outage_days_df",
]
