"""Hourly regional demand from the metering star schema.

The fact (``meter_readings``) is the only input that grows with the data.  The
plan therefore:

* filters the two dimensions first (history window on ``time_slots``, agent
  exclusion on ``demand_points``) so the fact join drops rows early;
* turns the history window into a ``time_id`` range that is pushed into the
  Parquet scan of the fact (row-group pruning), the join keeping it exact;
* joins the fact to both dimensions map-side when they are small enough to
  broadcast (checked by :func:`gridcast.runtime.join_dim`), so the only
  shuffle is the aggregation, whose partial (map-side) step collapses every hot
  demand point to one row per region-hour per task before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timecols import hour_ending_ts, ts_day, ts_hour
from gridcast.runtime import BROADCAST_MAX_ROWS, join_dim, row_bound_ok


def history_slots(time_slots: DataFrame, start_day: dt.date | None) -> DataFrame:
    """Time dimension rows from ``start_day`` on (no upper bound); all when None."""
    slots = time_slots.select("time_id", "day", "hour_ending")
    if start_day is not None:
        slots = slots.filter(F.col("day") >= F.lit(start_day))
    return slots


def eligible_points(points: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Demand points with a non-NULL agent that is not in ``excluded``.

    Matches ``agent NOT IN (...)`` in SQL, which also drops NULL agents.
    """
    pts = points.select("topology_id", "region", "agent").filter(F.col("agent").isNotNull())
    if excluded is not None:
        pts = join_dim(pts, excluded.select("agent").distinct(), "agent", "left_anti")
    return pts


def excluded_points(points: DataFrame, excluded: DataFrame) -> DataFrame:
    """Demand points whose agent is one of ``excluded`` (exact match), with its label."""
    return join_dim(points.select("topology_id", "region", "agent"),
                    excluded.select("agent", "label"), "agent", "inner")


def restrict_time_range(readings: DataFrame, slots: DataFrame) -> DataFrame:
    """Add a ``time_id BETWEEN lo AND hi`` filter taken from the (small) slots.

    The bound is a superset of the slots' ids; the later join keeps the result
    exact.  Its purpose is to let the fact scan skip row groups.
    """
    lo, hi = slots.agg(F.min("time_id"), F.max("time_id")).first()
    if lo is None:
        return readings.limit(0)
    return readings.filter(F.col("time_id").between(lo, hi))


def readings_with_dims(readings: DataFrame, slots: DataFrame, points: DataFrame,
                       columns=("time_id", "topology_id", "meter_id", "net_demand")) -> DataFrame:
    """Inner-join fact rows to the time and topology dimensions."""
    fact = readings.select(*columns)
    return join_dim(join_dim(fact, slots, "time_id"), points, "topology_id")


def hourly_demand(readings: DataFrame, time_slots: DataFrame, points: DataFrame,
                  excluded: DataFrame | None, start_day: dt.date | None = None,
                  positive_only: bool = True, group_extra=()) -> DataFrame:
    """Sum net demand per region and hour.

    Rows: one per ``(region, *group_extra, ts)`` with at least one kept reading.
    ``ts`` is the hour-ending timestamp (hour 24 is 00:00 of the next day) and
    ``day``/``hour`` are those of ``ts``.  ``demand`` is the exact decimal sum
    given as DOUBLE.
    """
    slots = history_slots(time_slots, start_day)
    pts = eligible_points(points, excluded) if excluded is not None else points
    pts = pts.select("topology_id", "region", *group_extra)
    fact = readings.select("time_id", "topology_id", "net_demand")
    if positive_only:
        fact = fact.filter(F.col("net_demand") > 0)
    if start_day is not None:
        fact = restrict_time_range(fact, slots)
    if not row_bound_ok(pts, BROADCAST_MAX_ROWS):
        # Too many points to broadcast: pre-aggregate the fact to one row per
        # point and hour (map-side combine) before the shuffle join.
        fact = fact.groupBy("topology_id", "time_id").agg(
            F.sum("net_demand").alias("net_demand"))
    joined = join_dim(join_dim(fact, slots, "time_id"), pts, "topology_id")
    agg = joined.groupBy("region", *group_extra, "day", "hour_ending").agg(
        F.sum("net_demand").alias("demand_dec"))
    ts = hour_ending_ts(F.col("day"), F.col("hour_ending"))
    return agg.select(
        "region", *group_extra,
        ts.alias("ts"),
        ts_day(ts).alias("day"),
        ts_hour(ts).alias("hour"),
        F.col("demand_dec").cast("double").alias("demand"),
    )
