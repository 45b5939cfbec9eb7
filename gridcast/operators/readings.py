"""Reading-level operators: versions, current values, validation.

Meter readings arrive late, repeated and corrected.  The *current* reading of
a meter-hour is the distinct row with the greatest ``loaded_at``; on a tie the
larger ``net_demand`` wins with NULL lowest (so a later NULL overrides an
earlier value).  Picking it is a ``max`` over a struct, which Spark computes
with a partial (map-side) aggregate, so duplicate-heavy meters shrink before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.runtime import join_dim

READING_COLUMNS = ("time_id", "topology_id", "meter_id", "net_demand", "loaded_at")
KEY = ("meter_id", "time_id")


def winner_struct() -> Column:
    """Ordering struct of a reading version: later load, then larger value (NULL lowest)."""
    return F.struct(F.col("loaded_at").alias("loaded_at"),
                    F.col("net_demand").alias("net_demand"),
                    F.col("topology_id").alias("topology_id"))


def _current(rows: DataFrame, *more: Column) -> DataFrame:
    agg = rows.groupBy(*KEY).agg(F.max(winner_struct()).alias("w"), *more)
    return agg.select("meter_id", "time_id",
                      F.col("w.topology_id").alias("topology_id"),
                      F.col("w.net_demand").alias("net_demand"),
                      F.col("w.loaded_at").alias("loaded_at"),
                      *agg.columns[3:])


def current_from_versions(versions: DataFrame) -> DataFrame:
    """One row per meter-hour: the winning version and the number of distinct versions.

    ``versions`` must already be distinct rows.
    """
    return _current(versions, F.count(F.lit(1)).alias("versions"))


def current_readings(readings: DataFrame) -> DataFrame:
    """Current value of every meter-hour from raw readings; repeats change nothing."""
    return _current(readings.select(*READING_COLUMNS))


def orphan_flags(readings: DataFrame, time_slots: DataFrame, points: DataFrame) -> DataFrame:
    """Readings with ``_known_time`` / ``_known_point`` flags from the two dimensions."""
    slots = time_slots.select("time_id", F.lit(True).alias("_known_time"))
    pts = points.select("topology_id", F.lit(True).alias("_known_point"))
    out = join_dim(join_dim(readings, slots, "time_id", "left"), pts, "topology_id", "left")
    return (out.withColumn("_known_time", F.coalesce("_known_time", F.lit(False)))
               .withColumn("_known_point", F.coalesce("_known_point", F.lit(False))))
