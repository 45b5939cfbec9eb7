"""Regional demand jobs: the hourly series and the reports built on it.

Every job here starts from the hourly regional demand aggregate
(:func:`gridcast.operators.demand.hourly_demand`).  That aggregate is small
(regions x hours) whatever the size of the fact, so the reports after it are
cheap; the cost of each job is the single fact scan and its partial
aggregation.  Comparisons with earlier hours (ramps, last week, four weeks
back, a year back) are equi-joins on shifted timestamps rather than
per-region windows, so no region's history has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_SPEC, ForecastSpec
from gridcast.functions.timecols import month_start, weekday0, year_of
from gridcast.operators import calendars, demand
from gridcast.operators.series import epoch_hours, sequence_numbers, top_k
from gridcast.runtime import cut_lineage, join_dim
from gridcast.sources.tables import Tables


# --------------------------------------------------------------------------
# the hourly series
# --------------------------------------------------------------------------

def regional_hourly(t: Tables, start_day=None) -> DataFrame:
    """Hourly regional demand (positive readings, excluded agents left out)."""
    return demand.hourly_demand(t.meter_readings, t.time_slots, t.demand_points,
                                t.excluded_agents, start_day=start_day)


def hourly_once(t: Tables, start_day=None) -> DataFrame:
    """Hourly regional demand materialised once, for jobs that read it twice or more.

    Jobs comparing an hour with earlier hours join the series to itself, and
    numbering reads it twice; without this each reference would scan and
    aggregate the whole readings fact again.  The series is regions x hours,
    small whatever the size of the readings.
    """
    return cut_lineage(regional_hourly(t, start_day))


def hourly_regional_demand(spark: SparkSession, root: str,
                           spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Hourly demand per region over the history window ending at ``spec.as_of``.

    Columns: region, ts, day, hour, demand.
    """
    return regional_hourly(Tables(spark, root), spec.history_start)


def ordered_region_series(spark: SparkSession, root: str,
                          spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Hourly demand rows numbered 1.. per region in time order (``seq``)."""
    hourly = hourly_once(Tables(spark, root), spec.history_start)
    numbered = sequence_numbers(hourly, ["region"], ["ts"], bucket=F.col("day"))
    return numbered.select("region", "ts", (F.col("seq") + 1).alias("seq"), "demand")


# --------------------------------------------------------------------------
# energy and peaks
# --------------------------------------------------------------------------

def daily_regional_energy(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy (MWh), reported hours and peak per region over all history."""
    hourly = regional_hourly(Tables(spark, root))
    return hourly.groupBy("region", "day").agg(
        F.sum("demand").alias("energy"),
        F.count(F.lit(1)).alias("hours"),
        F.max("demand").alias("peak"),
    )


def monthly_energy(hourly: DataFrame) -> DataFrame:
    agg = hourly.groupBy("region", month_start("ts").alias("month")).agg(
        F.sum("demand").alias("energy"), F.count(F.lit(1)).alias("hours"))
    return agg.withColumn("avg_demand", F.col("energy") / F.col("hours"))


def monthly_regional_energy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy, reported hours and average hourly demand per region."""
    return monthly_energy(regional_hourly(Tables(spark, root)))


def daily_peak_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each region's daily peak hour and value (earliest hour on ties)."""
    hourly = regional_hourly(Tables(spark, root))
    best = hourly.groupBy("region", "day").agg(
        F.min(F.struct(-F.col("demand"), F.col("ts"))).alias("b"))
    return best.select(
        "region", "day",
        F.col("b.ts").alias("peak_ts"),
        F.hour("b.ts").cast("int").alias("peak_hour"),
        (-F.col("b.col1")).alias("peak"),
    )


def monthly_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Average over peak hourly demand per region and month."""
    hourly = regional_hourly(Tables(spark, root))
    agg = hourly.groupBy("region", month_start("ts").alias("month")).agg(
        F.avg("demand").alias("avg_demand"), F.max("demand").alias("peak"))
    return agg.withColumn("load_factor", F.try_divide("avg_demand", "peak"))


def year_over_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy and average demand against the same month a year earlier."""
    monthly = monthly_energy(hourly_once(Tables(spark, root)))
    prior = monthly.select(
        "region",
        F.add_months("month", 12).alias("month"),
        F.col("energy").alias("prior_energy"),
        F.col("avg_demand").alias("prior_avg"),
    )
    joined = monthly.join(prior, ["region", "month"], "inner")
    return joined.select(
        "region", "month", "energy", "prior_energy",
        (F.try_divide("avg_demand", "prior_avg") - 1).alias("growth"),
    )


# --------------------------------------------------------------------------
# calendar profiles
# --------------------------------------------------------------------------

def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand by weekday and hour, split by holiday / non-holiday days."""
    t = Tables(spark, root)
    hourly = regional_hourly(t)
    cal = calendars.holiday_calendar(t.holidays).select("day", "holiday")
    rows = calendars.add_calendar(hourly, cal)
    rows = rows.withColumn("is_holiday", F.coalesce(F.col("holiday") == 1, F.lit(False)))
    return rows.groupBy(
        "region", weekday0("ts").alias("weekday"), F.col("hour"), "is_holiday"
    ).agg(F.avg("demand").alias("avg_demand"), F.count(F.lit(1)).alias("hours"))


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Holiday over working-weekday mean demand per region and hour of day."""
    t = Tables(spark, root)
    hourly = regional_hourly(t)
    cal = calendars.holiday_calendar(t.holidays).select("day", "holiday")
    rows = join_dim(hourly, cal, "day", "inner")
    wd = weekday0("ts")
    kind = (F.when(F.col("holiday") == 1, F.lit("h"))
             .when((F.col("holiday") == 0) & (wd <= 4), F.lit("w")))
    agg = rows.groupBy("region", "hour").agg(
        F.avg(F.when(kind == "h", F.col("demand"))).alias("holiday_avg"),
        F.avg(F.when(kind == "w", F.col("demand"))).alias("working_avg"),
    )
    agg = agg.filter(F.col("holiday_avg").isNotNull() & F.col("working_avg").isNotNull())
    return agg.withColumn("ratio", F.try_divide("holiday_avg", "working_avg"))


def regime_effect(spark: SparkSession, root: str,
                  spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean demand at each lockdown weight against the same weeks a year before.

    ``avg_before`` uses rows whose day plus 364 days (same weekday) carries the
    weight.
    """
    t = Tables(spark, root)
    hourly = hourly_once(t)
    cal = calendars.regime_calendar(t.time_slots, calendars.default_regimes(spark, spec))
    cal = cal.filter(F.col("regime") > 0)
    during = join_dim(hourly, cal, "day", "inner").groupBy("region", "regime").agg(
        F.avg("demand").alias("avg_during"))
    shifted = hourly.withColumn("day", F.date_add("day", 364))
    before = join_dim(shifted, cal, "day", "inner").groupBy("region", "regime").agg(
        F.avg("demand").alias("avg_before"))
    out = during.join(before, ["region", "regime"], "inner")
    return out.withColumn("change", F.try_divide("avg_during", "avg_before") - 1)


# --------------------------------------------------------------------------
# time-shifted comparisons
# --------------------------------------------------------------------------

def _shifted(hourly: DataFrame, hours: int, name: str) -> DataFrame:
    """Rows re-keyed ``hours`` later, carrying their demand as ``name``."""
    return hourly.select("region",
                         F.timestamp_add("HOUR", F.lit(hours), F.col("ts")).alias("ts"),
                         F.col("demand").alias(name))


def rolling_week_demand(spark: SparkSession, root: str) -> DataFrame:
    """Hourly demand with its trailing 168-hour mean over the hours present.

    The frame is ``(ts - 168h, ts]`` by time.  The window runs per region and
    calendar year; each year also receives the last week of the year before as
    read-only context, so the frame is complete without holding a region's
    whole history in one task.
    """
    hourly = hourly_once(Tables(spark, root)).select("region", "ts", "demand")
    eh = epoch_hours("ts")
    base = hourly.withColumn("_h", eh).withColumn("_blk", year_of("ts"))
    own = base.withColumn("_ctx", F.lit(False))
    # rows in the final 167 hours of a year also serve as context for the next
    nxt_start = F.make_timestamp_ntz(F.col("_blk") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ctx = (base.filter(F.col("ts") > F.timestamp_add("HOUR", F.lit(-168), nxt_start))
               .withColumn("_blk", F.col("_blk") + 1).withColumn("_ctx", F.lit(True)))
    rows = own.unionByName(ctx)
    w = Window.partitionBy("region", "_blk").orderBy("_h").rangeBetween(-167, 0)
    out = rows.select(
        "region", "ts", "demand", "_ctx",
        F.avg("demand").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).alias("hours_7d"),
    )
    return out.filter(~F.col("_ctx")).drop("_ctx")


def daily_max_ramp(spark: SparkSession, root: str) -> DataFrame:
    """Steepest hour-to-hour rise and fall per region and day."""
    hourly = hourly_once(Tables(spark, root))
    prev = _shifted(hourly, 1, "prev_demand")
    ramps = hourly.join(prev, ["region", "ts"], "inner").select(
        "region", "ts", "day", (F.col("demand") - F.col("prev_demand")).alias("ramp"))
    agg = ramps.groupBy("region", "day").agg(
        F.max("ramp").alias("max_up"),
        F.min("ramp").alias("max_down"),
        F.min(F.struct(-F.col("ramp"), F.col("ts"))).alias("_u"),
    )
    return agg.select("region", "day", "max_up", "max_down", F.col("_u.ts").alias("up_ts"))


def demand_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Hours whose demand is more than ``threshold`` sample deviations from the
    same hour of the week over the previous four weeks (at least 3 present)."""
    hourly = hourly_once(Tables(spark, root)).select("region", "ts", "demand")
    refs = hourly.select(
        "region",
        F.explode(F.array(*[F.timestamp_add("HOUR", F.lit(168 * k), F.col("ts"))
                            for k in range(1, 5)])).alias("ts"),
        F.col("demand").alias("ref"))
    stats = refs.groupBy("region", "ts").agg(
        F.count("ref").alias("n"), F.avg("ref").alias("baseline"),
        F.stddev_samp("ref").alias("sd"))
    joined = hourly.join(stats.filter(F.col("n") >= 3), ["region", "ts"], "inner")
    z = F.when(F.col("sd") != 0, (F.col("demand") - F.col("baseline")) / F.col("sd"))
    out = joined.select("region", "ts", "demand", "baseline", z.alias("z"))
    return out.filter(F.abs(F.col("z")) > threshold)


def seasonal_naive_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the same-hour-last-week forecast per region and year."""
    hourly = hourly_once(Tables(spark, root))
    last_week = _shifted(hourly, 168, "baseline")
    joined = hourly.join(last_week, ["region", "ts"], "inner")
    err = F.col("demand") - F.col("baseline")
    return joined.groupBy("region", year_of("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.try_divide(F.abs(err), F.col("demand"))).alias("mape"),
    )


# --------------------------------------------------------------------------
# excluded load
# --------------------------------------------------------------------------

def excluded_agent_demand(spark: SparkSession, root: str) -> DataFrame:
    """Hourly positive demand of the excluded heavy-industry agents per region."""
    t = Tables(spark, root)
    pts = demand.excluded_points(t.demand_points, t.excluded_agents)
    hourly = demand.hourly_demand(t.meter_readings, t.time_slots, pts, None,
                                  group_extra=("agent", "label"))
    return hourly.select("region", "agent", "label", "ts", "demand")


# --------------------------------------------------------------------------
# demand points
# --------------------------------------------------------------------------

def _point_rows(t: Tables) -> DataFrame:
    pts = t.demand_points.select("topology_id", "region", "agent")
    slots = t.time_slots.select("time_id", "day")
    return demand.readings_with_dims(t.meter_readings, slots, pts)


def top_points_by_energy(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` demand points with the most positive energy in each region."""
    t = Tables(spark, root)
    rows = _point_rows(t).filter(F.col("net_demand") > 0)
    energy = rows.groupBy("topology_id", "region", "agent").agg(
        F.sum("net_demand").cast("double").alias("energy"))
    ranked = top_k(energy, ["region"], [F.col("energy").desc(), F.col("topology_id").asc()], k,
                   salt_col="topology_id")
    return ranked.select("region", "rank", "topology_id", "agent", "energy")


def agent_energy_share(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's share of its region's positive energy per year (NULL agent grouped)."""
    t = Tables(spark, root)
    rows = _point_rows(t).filter(F.col("net_demand") > 0)
    per_agent = rows.groupBy("region", F.year("day").cast("int").alias("year"), "agent").agg(
        F.sum("net_demand").alias("e"))
    totals = per_agent.groupBy("region", "year").agg(F.sum("e").alias("total"))
    out = per_agent.join(totals, ["region", "year"], "inner")
    return out.select(
        "region", "year", "agent",
        F.col("e").cast("double").alias("energy"),
        (F.col("e").cast("double") / F.col("total").cast("double")).alias("share"),
    )


def net_generation_points(spark: SparkSession, root: str) -> DataFrame:
    """Demand points with negative net readings: how often and how much they export."""
    t = Tables(spark, root)
    rows = _point_rows(t).filter(F.col("net_demand").isNotNull())
    neg = F.col("net_demand") < 0
    agg = rows.groupBy("topology_id", "region", "agent").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(neg, 1)).alias("negative_hours"),
        F.sum(F.when(neg, F.col("net_demand"))).alias("neg_sum"),
    )
    agg = agg.filter(F.col("negative_hours") > 0)
    return agg.select(
        "topology_id", "region", "agent", "hours", "negative_hours",
        (F.col("negative_hours") / F.col("hours")).alias("negative_share"),
        (-F.col("neg_sum")).cast("double").alias("exported"),
    )


def meters_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Reporting meters, points and readings per region and month."""
    t = Tables(spark, root)
    rows = _point_rows(t)
    return rows.groupBy("region", month_start("day").alias("month")).agg(
        F.countDistinct("meter_id").alias("meters"),
        F.countDistinct("topology_id").alias("points"),
        F.count(F.lit(1)).alias("rows"),
    )
