"""Approximate and sampled estimates, and load-profile clustering.

* Distinct meters use HyperLogLog sketches (``hll_sketch_agg``), which are
  mergeable: per-day sketches can be stored and unioned into any rollup.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary with a
  rank error of ``1 / accuracy``), computed as partial aggregates.
* The sampled energy estimate keeps meters whose hashed id falls in 1 of 100
  buckets - the same meters in every run - and gives a Horvitz-Thompson
  estimate with a normal-approximation 95% interval over sampled meters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timecols import month_start, year_of
from gridcast.operators import demand
from gridcast.plans.demand_reports import regional_hourly
from gridcast.runtime import join_dim
from gridcast.sources.tables import Tables

QUANTILE_ACCURACY = 10_000


def approx_distinct_meters(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reporting meters per region and day (HLL, ~0.8% error)."""
    t = Tables(spark, root)
    rows = demand.readings_with_dims(t.meter_readings, t.time_slots.select("time_id", "day"),
                                     t.demand_points.select("topology_id", "region"),
                                     columns=("time_id", "topology_id", "meter_id"))
    agg = rows.groupBy("region", "day").agg(F.hll_sketch_agg("meter_id", lg_k).alias("s"))
    return agg.select("region", "day", F.hll_sketch_estimate("s").cast("long").alias("meters_est"))


def approx_demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 50th, 95th and 99th percentiles of hourly demand per region and month."""
    hourly = regional_hourly(Tables(spark, root))
    q = F.percentile_approx("demand", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = hourly.groupBy("region", month_start("ts").alias("month")).agg(q.alias("q"))
    return agg.select("region", "month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def approx_load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Demand exceeded during each percent of a region-year's hours (estimated)."""
    hourly = regional_hourly(Tables(spark, root))
    levels = [1 - p / 100 for p in range(1, 101)]
    agg = hourly.groupBy("region", year_of("ts").alias("year")).agg(
        F.percentile_approx("demand", levels, QUANTILE_ACCURACY).alias("q"))
    return agg.select("region", "year", F.posexplode("q").alias("i", "demand_est")).select(
        "region", "year", (F.col("i") + 1).cast("int").alias("pct"), "demand_est")


def sampled_energy_estimate(spark: SparkSession, root: str, rate: int = 100,
                            z: float = 1.959964) -> DataFrame:
    """Yearly regional energy from a reproducible 1-in-``rate`` sample of meters.

    Meter ``m`` is sampled when ``xxhash64(m) mod rate == 0``.  With inclusion
    probability ``p = 1/rate`` the estimate is ``sum(y_m) / p`` over sampled
    meters and its variance ``sum((1 - p) / p^2 * y_m^2)``; the interval is
    the estimate +/- ``z`` standard errors, its lower end no less than the
    sampled energy itself.  Region-years without a sampled meter get NULLs.
    """
    t = Tables(spark, root)
    p = 1.0 / rate
    pts = demand.eligible_points(t.demand_points, t.excluded_agents).select("topology_id", "region")
    slots = t.time_slots.select("time_id", "day")
    fact = t.meter_readings.select("time_id", "topology_id", "meter_id", "net_demand").filter(
        F.col("net_demand") > 0)
    rows = join_dim(join_dim(fact, slots, "time_id"), pts, "topology_id")
    rows = rows.withColumns({"year": F.year("day").cast("int"),
                             "_in": F.pmod(F.xxhash64("meter_id"), F.lit(rate)) == 0})
    groups = rows.groupBy("region", "year").agg(F.count(F.lit(1)).alias("_n"))
    per_meter = rows.filter("_in").groupBy("region", "year", "meter_id").agg(
        F.sum("net_demand").cast("double").alias("y"))
    est = per_meter.groupBy("region", "year").agg(
        F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("s2"))
    out = groups.join(est, ["region", "year"], "left")
    e = F.col("s") / p
    se = F.sqrt(F.col("s2") * (1 - p) / (p * p))
    return out.select("region", "year", e.alias("energy_est"),
                      F.greatest(e - z * se, F.col("s")).alias("low"), (e + z * se).alias("high"))


def load_profile_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster meters by the shape of their weekly load profile (k-means, k = 6).

    A meter's profile is its mean non-NULL net demand per weekday and hour
    ending (168 cells; a cell without readings counts as 0), divided by the
    mean absolute value of the profile.  Meters with fewer than 168 readings
    or an all-zero profile are left out.
    """
    t = Tables(spark, root)
    slots = t.time_slots.select("time_id", "day", F.col("hour_ending").cast("int").alias("he"))
    rows = join_dim(t.meter_readings.select("meter_id", "time_id", "net_demand").filter(
        F.col("net_demand").isNotNull()), slots, "time_id")
    cell = (F.weekday("day") * 24 + F.col("he") - 1).cast("int")
    cells = rows.groupBy("meter_id", cell.alias("cell")).agg(
        F.avg(F.col("net_demand").cast("double")).alias("v"), F.count(F.lit(1)).alias("c"))
    prof = cells.groupBy("meter_id").agg(
        F.sum("c").alias("readings"),
        F.map_from_entries(F.collect_list(F.struct("cell", "v"))).alias("m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    prof = prof.filter(F.col("readings") >= 168).withColumn("p", vec)
    scale = F.aggregate(F.col("p"), F.lit(0.0), lambda acc, x: acc + F.abs(x)) / 168
    prof = prof.withColumn("_s", scale).filter(F.col("_s") > 0)
    prof = prof.withColumn("features", array_to_vector(F.transform("p", lambda x: x / F.col("_s"))))
    prof = prof.select("meter_id", "features").cache()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster",
                   maxIter=100, tol=1e-9).fit(prof)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre_arr = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    pred = model.transform(prof).withColumn("_f", vector_to_array("features"))
    own = F.element_at(centre_arr, F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with("_f", own, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, x: acc + x)
    return pred.select("meter_id", F.col("cluster").cast("int"), F.sqrt(sq).alias("distance"))


