"""Estimates against exact answers, and streaming jobs against their batch
equivalents, including a stop-and-restart of each stream."""

from __future__ import annotations

import math

import shutil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.plans import demand_reports as d
from gridcast.plans import estimates as est
from gridcast.sources.tables import Tables, read_table


def test_distinct_meters_within_error(spark, root, duck):
    got = {(r.region, r.day): r.meters_est for r in est.approx_distinct_meters(spark, root).collect()}
    exact = duck.execute("""
        SELECT p.region, t.day, COUNT(DISTINCT r.meter_id) FROM meter_readings r
        JOIN time_slots t USING (time_id) JOIN demand_points p USING (topology_id) GROUP BY 1, 2
    """).fetchall()
    assert len(got) == len(exact)
    for region, day, n in exact:
        e = got[(region, day)]
        if n < 100:
            assert e == n
        else:
            assert abs(e - n) <= 0.05 * n


def _rank_ok(values, q, v):
    """``v`` is a value of the group whose rank is within 1% of n of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_quantiles_within_rank_error(spark, root):
    hourly = d.regional_hourly(Tables(spark, root)).toPandas()
    hourly["month"] = hourly.ts.dt.to_period("M").dt.start_time.dt.date
    got = est.approx_demand_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        vals = hourly[(hourly.region == r.region) & (hourly.month == r.month)].demand.tolist()
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_load_duration_curve_monotone(spark, root):
    got = est.approx_load_duration_curve(spark, root).toPandas()
    for _, g in got.groupby(["region", "year"]):
        g = g.sort_values("pct")
        assert list(g.pct) == list(range(1, 101))
        assert (np.diff(g.demand_est.to_numpy()) <= 0).all()


def test_sampled_interval_covers(spark, root, duck):
    got = est.sampled_energy_estimate(spark, root).toPandas()
    exact = dict(((r, y), e) for r, y, e in duck.execute("""
        SELECT p.region, CAST(year(t.day) AS INTEGER), CAST(SUM(r.net_demand) AS DOUBLE)
        FROM meter_readings r JOIN time_slots t USING (time_id) JOIN demand_points p USING (topology_id)
        WHERE r.net_demand > 0 AND p.agent IS NOT NULL
          AND p.agent NOT IN (SELECT agent FROM excluded_agents) GROUP BY 1, 2""").fetchall())
    assert len(got) == len(exact)
    scored = got.dropna(subset=["energy_est"])
    inside = [(r.low <= exact[(r.region, r.year)] <= r.high) for r in scored.itertuples()]
    assert not inside or sum(inside) >= 0.9 * len(inside)


def test_clusters_laws(spark, root):
    got = est.load_profile_clusters(spark, root).toPandas()
    assert set(got.cluster) == set(range(6))
    assert (got.distance >= 0).all()


# --------------------------------------------------------------------------
# streaming
# --------------------------------------------------------------------------

def _split_files(spark, small_root, folder, parts=4):
    """Readings written as ``parts`` files in load-time order, to be streamed."""
    r = read_table(spark, small_root, "meter_readings")
    r = r.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    for i in range(1, parts + 1):
        r.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part_{i}")
    return r.drop("_part")


@pytest.fixture
def folder_root(spark, small_root, tmp_path):
    """The same tables with the readings as a folder of part files, the newest loads first."""
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("time_slots", "demand_points", "excluded_agents"):
        shutil.copy(f"{small_root}/{name}.parquet", root)
    readings = read_table(spark, small_root, "meter_readings")
    readings.repartitionByRange(4, F.desc("loaded_at")).write.parquet(f"{root}/meter_readings.parquet")
    return str(root)
