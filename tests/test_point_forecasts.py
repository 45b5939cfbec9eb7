"""Demand points' shares of regional forecasts against sums over each run's year."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast.plans import point_forecasts as p
from gridcast.sources.tables import Tables

RUNS = [dt.date(2021, 11, 1), dt.date(2021, 11, 2), dt.date(2021, 12, 31)]


def test_shares_equal_sums_over_the_year_before(spark, root, duck):
    got = {tuple(r)[:4]: r["share"] for r in p.point_shares(Tables(spark, root), RUNS).collect()}
    want = duck.execute("""
        WITH r AS (
          SELECT p.region, m.topology_id, m.net_demand,
                 CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts
          FROM meter_readings m JOIN time_slots t USING (time_id) JOIN demand_points p USING (topology_id)
          WHERE net_demand > 0 AND agent IS NOT NULL AND agent NOT IN (SELECT agent FROM excluded_agents)),
        s AS (
          SELECT run, region, CAST(hour(ts) AS INTEGER) AS h, topology_id, SUM(net_demand) AS load
          FROM r JOIN (VALUES (DATE '2021-11-01'), (DATE '2021-11-02'), (DATE '2021-12-31')) d(run)
            ON ts >= CAST(run - 365 AS TIMESTAMP) AND ts < CAST(run AS TIMESTAMP)
          GROUP BY 1, 2, 3, 4)
        SELECT run, region, h, topology_id, CAST(load AS DOUBLE) / SUM(CAST(load AS DOUBLE)) OVER (PARTITION BY run, region, h)
        FROM s""").fetchall()
    assert len(got) == len(want) > 0
    assert all(got[tuple(r[:4])] == pytest.approx(r[4], rel=1e-9) for r in want)


def test_forecasts_are_split_whole(spark):
    ts = dt.datetime(2021, 11, 1, 5)
    forecasts = spark.createDataFrame([(RUNS[0], "A", ts, 90.0), (RUNS[0], "B", ts, None), (RUNS[0], "C", ts, 5.0)],
                                      "run_date date, region string, ts timestamp_ntz, forecast double")
    shares = spark.createDataFrame(
        [(RUNS[0], "A", 5, 1, 0.25), (RUNS[0], "A", 5, 2, 0.75), (RUNS[0], "A", 6, 3, 1.0), (RUNS[0], "B", 5, 4, 1.0)],
        "run_date date, region string, hour int, topology_id long, share double")
    got = sorted(tuple(r)[1:] for r in p.split_forecasts(forecasts, shares).collect())
    assert got == [(1, ts, "A", 0.25, 22.5), (2, ts, "A", 0.75, 67.5), (4, ts, "B", 1.0, None)]


def test_no_runs_no_shares(spark, root):
    assert p.point_shares(Tables(spark, root), []).count() == 0
