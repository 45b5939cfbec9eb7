"""The training set against an independent build with pandas, on made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pandas as pd

from gridcast.config import FEATURES
from gridcast.plans.training import build_training_set

OUTAGE = dt.date(2019, 6, 16)
DAYS = [OUTAGE + dt.timedelta(days=d) for d in (-1, 0, 1)] + [dt.date(2020, 3, 20), dt.date(2023, 1, 5)]
MEASURES = ["temp", "pressure", "wind_dir", "wind_speed", "humidity"]


def _smooth(y: np.ndarray) -> np.ndarray:
    """Value at each row of the parabola through the 11 rows around it, or nearest to it."""
    starts = np.clip(np.arange(len(y)) - 5, 0, len(y) - 11)
    return np.array([np.polyval(np.polyfit(np.arange(11), y[s:s + 11], 2), i - s) for i, s in enumerate(starts)])


def test_training_rows_equal_an_independent_build(spark):
    rng = np.random.default_rng(8)
    slots = [(i, day, f"{h + 1:02}") for i, (day, h) in enumerate((d, h) for d in DAYS for h in range(24))]
    points = [(1, "AAA", "x"), (2, "AAA", "y"), (3, "BBB", "x"), (4, "ZZZ", "x"), (5, "AAA", "heavy"), (6, "BBB", None)]
    readings = [(i, p, p, Decimal(int(v)), dt.datetime(2023, 2, 1)) for i, *_ in slots for p, *_ in points
                for v in [rng.integers(-2, 50)]]
    readings.append(readings[30])  # a repeat counts again
    obs = []
    for station in ("NORTH", "SOUTH"):
        for day in DAYS:
            for h in range(24):
                if rng.random() > 0.1:
                    ts = dt.datetime.combine(day, dt.time(h))
                    obs.append((f"{station}_{day.year}.csv", ts, *map(float, rng.normal(20, 5, 5).round(2))))
    obs.append((obs[3][0].replace(".csv", "_rev1.csv"), obs[3][1], *[v + 1 for v in obs[3][2:]]))  # a repeated hour
    holidays = [(DAYS[0], 1), (DAYS[2], None), (dt.date(2020, 12, 31), 0)]  # the last day lies outside
    table = spark.createDataFrame
    t = SimpleNamespace(
        spark=spark,
        meter_readings=table(readings, "time_id long, topology_id long, meter_id long, net_demand decimal(18,3), loaded_at timestamp"),
        time_slots=table(slots, "time_id long, day date, hour_ending string"),
        demand_points=table(points, "topology_id long, region string, agent string"),
        excluded_agents=table([("heavy", "")], "agent string, label string"),
        region_stations=table([("AAA", 1, 1, "A"), ("BBB", 2, 2, "B"), ("ZZZ", 1, None, "Z")],
                              "region string, station_id int, model_order int, forecast_code string"),
        stations=table([(1, "NOR TH"), (2, "SOUTH")], "station_id int, station_name string"),
        holidays=table([(*h, "", "fixed") for h in holidays], "day date, holiday int, description string, kind string"),
        weather_obs=table(obs, "source_file string, obs_ts timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)))
    got = build_training_set(t).toPandas()

    r = pd.DataFrame(readings, columns=["time_id", "topology_id", "meter", "v", "at"]).merge(
        pd.DataFrame(slots, columns=["time_id", "day", "he"])).merge(
        pd.DataFrame(points, columns=["topology_id", "region", "agent"]))
    r = r[(r["v"] > 0) & r["agent"].isin(["x", "y"]) & (r["region"] != "ZZZ")]
    r["ts"] = pd.to_datetime(r["day"]) + pd.to_timedelta(r["he"].astype(int), "h")
    rows = r.groupby(["region", "ts"])["v"].sum().astype(float).rename("demand").reset_index()
    flags = pd.Series(0, index=pd.date_range(DAYS[0], "2020-12-31"))
    flags[pd.Timestamp(DAYS[0])] = 1
    day = rows["ts"].dt.normalize()
    rows["holiday"], rows["prev_holiday"] = day.map(flags), day.map(flags.shift(1, fill_value=0))
    rows["next_holiday"] = day.map(flags.shift(-1, fill_value=0))
    rows["regime"] = np.where(day.between("2020-03-20", "2020-05-05"), 1.0, 0.0)
    w = pd.DataFrame(obs, columns=["file", "ts", *MEASURES])
    w["region"] = np.where(w["file"].str.startswith("NORTH"), "AAA", "BBB")
    rows = rows.dropna().merge(w.drop(columns="file"), on=["region", "ts"]).sort_values(["region", "ts", *MEASURES])
    rows[MEASURES] = rows.groupby("region")[MEASURES].transform(lambda c: _smooth(c.to_numpy()))
    rows["temp2"], rows["temp3"] = rows["temp"] ** 2, rows["temp"] ** 3
    rows["hour"], rows["weekday"], rows["month"] = rows["ts"].dt.hour, rows["ts"].dt.weekday, rows["ts"].dt.month
    rows = rows[rows["ts"].dt.date != OUTAGE]

    columns = ["region", "ts", *FEATURES, "demand"]
    assert list(got.columns) == columns and len(got) == len(rows) > 100
    assert rows.duplicated(["region", "ts"]).sum() == 1 and rows["ts"].max() < pd.Timestamp("2021-01-01")
    order = ["region", "ts", "temp"]
    got, rows = (x[columns].sort_values(order).reset_index(drop=True) for x in (got, rows))
    pd.testing.assert_frame_equal(got, rows, check_dtype=False, rtol=1e-7)
