"""Corrected forecast weather and feature skew against direct computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridcast.config import FEATURES
from gridcast.plans import forecast_weather as w
from gridcast.plans import load, training

from conftest import assert_same

FORECAST = "run_date date, region string, ts timestamp_ntz, temp double, pressure double, wind_dir double, " \
           "wind_speed double, humidity double"
OBSERVED = "region string, ts timestamp_ntz, temp double, pressure double, wind_speed double, humidity double"


def test_correction_matches_reference_sql(spark, duck, root):
    assert_same(w.forecast_weather_correction(spark, root), duck, load("forecast_weather_correction"), rel=1e-5)


def _corrected(spark, later: float) -> list[tuple]:
    first = dt.datetime(2021, 11, 1)
    hour = lambda d, h: first + dt.timedelta(days=d, hours=h)
    forecasts = [(hour(d, 0).date(), "A", hour(d, h), 10.0 + h + d, 1000.0, 5.0, None if h == 2 else 3.0, 50.0 + h)
                 for d in range(4) for h in range(1, 49)]
    observed = [("A", hour(0, h), (2.0 * h if h < 48 else later), 999.9, 4.0, 40.0 + h) for h in range(1, 120)]
    observed += [("A", hour(0, 5), 999.9, 1001.0, None, None)]  # made-up repeated hour with a sentinel
    rows = w.correct_weather(spark.createDataFrame(forecasts, FORECAST), spark.createDataFrame(observed, OBSERVED))
    return sorted(tuple(r) for r in rows.collect() if r["run_date"] <= dt.date(2021, 11, 3)), forecasts, observed


def test_each_run_is_fitted_to_what_it_can_know(spark):
    got, forecasts, observed = _corrected(spark, 90.0)
    assert got == _corrected(spark, -500.0)[0]  # nothing from the last run's date on matters
    known = {ts: temp for _, ts, temp, *_ in observed if temp != 999.9}
    for run, _, ts, temp, pressure, wind_dir, wind_speed, _ in got:
        pairs = [(f[3], known[f[2]]) for f in forecasts
                 if f[0] < run and f[2] < dt.datetime.combine(run, dt.time()) and f[2] in known]
        own = next(f for f in forecasts if f[0] == run and f[2] == ts)
        want = np.polyval(np.polyfit(*zip(*pairs), 1), own[3]) if pairs else own[3]
        assert temp == pytest.approx(want, rel=1e-9)
        assert (pressure, wind_dir, wind_speed) == (1000.0, 5.0, own[6])  # one distinct forecast: no fit


def _distance(a: np.ndarray, b: np.ndarray) -> float:
    points = np.union1d(a, b)
    share = lambda x: np.searchsorted(np.sort(x), points, "right") / len(x)
    return np.abs(share(a) - share(b)).max()


def test_skew_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    old = pd.DataFrame({"region": "A", "near": rng.normal(0, 3, 500).round(1), "apart": rng.uniform(-2, 0, 500),
                        "same": np.tile([1.0, 2.0], 250), "gone": 1.0})
    new = pd.DataFrame({"region": "A", "near": rng.normal(1, 3, 80).round(1), "apart": rng.uniform(1, 2, 80),
                        "same": np.tile([2.0, 1.0], 40), "gone": 1.0})
    rows = lambda df, last: spark.createDataFrame(
        [(*r[:-1], last) for r in df.itertuples(index=False)], "region string, near double, apart double, same double, gone double")
    regions = spark.createDataFrame([("A",), ("B",)], "region string")
    got = {(r["region"], r["feature"]): r for r in w.feature_skew(
        rows(old, 1.0), rows(new, None), regions, ("near", "apart", "same", "gone")).collect()}
    assert len(got) == 8
    assert got["A", "near"]["distance"] == pytest.approx(_distance(old["near"].to_numpy(), new["near"].to_numpy()))
    assert got["A", "near"]["forecast_mean"] == pytest.approx(new["near"].mean())
    assert (got["A", "apart"]["distance"], got["A", "same"]["distance"]) == (1, 0)
    assert tuple(got["A", "gone"])[2:] == (500, 0, 80, 1.0, None, None)
    assert tuple(got["B", "near"])[2:] == (0, 0, 0, None, None, None)


def test_skew_of_stored_features(spark, root):
    got = w.forecast_feature_skew(spark, root).toPandas().set_index(["region", "feature"])
    train = training.training_set(spark, root).toPandas()
    assert len(got) == 9 * len(FEATURES)
    assert got["distance"].dropna().between(0, 1).all()
    region = train["region"].iloc[0]
    own = train[(train["region"] == region) & train["month"].isin([11, 12, 1])]
    assert got.loc[(region, "temp"), "train_rows"] == own["temp"].notna().sum()
    assert got.loc[(region, "hour"), "train_mean"] == pytest.approx(own["hour"].mean())
