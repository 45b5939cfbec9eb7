"""Calendars, forecast features, validation and skill against reference SQL,
plus the calendar edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast.operators import calendars
from gridcast.plans import load
from gridcast.plans import training as tr

from conftest import assert_same


@pytest.mark.parametrize("mod,name", [
    (tr, "holiday_calendar"),
    (tr, "holiday_calendar_forecast"),
    (tr, "regime_calendar"),
    (tr, "regime_daily_weights"),
])
def test_matches_reference_sql(spark, duck, root, mod, name):
    assert_same(getattr(mod, name)(spark, root), duck, load(name))


def _days(spark, rows):
    return spark.createDataFrame(rows, "day date, holiday int")


D = dt.date


def test_neighbour_flags(spark):
    cal = calendars.holiday_calendar(_days(spark, [(D(2021, 1, 1), 1), (D(2021, 1, 2), 1),
                                                   (D(2021, 1, 5), 1)]))
    got = [tuple(r) for r in cal.orderBy("day").select("holiday", "prev_holiday", "next_holiday").collect()]
    assert got == [(1, 0, 1), (1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 0, 0)]


def test_blank_flag_forecast_vs_training(spark):
    rows = [(D(2021, 1, 1), 1), (D(2021, 1, 2), None), (D(2021, 1, 3), 1)]
    train = {r.day: r.holiday for r in calendars.holiday_calendar(_days(spark, rows)).collect()}
    fore = {r.day: r.holiday for r in calendars.holiday_calendar_forecast(_days(spark, rows)).collect()}
    assert train[D(2021, 1, 2)] == 0 and fore[D(2021, 1, 2)] is None


def test_repeated_day_raises(spark):
    with pytest.raises(Exception):
        calendars.holiday_calendar(_days(spark, [(D(2021, 1, 1), 1), (D(2021, 1, 1), 0)])).collect()


def test_overlapping_regimes_add(spark):
    ranges = calendars.regime_ranges_df(spark, [(D(2020, 1, 1), D(2020, 1, 3), 1.0),
                                                (D(2020, 1, 3), D(2020, 1, 4), 0.5)])
    days = spark.createDataFrame([(D(2020, 1, d),) for d in range(1, 6)], "day date")
    got = {r.day.day: r.regime for r in calendars.regime_calendar(days, ranges).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 1.5, 4: 0.5, 5: 0.0}


def test_regime_boundaries(spark):
    from gridcast.config import DEFAULT_REGIMES
    ranges = calendars.regime_ranges_df(spark, DEFAULT_REGIMES)
    days = spark.createDataFrame([(d,) for d in (D(2020, 3, 19), D(2020, 3, 20), D(2020, 5, 5),
                                                 D(2020, 5, 6), D(2020, 11, 1), D(2020, 11, 2))],
                                 "day date")
    got = [r.regime for r in calendars.regime_calendar(days, ranges).orderBy("day").collect()]
    assert got == [0.0, 1.0, 1.0, 0.8, 0.5, 0.0]
