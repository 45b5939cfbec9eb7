"""Revised energy, weather-normalised energy and completed meter series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from gridcast.plans import load, meter_series
from gridcast.plans.weather_jobs import demand_temperature_correlation, temperature_band_demand

from conftest import assert_same

READINGS = "time_id long, topology_id long, meter_id long, net_demand decimal(18,3), loaded_at timestamp"
SLOTS = "time_id long, day date, hour_ending string"


class Given:
    """Made-up tables under the names that the jobs read."""

    def __init__(self, **tables):
        self.__dict__ |= tables


def _load(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name, job", [
    ("complete_meter_series", meter_series.complete_meter_series)])
def test_matches_reference_sql(spark, duck, root, name, job):
    assert_same(job(spark, root), duck, load(name))


def test_gaps_get_medians_of_measured_values(spark):
    monday = dt.date(2021, 1, 4)
    slots = [(24 * d + h, monday + dt.timedelta(days=d), f"{h:02}") for d in range(22) for h in (1, 2)]
    value = {1: 4, 25: 9, 169: None, 337: 8, 505: 100, 2: -3, 506: 0}  # hour 1 on four Mondays and a Tuesday
    rows = [(i, 7, 1, None if v is None else Decimal(v), _load(30)) for i, v in value.items()]
    rows += [(169, 7, 1, Decimal(5), _load(29)), (193, 7, 2, None, _load(30)), (999, 7, 1, Decimal(1), _load(30))]
    got = {(r[0], r[1]): (r["net_demand"], r["estimated"]) for r in meter_series.complete_series(
        spark.createDataFrame(rows, READINGS), spark.createDataFrame(slots, SLOTS)).collect()}
    assert got == {(1, 1): (4, False), (1, 2): (-3, False), (1, 25): (9, False), (1, 169): (8, True),
                   (1, 193): (9, True), (1, 337): (8, False), (1, 505): (100, False), (1, 506): (0, False),
                   (2, 193): (None, True)}


def test_temperature_reports_cover_regions_without_a_model(spark, root, duck):
    both = duck.execute("""SELECT DISTINCT rs.region FROM region_stations rs JOIN demand_points USING (region)
                           JOIN meter_readings USING (topology_id) WHERE model_order IS NULL""").fetchall()
    assert both
    for job in (temperature_band_demand, demand_temperature_correlation):
        assert {r[0] for r in both} & {r["region"] for r in job(spark, root).select("region").distinct().collect()}
