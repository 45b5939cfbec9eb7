"""Readings, meter and point jobs against their reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcast.plans import load
from gridcast.plans import readings_jobs as r
from gridcast.runtime import deal_out
from gridcast.sources.current_table import CurrentReadingsTable
from gridcast.sources.readings_ingest import read_quarantine

from conftest import assert_same


@pytest.mark.parametrize("name", [
    "readings_upsert",
    "readings_ingest",
    "ingest_audit_by_load_day",
    "duplicate_readings_report",
    "orphan_readings",
    "late_arrival_profile",
    "meter_coverage_gaps",
    "meter_zero_runs",
    "stale_meters",
    "meter_reading_spikes",
    "region_hour_completeness",
    "point_hourly_demand",
    "corrected_regional_demand",
    "point_name_cleanup",
])
def test_matches_reference_sql(spark, duck, root, name):
    assert_same(getattr(r, name)(spark, root), duck, load(name))


def test_ingest_splits_every_row_once(spark, root, tmp_path):
    from gridcast.sources.tables import read_table
    out = str(tmp_path / "ingest")
    clean = r.readings_ingest(spark, root, output_path=out)
    quarantined = read_quarantine(spark, out)
    total = read_table(spark, root, "meter_readings").count()
    assert clean.count() + quarantined.count() == total
    reasons = {row.reason for row in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_demand", "unknown_time", "unknown_point"}


def test_upsert_batches_in_any_order_and_twice(spark, small_root, tmp_path):
    from gridcast.sources.tables import read_table
    readings = read_table(spark, small_root, "meter_readings")
    one = CurrentReadingsTable(spark, str(tmp_path / "one"))
    one.merge(readings)
    expected = sorted(map(tuple, one.read().collect()))

    parts = [readings.filter(F.pmod(F.xxhash64("meter_id", "loaded_at"), F.lit(3)) == i)
             for i in range(3)]
    many = CurrentReadingsTable(spark, str(tmp_path / "many"))
    for i in (2, 0, 1):
        many.merge(parts[i])
    many.merge(parts[0])  # the same batch again changes nothing
    assert sorted(map(tuple, many.read().collect())) == expected


def test_clean_name_rules(spark):
    df = spark.createDataFrame([("  planta   Añelo\tnodo ",), ("PLANTA AÑELO NODO",)], "n string")
    got = {row.c for row in df.select(r.clean_point_name("n").alias("c")).collect()}
    assert got == {"PLANTA AÑELO NODO"}


def test_spikes_on_built_rows(spark, tmp_path):
    # Made-up readings: meter 1 has one x50 reading and one x40 negative
    # reading; meter 2 is all zeros (no typical size); meter 3 has a NULL.
    import datetime as dt
    import os
    from decimal import Decimal

    from gridcast.sources.tables import SCHEMAS

    loaded = dt.datetime(2020, 1, 5)
    vals = {1: [1.0, 2.0, 2.0, 2.0, 100.0, -80.0, 0.0], 2: [0.0, 0.0, 0.0], 3: [None, 5.0, 5.0]}
    rows = []
    for meter, vs in vals.items():
        for i, v in enumerate(vs):
            rows.append((i + 1, 10, meter, None if v is None else f"{v:.3f}", loaded))
    rows.append((5, 10, 1, "100.000", loaded))  # exact repeat counts once
    folder = str(tmp_path)
    readings = spark.createDataFrame(
        [(a, b, c, None if d is None else Decimal(d), e) for a, b, c, d, e in rows],
        SCHEMAS["meter_readings"])
    readings.write.parquet(os.path.join(folder, "meter_readings.parquet"))
    slots = spark.createDataFrame([(i, dt.date(2020, 1, 1), f"{i:02d}") for i in range(1, 7)],
                                  SCHEMAS["time_slots"])
    slots.write.parquet(os.path.join(folder, "time_slots.parquet"))
    got = sorted((x.meter_id, x.time_id, x.net_demand, x.ratio, x.ts is None)
                 for x in r.meter_reading_spikes(spark, folder).collect())
    # meter 1: median of |1, 2, 2, 2, 100, 80| = 2 -> 100 (x50) and -80 (x40) flagged;
    # time_id 7 has no time slot, so its ts is NULL (it is 0.0 and not flagged).
    assert got == [(1, 5, 100.0, 50.0, False), (1, 6, -80.0, 40.0, False)]


def test_parts_follow_the_number_of_rows(spark):
    rows = spark.range(1000).withColumnRenamed("id", "meter_id")
    assert deal_out(rows, "meter_id", rows_per_task=10).rdd.getNumPartitions() == 100
    assert deal_out(rows, "meter_id").rdd.getNumPartitions() <= 8


def test_duplicate_report_shuffles_the_readings_once(spark, root):
    plan = r.duplicate_readings_report(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan
