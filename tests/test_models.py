"""Model training, saving, scoring and the forecast outputs.

These tests exercise the machinery with a small search space and low tree
caps (passed as a ForecastSpec), on the smallest data set, so they run in
minutes; the jobs' defaults are the full search and caps.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.config import ForecastSpec, SearchSpace
from gridcast.plans import evaluation

SPEC = ForecastSpec(
    search=SearchSpace(max_depth=(3,), subsample=(0.9,), feature_fraction=(0.9,),
                       l2_penalty=(1.0, 30.0), l1_penalty=(0.0,), max_trees=20, patience=5),
    final_max_trees=30, final_patience=5,
)


def test_later_demand_changes_no_evaluated_prediction(spark, small_root, tmp_path):
    days = 400  # the small tables have too few rows for a later cut
    cut = SPEC.as_of - dt.timedelta(days=days)
    spec = replace(SPEC, search=replace(SPEC.search, l2_penalty=(5.0,), max_trees=5), final_max_trees=6)
    for name in os.listdir(small_root):
        if name != "meter_readings.parquet":
            os.symlink(os.path.join(small_root, name), tmp_path / name)
    readings, slots = (spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("meter_readings", "time_slots"))
    later = slots.where(F.col("day") >= cut).select("time_id", F.lit(3).alias("times"))
    (readings.join(F.broadcast(later), "time_id", "left")
     .withColumn("net_demand", (F.col("net_demand") * F.coalesce("times", F.lit(1))).cast("decimal(18,3)"))
     .select(readings.columns).write.parquet(str(tmp_path / "meter_readings.parquet")))
    order = ["region", "ts", "predicted", "actual"]
    before, after = (evaluation.time_split_evaluation(spark, str(root), days, spec).toPandas()
                     .sort_values(order).reset_index(drop=True) for root in (small_root, tmp_path))
    assert before["is_test"].any() and (before["actual"] != after["actual"]).any()
    assert before["predicted"].notna().any()
    for c in ("predicted", "baseline"):
        pd.testing.assert_series_equal(before[c], after[c])
    assert (before["is_test"] == (before["ts"] >= pd.Timestamp(cut))).all()
    known = before[~before["is_test"]]
    first = before.iloc[-1]
    same = known[(known["region"] == first["region"]) & (known["ts"].dt.weekday == first["ts"].weekday())
                 & (known["ts"].dt.hour == first["ts"].hour)]
    same = same if len(same) else known[known["region"] == first["region"]]
    assert first["baseline"] == pytest.approx(same["actual"].mean())
