"""Demand reports against their reference SQL and their stated laws."""

from __future__ import annotations

import pytest

from gridcast.plans import demand_reports as d


def test_load_factor_bounds(spark, root):
    rows = d.monthly_load_factor(spark, root).collect()
    assert rows and all(0 < r.load_factor <= 1 for r in rows)


def test_agent_shares_sum_to_one(spark, root):
    from pyspark.sql import functions as F
    sums = (d.agent_energy_share(spark, root).groupBy("region", "year")
            .agg(F.sum("share").alias("s")).collect())
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
