"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) makes a changed or
damaged input fail at the scan rather than deep inside a job, and lets Spark
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StructField

SCHEMAS: dict[str, T.StructType] = {
    # Metering fact: one row per meter report; no key is unique.
    "meter_readings": T.StructType([
        _S("time_id", T.LongType()),
        _S("topology_id", T.LongType()),
        _S("meter_id", T.LongType()),
        _S("net_demand", T.DecimalType(18, 3)),
        _S("loaded_at", T.TimestampType()),
    ]),
    # Topology dimension: demand point -> region and market agent.
    "demand_points": T.StructType([
        _S("topology_id", T.LongType()),
        _S("region", T.StringType()),
        _S("agent", T.StringType()),
        _S("point_name", T.StringType()),
    ]),
    # Time dimension: one row per day and hour ending ('01'..'24').
    "time_slots": T.StructType([
        _S("time_id", T.LongType()),
        _S("day", T.DateType()),
        _S("hour_ending", T.StringType()),
    ]),
    "region_stations": T.StructType([
        _S("region", T.StringType()),
        _S("station_id", T.IntegerType()),
        _S("model_order", T.IntegerType()),
        _S("forecast_code", T.StringType()),
    ]),
    "stations": T.StructType([
        _S("station_id", T.IntegerType()),
        _S("station_name", T.StringType()),
    ]),
    "excluded_agents": T.StructType([
        _S("agent", T.StringType()),
        _S("label", T.StringType()),
    ]),
    "holidays": T.StructType([
        _S("day", T.DateType()),
        _S("holiday", T.IntegerType()),
        _S("description", T.StringType()),
        _S("kind", T.StringType()),
    ]),
    "regime_days": T.StructType([
        _S("day", T.DateType()),
        _S("regime", T.DoubleType()),
    ]),
    "weather_obs": T.StructType([
        _S("source_file", T.StringType()),
        _S("obs_ts", T.TimestampNTZType()),
        _S("temp", T.DoubleType()),
        _S("pressure", T.DoubleType()),
        _S("wind_dir", T.DoubleType()),
        _S("wind_speed", T.DoubleType()),
        _S("humidity", T.DoubleType()),
    ]),
}

# weather_forecasts is wide and its measure columns depend on the configured
# regions, so only its key columns are declared; the rest are read as stored.
FORECAST_KEYS = T.StructType([
    _S("run_date", T.DateType()),
    _S("ts", T.TimestampNTZType()),
    _S("day", T.DateType()),
    _S("hour", T.IntegerType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` under its declared schema."""
    path = table_path(root, name)
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if name == "weather_forecasts":
        df = spark.read.parquet(path)
        for f in FORECAST_KEYS.fields:
            if f.name not in df.columns:
                raise ValueError(f"weather_forecasts lacks column {f.name}")
        return df.select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in FORECAST_KEYS.fields],
            *[df[c].cast("double").alias(c) for c in df.columns
              if c not in FORECAST_KEYS.fieldNames()],
        )
    return spark.read.parquet(path)


class Tables:
    """Lazily read input tables of one data folder, each at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
