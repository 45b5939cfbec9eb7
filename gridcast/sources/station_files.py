"""Station observation files (comma-separated) read into the weather_obs shape.

Each station writes files named ``{station key}*.csv``: a header line, then
one line per observation hour with the timestamp in the first column and the
measures under their station codes.  Files of one folder are stacked *by
column name*: a file may order its measures differently or lack one, and a
missing measure is NULL for that file's rows.

The files are read as lines, so a large file is split across tasks like any
other text input.  A header line is recognised by a first field that is not
a timestamp; the headers (one row per file) are joined back to the data lines
by file name, and each measure is picked from a line by the position its name
has in that file's header.  All of it is built-in expressions, with no Python
on the executors.  Fields are split on commas, which holds for these numeric
files (no quoted fields).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.runtime import join_dim

# Station file column codes and the weather_obs measure each one fills.
STATION_CODES = {
    "TEMP": "temp",
    "PNM": "pressure",
    "DD": "wind_dir",
    "FF": "wind_speed",
    "HUM": "humidity",
}


def read_station_files(spark: SparkSession, folder: str, pattern: str = "*.csv",
                       codes: dict[str, str] = STATION_CODES) -> DataFrame:
    """Observation rows of every file in ``folder`` matching ``pattern``.

    Returns ``source_file, obs_ts, <measures>`` with measures as doubles; an
    empty or unparsable value is NULL.  Rows are kept as stored (repeated
    hours stay repeated); matching files to stations is left to the jobs.
    """
    lines = (spark.read.text(f"{folder.rstrip('/')}/{pattern}")
             .select(F.col("_metadata.file_name").alias("source_file"),
                     F.split(F.regexp_replace("value", "\r$", ""), ",").alias("fields"))
             .filter(F.size("fields") > 1))
    lines = lines.withColumn("obs_ts", F.trim(F.col("fields")[0]).try_cast("timestamp_ntz"))

    # A header names at least one measure code; a line whose first field is
    # not a timestamp and names none is dropped like any unparsable line.
    names = F.transform("fields", lambda c: F.trim(c))
    is_header = F.col("obs_ts").isNull() & F.arrays_overlap(
        names, F.array(*[F.lit(c) for c in codes]))
    headers = (lines.filter(is_header)
               .groupBy("source_file")
               .agg(F.max(names).alias("header")))
    rows = join_dim(lines.filter(F.col("obs_ts").isNotNull()), headers, "source_file", "left")

    def measure(code: str):
        pos = F.array_position("header", code)
        raw = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
        return F.nullif(F.trim(raw), F.lit("")).try_cast("double")

    return rows.select("source_file", "obs_ts",
                       *[measure(code).alias(name) for code, name in codes.items()])
