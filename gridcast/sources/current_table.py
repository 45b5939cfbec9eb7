"""A persistent table of current readings, merged batch by batch.

Layout under one folder:

* ``versions/`` - every distinct reading row ever merged, partitioned by a
  time bucket (``time_id`` div ``bucket_hours``).  Append-only.
* ``current/``  - one row per meter-hour: the winning version and the count of
  distinct versions, partitioned by the same bucket.

Merging a batch appends its unseen distinct rows to ``versions`` and then
recomputes ``current`` for the buckets the batch touches only, replacing those
partitions (dynamic partition overwrite).  ``current`` is always a function of
``versions`` restricted to a bucket, so:

* merging batches in any split and order gives the same table as one pass;
* merging a batch again adds no version and rewrites identical partitions;
* a merge interrupted after the append is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.readings import READING_COLUMNS, current_from_versions
from gridcast.runtime import cut_lineage

DEFAULT_BUCKET_HOURS = 24 * 30


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class CurrentReadingsTable:
    """Merge batches of raw readings into a current-readings table at ``path``."""

    def __init__(self, spark: SparkSession, path: str,
                 bucket_hours: int = DEFAULT_BUCKET_HOURS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_hours = bucket_hours

    @property
    def versions_path(self) -> str:
        return f"{self.path}/versions"

    @property
    def current_path(self) -> str:
        return f"{self.path}/current"

    def _bucket(self):
        return F.floor(F.col("time_id") / F.lit(self.bucket_hours)).cast("long")

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of raw readings (any rows, repeats allowed)."""
        rows = batch.select(*READING_COLUMNS).distinct().withColumn("bucket", self._bucket())
        rows = cut_lineage(rows)
        buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not buckets:
            return
        if _path_exists(self.spark, self.versions_path):
            seen = (self.spark.read.parquet(self.versions_path)
                    .filter(F.col("bucket").isin(buckets)))
            cond = [rows[c].eqNullSafe(seen[c]) for c in (*READING_COLUMNS, "bucket")]
            new = rows.join(seen, cond, "left_anti")
        else:
            new = rows
        new = cut_lineage(new)
        (new.write.mode("append").partitionBy("bucket").parquet(self.versions_path))
        affected = (self.spark.read.parquet(self.versions_path)
                    .filter(F.col("bucket").isin(buckets)))
        current = current_from_versions(affected.drop("bucket")).withColumn("bucket", self._bucket())
        (current.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.current_path))

    def read(self) -> DataFrame:
        """The current table: one row per (meter_id, time_id)."""
        return (self.spark.read.parquet(self.current_path)
                .select("meter_id", "time_id", "topology_id", "net_demand", "loaded_at", "versions"))
