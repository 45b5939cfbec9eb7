"""Execution helpers: size-checked broadcasts and the shared work folder.

Dimension tables are usually tiny, but some of them (demand points) grow with
the data.  :func:`join_dim` broadcasts a dimension only after counting it
against a row bound; beyond the bound it falls back to a shuffle join and lets
adaptive execution split skewed partitions.

Jobs that must survive lost executors or restarts write their intermediate and
final tables under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage.  When it is unset and Spark runs in local mode
a fresh temporary folder is used; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows of a dimension that may be broadcast.  Rows are narrow
# (a few keys and short strings), so this keeps a broadcast well below the
# default 8 GB hard limit and near typical executor-side comfort (~100 MB).
BROADCAST_MAX_ROWS = 2_000_000


def row_bound_ok(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_dim(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
             max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension when it is small.

    The dimension is counted first; only a dimension of at most ``max_rows``
    rows is broadcast.  Larger ones are shuffle-joined, where adaptive
    execution handles hot keys.
    """
    if row_bound_ok(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def deal_out(df: DataFrame, *keys: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many parts as its rows call for.

    A fixed number of parts would let every task's memory grow with the table.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-df.count() // rows_per_task)
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


def ensure_workspace(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    Sets one only where none is configured and Spark runs locally.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_uuid_suffix(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name shared storage on a cluster")
    path = tempfile.mkdtemp(prefix="gridcast-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def _strip_uuid_suffix(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; the shared
    # folder the user configured is its parent.
    configured = SparkSession.getActiveSession()
    if configured is not None:
        value = configured.conf.get("spark.checkpoint.dir", None)
        if value:
            return value
    return os.path.dirname(path.rstrip("/"))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared work folder."""
    return "/".join([ensure_workspace(spark).rstrip("/"), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared work folder for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage so later stages restart from it."""
    ensure_workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def path_status(spark: SparkSession, path: str):
    """File status of ``path`` in whatever file system holds it; None if there is nothing."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(at) if files.exists(at) else None


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written yet."""
    empty = spark.createDataFrame([], schema)
    if path_status(spark, path) is None:
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)
