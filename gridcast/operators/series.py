"""Series building blocks that stay distributed when one series is huge.

* :func:`sequence_numbers` numbers the rows of each series in order without a
  window over the whole series: rows are counted per (series, bucket), the
  small table of counts gives each bucket its starting offset, and rows are
  numbered inside their bucket only.
* :func:`running_totals` sums values in order in the same way.
* :func:`top_k` keeps the first ``k`` rows per group in two phases: first per
  (group, salt bucket), then per group over at most ``k x buckets`` rows, so a
  hot group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.runtime import join_dim

SALT_BUCKETS = 64


def epoch_hours(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-less hourly timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_date(c.cast("date")).cast("long") * 24 + F.hour(c)).cast("long")


def sequence_numbers(df: DataFrame, keys: list[str], order: list, bucket: Column,
                     with_count: bool = False) -> DataFrame:
    """Add 0-based ``seq`` per ``keys`` in ``order`` (and ``n`` rows per key).

    ``bucket`` must not decrease along ``order`` (e.g. the day of the leading
    timestamp).  Only one bucket of one series is ever sorted in a task.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n")] if with_count else []),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(within) - 1)
    out = join_dim(numbered, offsets, [*keys, "_bucket"], "inner")
    return out.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("long")).drop(
        "_bucket", "_rn", "_offset")


def running_totals(df: DataFrame, keys: list[str], order: str, values: list[str], bucket: Column) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows up to this one, per ``keys``.

    ``order`` must be unique within ``keys`` and ``bucket`` must not decrease along
    it.  Only one bucket of one series is ever sorted in a task.
    """
    b = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(v) for v in values]).select(
        *keys, "_bucket", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = b.withColumns({v: F.sum(v).over(within) for v in values})
    out = join_dim(summed, offsets, [*keys, "_bucket"])
    return out.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values}).select(*df.columns)


def top_k(df: DataFrame, group: list[str], order: list, k: int, salt_col: str,
          buckets: int = SALT_BUCKETS) -> DataFrame:
    """First ``k`` rows per ``group`` by ``order`` (a total order), with ``rank`` 1..k."""
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = (df.withColumn("_salt", salt)
               .withColumn("_r", F.row_number().over(w1))
               .filter(F.col("_r") <= k)
               .drop("_r", "_salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)
