"""Weather stations, their observation rows and smoothing.

Observation files are named after their station: the station name with spaces
removed, then ``_``, the year and ``.csv``.  A station (or region) owns every
file whose name *starts with* its key, so one key can also match another
station's files; this mirrors how the files are globbed in the original
workload and is kept on purpose.

Matching is done on the small set of distinct file names (metadata), and the
resulting ``source_file -> station`` map is equi-joined to the observations,
so no observation row meets a non-equi join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import WEATHER_MEASURES
from gridcast.functions.savgol import hat_matrix
from gridcast.operators.series import sequence_numbers
from gridcast.runtime import cut_lineage, join_dim


def station_key(name) -> Column:
    """File-name prefix of a station: its name with every space removed."""
    c = F.col(name) if isinstance(name, str) else name
    return F.replace(c, F.lit(" "), F.lit(""))


def station_lookup(region_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Region -> station id, name and file prefix; an unknown station id raises."""
    joined = join_dim(region_stations, stations.select("station_id", "station_name"),
                      "station_id", "left")
    name = F.when(F.col("station_name").isNull(),
                  F.raise_error(F.concat(F.lit("unknown station for region "), F.col("region"))))\
        .otherwise(F.col("station_name"))
    return joined.select(
        "region", "station_id", name.alias("station_name"),
        station_key(name).alias("file_prefix"),
        F.col("model_order").isNotNull().alias("modelled"),
        "model_order",
    )


def file_owners(weather_obs: DataFrame, owners: DataFrame, prefix_col: str = "file_prefix") -> DataFrame:
    """Map each observation file name to every owner whose prefix starts it.

    ``owners`` is small (one row per station or region); file names are
    metadata-sized, so the prefix test runs on at most files x owners pairs.
    """
    files = weather_obs.select("source_file").distinct()
    return files.join(F.broadcast(owners),
                      F.col("source_file").startswith(F.col(prefix_col)), "inner")


def attach_owner_rows(weather_obs: DataFrame, owners: DataFrame, require_all: bool,
                      owner_col: str) -> DataFrame:
    """Observation rows repeated once per owner whose prefix matches their file.

    With ``require_all`` an owner that matches no file is an error.
    """
    fmap = file_owners(weather_obs, owners)
    if require_all:
        missing = owners.join(fmap.select(owner_col).distinct(), owner_col, "left_anti")
        bad = [r[0] for r in missing.select(owner_col).collect()]
        if bad:
            raise ValueError(f"no observation files for {owner_col} {sorted(bad)}")
    return join_dim(weather_obs, fmap, "source_file", "inner")


def station_rows(weather_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation rows per station (prefix rule), with ``station_id``."""
    owners = stations.select("station_id", station_key("station_name").alias("file_prefix"))
    rows = attach_owner_rows(weather_obs, owners, require_all=False, owner_col="station_id")
    return rows.select("station_id", "source_file", F.col("obs_ts").alias("ts"), *WEATHER_MEASURES)


def region_rows(weather_obs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Observation rows per region (prefix of the region's station); every region must match."""
    owners = lookup.select("region", "station_id", "file_prefix")
    rows = attach_owner_rows(weather_obs, owners, require_all=True, owner_col="region")
    return rows.select("region", "station_id", "source_file", F.col("obs_ts").alias("ts"),
                       *WEATHER_MEASURES)


# --------------------------------------------------------------------------
# Savitzky-Golay smoothing by row position
# --------------------------------------------------------------------------

BLOCK_ROWS = 8192


def savgol_smooth(df: DataFrame, keys: list[str], order: list, cols=WEATHER_MEASURES,
                  window: int = 11, degree: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``cols`` by their Savitzky-Golay smooth within each series.

    Row ``i`` of ``n`` takes the value at ``i`` of the least-squares polynomial
    fitted to rows ``s..s+window-1`` with ``s = min(max(i - half, 0), n - window)``,
    so the first and last ``half`` rows use the end fits.  Time gaps are
    ignored.  A window holding a NULL gives NULL.  A series shorter than
    ``window`` raises.

    Rows are numbered per series (see :func:`sequence_numbers`) and cut into
    blocks of ``block_rows``; each block also receives the ``window - 1`` rows
    on either side as context, so the sliding frame never needs a whole series
    in one task.

    The input is referenced several times (row counts, numbering, context
    copies), so it is materialised once first: whatever produced it (for
    the training set, a scan and aggregation of the whole readings fact) runs
    once, not once per reference.  The input is a series per key and hour,
    bounded by keys x hours, not by the size of the readings.
    """
    df = cut_lineage(df)
    half = window // 2
    span = window - 1
    hmat = hat_matrix(window, degree)
    coeffs = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in hmat])

    first_order = order[0]
    bucket = F.col(first_order).cast("date") if isinstance(first_order, str) else first_order.cast("date")
    numbered = sequence_numbers(df, keys, order, bucket=bucket, with_count=True)
    numbered = numbered.withColumn("_blk", F.floor(F.col("seq") / block_rows).cast("long"))
    pos = F.col("seq") - F.col("_blk") * block_rows
    core = numbered.withColumn("_ctx", F.lit(False))
    before = (numbered.filter(pos >= block_rows - span)
              .withColumn("_blk", F.col("_blk") + 1).withColumn("_ctx", F.lit(True)))
    after = (numbered.filter((pos < span) & (F.col("_blk") > 0))
             .withColumn("_blk", F.col("_blk") - 1).withColumn("_ctx", F.lit(True)))
    rows = core.unionByName(before).unionByName(after)

    w = Window.partitionBy(*keys, "_blk").orderBy("seq").rowsBetween(-span, span)
    frame = F.collect_list(F.struct(*[F.col(c).alias(c) for c in cols])).over(w)
    rows = rows.withColumn("_frame", frame).filter(~F.col("_ctx"))

    i, n = F.col("seq"), F.col("n")
    start = F.least(F.greatest(i - half, F.lit(0)), n - window)
    p = i - start
    first_in_frame = F.greatest(i - span, F.lit(0))
    inputs = F.slice(F.col("_frame"), (start - first_in_frame + 1).cast("int"), window)
    kernel = F.element_at(coeffs, (p + 1).cast("int"))
    def weighted_sum(c: str) -> Column:
        terms = F.zip_with(inputs, kernel, lambda x, k: x[c] * k)
        return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)

    smoothed = {c: weighted_sum(c) for c in cols}
    too_short = F.raise_error(F.concat(F.lit("series shorter than the smoothing window: "),
                                       F.to_json(F.struct(*keys))))
    out = rows.withColumns({c: F.when(n < window, too_short).otherwise(smoothed[c]).cast("double")
                            for c in cols})
    return out.drop("_blk", "_ctx", "_frame", "seq", "n")
