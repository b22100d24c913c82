"""Resampling of recordings to a fixed number of points, and class profiles.

Point j of m on a recording of n samples sits at position
pos = j(n-1)/(m-1) and interpolates between samples i = min(floor(pos), n-2)
and i+1.  Instead of gathering a recording's samples into one list, every
sample works out which points use it as the left or right end (an integer
range of j) and emits only those; a group-by on (recording, point) then
pairs the two ends.  A recording of any length is spread over all tasks,
and each point receives exactly two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.channels import CHANNELS
from fallwatch.operators.ordering import row_positions


def sample_positions(clean: DataFrame, key: str = "recording_id", order: str = "sample_idx") -> DataFrame:
    """0-based position of each sample within its recording, plus the count n.

    Recordings whose indices are contiguous (max - min + 1 = count) read the
    position off the index; only recordings with gaps pay for a ranking pass.
    """
    stats = clean.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("_lo"),
                                   F.max(order).alias("_hi"))
    stats = stats.withColumn("_dense", F.col("_hi") - F.col("_lo") + 1 == F.col("n"))
    joined = clean.join(stats, key)
    dense = (joined.filter("_dense")
             .withColumn("position", F.col(order) - F.col("_lo")))
    gappy = row_positions(joined.filter(~F.col("_dense")), [key], [F.col(order)], "position")
    return dense.unionByName(gappy).drop("_lo", "_hi", "_dense")


def _j_low(t, n, m):
    """Smallest point j whose floor(j(n-1)/(m-1)) is at least t."""
    return F.floor((t * (m - 1) + (n - 2)) / (n - 1))


def resample_linear(clean: DataFrame, m: int = 648, channels: list[str] | None = None,
                    key: str = "recording_id") -> DataFrame:
    """recording_id, channel, point_idx, value for recordings with at least two samples."""
    if m < 2:
        raise ValueError("m must be at least 2")
    channels = channels or CHANNELS
    pos = sample_positions(clean.select(key, "sample_idx", *channels), key).filter(F.col("n") >= 2)
    q, n = F.col("position"), F.col("n")
    last = n - 2

    def points_between(t):
        """Points whose left end is sample t (an empty list when there are none)."""
        lo = _j_low(t, n, m)
        hi = F.when(t == last, F.lit(m - 1)).otherwise(_j_low(t + 1, n, m) - 1)
        return F.when((t >= 0) & (t <= last) & (lo <= hi), F.sequence(lo.cast("long"), hi.cast("long")))

    # Points using this sample as the left end (i = q) and as the right end (i = q - 1).
    sides = pos.select(key, "n", *channels, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), points_between(q).alias("js")),
        F.struct(F.lit(1).alias("side"), points_between(q - 1).alias("js")))).alias("_s"))
    emitted = sides.select(key, "n", *channels, F.col("_s.side").alias("side"),
                           F.explode("_s.js").alias("j"))
    paired = emitted.groupBy(key, "j").agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("side") == 0, F.col(c))).alias(f"_a_{c}") for c in channels],
        *[F.max(F.when(F.col("side") == 1, F.col(c))).alias(f"_b_{c}") for c in channels])
    i = F.least(F.floor(F.col("j") * (F.col("n") - 1) / (m - 1)), F.col("n") - 2)
    frac = (F.col("j") * (F.col("n") - 1) - i * (m - 1)) / F.lit(float(m - 1))
    values = paired.select(key, F.col("j").cast("int").alias("point_idx"),
                           *[(F.col(f"_a_{c}") + frac * (F.col(f"_b_{c}") - F.col(f"_a_{c}"))).alias(c)
                             for c in channels])
    return values.unpivot([key, "point_idx"], channels, "channel", "value").select(
        key, "channel", "point_idx", "value")


def class_profile(resampled: DataFrame, classes: DataFrame, class_col: str = "fall",
                  key: str = "recording_id") -> DataFrame:
    """Mean, population std and mean ± std per class, channel and point.

    Null wherever any contributing recording's value is missing.
    """
    joined = resampled.join(classes.select(key, class_col), key)
    complete = F.count_if(F.col("value").isNull()) == 0
    agg = joined.groupBy(class_col, "channel", "point_idx").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.when(complete, F.avg("value")).alias("mean"),
        F.when(complete, F.stddev_pop("value")).alias("std"))
    return agg.select(class_col, F.split("channel", "_")[0].alias("sensor"), "channel", "point_idx",
                      "recordings", "mean", "std", (F.col("mean") - F.col("std")).alias("lower"),
                      (F.col("mean") + F.col("std")).alias("upper"))
