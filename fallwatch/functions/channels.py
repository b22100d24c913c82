"""Channel layout of a trial matrix and the per-channel statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matrix columns 1-9 of a trial, in stored order: accelerometer, gyroscope,
# magnetometer, each with X, Y, Z axes.  Column 0 is the sample counter.
CHANNELS = ["acc_X", "acc_Y", "acc_Z", "gyro_X", "gyro_Y", "gyro_Z", "mag_X", "mag_Y", "mag_Z"]
SENSORS = ["acc", "gyro", "mag"]
TIME_COLUMN = "tempo"

# Per-channel statistics in feature order.
STATS = ["mean", "std", "var", "min", "max", "range", "rms"]

# Feature names, channel-major: element 7c + s is stat s of channel c.
FEATURE_NAMES = [f"{c}_{s}" for c in CHANNELS for s in STATS]

SAMPLE_RATE_HZ = 100.0


def stat_expr(channel: str, stat: str) -> Column:
    """Aggregate expression for one statistic of one channel.

    Nulls are skipped by every Spark aggregate; std and var are sample
    statistics (divide by n - 1) and are null with fewer than two values.
    """
    x = F.col(channel)
    if stat == "mean":
        return F.avg(x)
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "var":
        return F.var_samp(x)
    if stat == "min":
        return F.min(x)
    if stat == "max":
        return F.max(x)
    if stat == "range":
        return F.max(x) - F.min(x)
    if stat == "rms":
        return F.sqrt(F.avg(x * x))
    raise ValueError(f"unknown statistic {stat!r}")


def nan_to_null(c: Column) -> Column:
    """NaN marks a sensor drop-out; Spark aggregates skip null but not NaN."""
    return F.when(~F.isnan(c), c)
