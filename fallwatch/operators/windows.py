"""Features of overlapping windows over recordings.

Windows overlap by half, so a window is two neighbouring half windows.  Every sample is aggregated once, into the
moments of its half window, and each window merges those of two halves.  A long recording is spread over all tasks by
its half windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.moments import merge_two_aggs, moment_aggs, moment_features

WINDOW_SAMPLES = 648


def window_features(clean: DataFrame, size: int = WINDOW_SAMPLES) -> DataFrame:
    """Features of every window that has samples: ``recording_id``, ``window``, ``start_s``, ``samples``, ``features``.

    Window w holds the samples with ``sample_idx`` from ``w * size / 2`` on, ``size`` at most.  Windows at the end of
    a recording may be short.
    """
    halves = clean.groupBy("recording_id", F.floor(F.col("sample_idx") / (size // 2)).alias("half")).agg(
        F.min("sample_idx").alias("first_idx"), F.min_by("time_s", "sample_idx").alias("start_s"),
        F.count("*").alias("samples"), *moment_aggs())
    windows = F.explode(F.when(F.col("half") > 0, F.array(F.col("half") - 1, "half")).otherwise(F.array("half")))
    merged = halves.withColumn("window", windows).groupBy("recording_id", "window").agg(
        F.min_by("start_s", "first_idx").alias("start_s"), F.sum("samples").alias("samples"), *merge_two_aggs())
    return merged.select("recording_id", "window", "start_s", "samples", moment_features().alias("features"))


def alarm_starts(scored: DataFrame) -> DataFrame:
    """First window (``recording_id``, ``window``) of every unbroken run of windows predicted as falls."""
    falls = scored.where("prediction = 1").select("recording_id", "window")
    return falls.join(falls.withColumn("window", F.col("window") + 1), ["recording_id", "window"], "left_anti")
