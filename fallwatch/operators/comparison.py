"""Paired comparison of model runs on the recordings they share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def coin_p_value(only_a: int, only_b: int) -> float:
    """Two-sided exact sign test: how surprising the less frequent side is for a fair coin.

    Binomial weights are built outwards from the middle, relative to the largest one, and stop where they
    no longer count in double precision, so any number of tosses neither overflows nor takes long.
    """
    n, least = int(only_a + only_b), int(min(only_a, only_b))
    middle = n // 2
    lower = np.arange(middle, max(0, middle - 50 - int(20 * n ** 0.5)), -1.0)
    weights = np.concatenate([[1.0], np.cumprod(lower / (n + 1 - lower))])
    # An odd number of tosses has two middle outcomes, an even number has one.
    total = 2 * weights.sum() - (n % 2 == 0)
    return min(1.0, 2 * weights[middle - least:].sum() / total)


@F.pandas_udf(DoubleType())
def _p_values(only_a: pd.Series, only_b: pd.Series) -> pd.Series:
    return pd.Series([coin_p_value(a, b) for a, b in zip(only_a, only_b)], dtype="float64")


def compare_pairs(scored: DataFrame) -> DataFrame:
    """One row for every two runs that scored a recording in common, with the exact McNemar test.

    The last export (greatest ``score_id``) of a run's recording counts.  Recordings on which all runs did the
    same are counted together before runs are paired, and pairs are summed up before they are shuffled, so
    what moves depends on the number of runs and not on the number of recordings.
    """
    latest = scored.groupBy("run_id", "recording_id").agg(
        F.max_by(F.col("label") == F.col("prediction"), "score_id").alias("right"))
    outcomes = (latest.groupBy("recording_id").agg(F.array_sort(F.collect_list(F.struct("run_id", "right"))).alias("runs"))
                .groupBy("runs").agg(F.count("*").alias("n")))
    first = outcomes.select("n", "runs", F.posexplode("runs").alias("place", "a"))
    both = first.select("n", "a", F.explode(F.slice("runs", F.col("place") + 2, F.size("runs"))).alias("b"))
    right_a, right_b = F.col("a.right"), F.col("b.right")
    counts = both.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("recordings"),
        F.sum(F.when(right_a & ~right_b, F.col("n")).otherwise(0)).alias("only_a"),
        F.sum(F.when(right_b & ~right_a, F.col("n")).otherwise(0)).alias("only_b"))
    return counts.withColumn("p_value", _p_values("only_a", "only_b"))
