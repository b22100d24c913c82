"""Reproducible stratified splits and folds of training recordings.

Rows are shuffled by the MD5 of ``seed:recording_id``, which any engine can
reproduce, unlike ``rand()`` whose stream depends on partitioning.  Ranks
within a class come from range-bucketed running counts, so a class with
millions of recordings is not ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.operators.ordering import row_positions


def shuffle_key(seed: int | str, id_col: str = "recording_id"):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))


def _class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))


def stratified_holdout(df: DataFrame, seed: int = 0, share: float = 0.3,
                       label: str = "label", id_col: str = "recording_id") -> DataFrame:
    """Per class, the first round-half-up(share * n) rows in shuffled order are 'validation'."""
    ranked = row_positions(df, [label], [shuffle_key(seed, id_col), F.col(id_col)], "_pos")
    quota = F.floor(F.col("_n") * F.lit(str(share)).cast("decimal(20,10)") + F.lit(0.5))
    sized = ranked.join(F.broadcast(_class_sizes(df, label)), label)
    return sized.withColumn("part", F.when(F.col("_pos") < quota, "validation").otherwise("fit")).drop("_pos", "_n")


def stratified_folds(df: DataFrame, k: int = 10, seed: int = 1,
                     label: str = "label", id_col: str = "recording_id") -> DataFrame:
    """Shuffled within each class, then dealt round-robin: fold = rank mod k."""
    ranked = row_positions(df, [label], [shuffle_key(seed, id_col), F.col(id_col)], "_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")


def ordered_folds(df: DataFrame, k: int = 10, label: str = "label",
                  id_col: str = "recording_id") -> DataFrame:
    """Contiguous blocks per class in id order; sizes differ by at most one, larger first."""
    ranked = row_positions(df, [label], [F.col(id_col)], "_pos").join(F.broadcast(_class_sizes(df, label)), label)
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(
        r + F.floor((F.col("_pos") - big) / F.greatest(q, F.lit(1))))
    return ranked.withColumn("fold", fold.cast("int")).drop("_pos", "_n")
