"""Upsert of a stored feature table with rows received after a cut-off.

The stored table is partitioned by a hash bucket of the recording.  Rows
received at or after the cut-off name the recordings they touch; those
recordings are recomputed from all of their rows, and only the buckets that
hold them are rewritten (dynamic partition overwrite).  Untouched
recordings keep their stored values; recordings first seen after the
cut-off are inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.operators import features as feat
from fallwatch.sources import recordings as rec
from fallwatch.streaming.samples import bucket_of, listing_verdicts

FEATURE_COLUMNS = ["recording_id", "subject", "fall", "features"]


def accepted_meta(files: DataFrame, folder: str) -> DataFrame:
    verdicts = listing_verdicts(files, folder)
    return verdicts.filter(F.col("reason").isNull()).select("path", "recording_id", "movement", "repetition",
                                                            "subject")


def features_of(samples: DataFrame, accepted: DataFrame) -> DataFrame:
    table = feat.recording_features(rec.clean_samples(samples, accepted))
    return table.withColumn("bucket", bucket_of(F.col("recording_id")))


def midpoint(samples: DataFrame):
    row = samples.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def build_stored(samples: DataFrame, files: DataFrame, folder: str, cutoff, path: str) -> None:
    accepted = accepted_meta(files, folder)
    before = samples.filter(F.col("received_at") < F.lit(cutoff))
    features_of(before, accepted).write.mode("overwrite").partitionBy("bucket").parquet(path)


def upsert(spark: SparkSession, samples: DataFrame, files: DataFrame, folder: str, cutoff,
           path: str, staging: str) -> DataFrame:
    """Merge rows received at or after ``cutoff`` into the stored table at ``path``."""
    accepted = accepted_meta(files, folder)
    later = samples.filter(F.col("received_at") >= F.lit(cutoff)).select("path").distinct()
    touched_files = accepted.join(later, "path", "left_semi")
    recomputed = features_of(samples.join(touched_files.select("path"), "path", "left_semi"), touched_files)
    touched = recomputed.select("bucket", "recording_id")
    stored = spark.read.parquet(path).join(touched.select("bucket").distinct(), "bucket", "left_semi")
    kept = stored.join(touched, ["bucket", "recording_id"], "left_anti")
    kept.select(*FEATURE_COLUMNS, "bucket").unionByName(recomputed.select(*FEATURE_COLUMNS, "bucket")) \
        .write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)
