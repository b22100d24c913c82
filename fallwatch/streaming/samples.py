"""Continuous ingest of decoded sample rows and per-recording statistics.

Uploads arrive as files of ``sensor_samples`` rows.  Each micro-batch is
handled in ``foreachBatch`` with idempotent writes, so a restart from the
checkpoint (which replays the unfinished epoch with the same files) neither
loses nor duplicates rows:

* Rows of rejected files go to the quarantine with their path and reason.
* Repeated deliveries are dropped exactly: within a batch the earliest copy
  wins, and across batches an anti-join against the clean table removes keys
  already stored.  The clean table is partitioned by a hash bucket of the
  recording, and a batch only compares its rows with those of the recordings
  it touches.  No state store holds keys, so late rows and repeats of any age
  are handled.
* A batch takes as many waiting files as fit into ``BATCH_BYTES``.  The stored
  keys are read once a batch, so their number of readings follows the size of
  the uploads and not how many files these came in.
* Every stored row carries the epoch that wrote it; a replayed epoch treats
  its own earlier rows as new and skips re-appending them.

The feature stream keeps mergeable moments per recording and channel
(count, mean, sum of squared deviations, min, max, sum of squares).  A batch
merges the moments of its new rows into the recordings it touches and
rewrites only their buckets; a recording records the last epoch merged into
it, so a replayed epoch is not merged twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.channels import CHANNELS, SAMPLE_RATE_HZ, TIME_COLUMN, nan_to_null
from fallwatch.functions.moments import moment_aggs, moment_features
from fallwatch.operators import features as feat
from fallwatch.sources import recordings as rec
from fallwatch.sources.recordings import first_arrivals

BUCKETS = 64
BATCH_BYTES = 1 << 30


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def listing_verdicts(files: DataFrame, folder: str) -> DataFrame:
    """Verdicts a file's listing entry decides by itself (every reason but 'empty')."""
    meta = rec.recording_metadata(rec.scan_recordings(files, folder))
    judged = files.select("path", "matrix_name", "n_cols").join(meta, "path", "left")
    reason = (F.when(F.col("valid").isNull(), "not_listed")
              .when(~F.col("valid"), "bad_name")
              .when(~F.coalesce(F.col("matrix_name") == F.lit(rec.MATRIX_NAME), F.lit(False)), "no_matrix")
              .when(F.col("n_cols").isNull() | (F.col("n_cols") < rec.MIN_COLUMNS), "too_few_columns"))
    return judged.select("path", "recording_id", "movement", "repetition", "subject", reason.alias("reason"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _clean_rows(batch: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows of accepted files, first copy per key; quarantined paths with reasons)."""
    judged = batch.join(verdicts, "path", "left")
    rejected = (judged.filter(F.col("reason").isNotNull() | F.col("recording_id").isNull())
                .select("path", F.coalesce(F.col("reason"), F.lit("not_listed")).alias("reason")).distinct())
    accepted = judged.filter(F.col("reason").isNull() & F.col("recording_id").isNotNull())
    kept = first_arrivals(accepted.select("path", "row_idx", "received_at", TIME_COLUMN, *CHANNELS),
                          [TIME_COLUMN, *CHANNELS])
    meta = verdicts.filter(F.col("reason").isNull()).select("path", "recording_id", "movement", "repetition",
                                                            "subject")
    clean = kept.join(meta, "path").select(
        "recording_id", "movement", "repetition", "subject", F.col("row_idx").alias("sample_idx"),
        (F.col(TIME_COLUMN) * F.lit(1.0 / SAMPLE_RATE_HZ)).alias("time_s"),
        *[nan_to_null(F.col(c)).alias(c) for c in CHANNELS])
    return clean.withColumn("bucket", bucket_of(F.col("recording_id"))), rejected


def by_bucket(rows: DataFrame) -> DataFrame:
    """Rows of a bucket together, so that it gets few files; Spark splits a bucket that a long recording fills."""
    return rows.hint("rebalance", F.col("bucket"))


def _new_rows(spark: SparkSession, clean: DataFrame, recordings: DataFrame, target: str, epoch: int) -> DataFrame:
    """Rows whose key no earlier epoch has stored; ``recordings`` has the ids of all recordings in ``clean``."""
    if not path_exists(spark, target):
        return clean
    stored = (spark.read.parquet(target).filter(F.col("epoch") < epoch)
              .select("bucket", "recording_id", "sample_idx").join(recordings, "recording_id", "left_semi"))
    return clean.join(stored, ["bucket", "recording_id", "sample_idx"], "left_anti")


def _append_clean(spark: SparkSession, new: DataFrame, target: str, epoch: int) -> None:
    rows = new.withColumn("epoch", F.lit(epoch))
    if path_exists(spark, target):
        mine = spark.read.parquet(target).filter(F.col("epoch") == epoch).select(
            "bucket", "recording_id", "sample_idx")
        rows = rows.join(mine, ["bucket", "recording_id", "sample_idx"], "left_anti")
    by_bucket(rows).write.mode("append").partitionBy("bucket").parquet(target)


def ingest_batch(spark: SparkSession, batch: DataFrame, epoch: int, verdicts: DataFrame,
                 out_dir: str) -> DataFrame:
    """Quarantine, dedupe and append one micro-batch; returns the rows new in this epoch."""
    clean, rejected = _clean_rows(batch, verdicts)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}")
    staged = f"{out_dir}/staging/new/epoch={epoch}"
    recordings = verdicts.join(batch.select("path").distinct(), "path", "left_semi").select("recording_id")
    new = _new_rows(spark, clean, recordings, f"{out_dir}/clean", epoch)
    new.write.mode("overwrite").parquet(staged)
    new = spark.read.parquet(staged)
    _append_clean(spark, new, f"{out_dir}/clean", epoch)
    return new


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _stream(spark: SparkSession, samples_path: str, max_files: int | None) -> DataFrame:
    """A file stream over the upload folder; a single-file table streams its folder, filtered to it.

    A batch takes ``max_files`` files or, without this limit, about ``BATCH_BYTES``.
    """
    schema = spark.read.parquet(samples_path).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(limit[0], str(limit[1]))
    if _is_file(spark, samples_path):
        folder, _, name = samples_path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(samples_path)


def run_ingest_stream(spark: SparkSession, samples_path: str, files: DataFrame, folder: str,
                      out_dir: str, checkpoint: str, max_files: int | None = None,
                      on_batch=None) -> None:
    """Process every file available now, then stop (rerun to resume from the checkpoint)."""
    verdicts = listing_verdicts(files, folder).cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        new = ingest_batch(spark, batch, int(epoch), verdicts, out_dir)
        if on_batch is not None:
            on_batch(new, int(epoch))

    query = (_stream(spark, samples_path, max_files).writeStream
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    verdicts.unpersist()


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/clean").select(*rec.CLEAN_COLUMNS)


# ---------------------------------------------------------------------------
# Mergeable per-recording moments.

_MOMENTS = ["n", "mean", "m2", "min", "max", "sq"]


def batch_moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "recording_id").agg(
        F.first("subject").alias("subject"), F.first("movement").alias("movement"), *moment_aggs())


def _merge(c: str) -> list[Column]:
    """Combine stored (a_) and batch (b_) moments of channel c (Chan et al.)."""
    na, nb = F.coalesce(F.col(f"a_{c}__n"), F.lit(0)), F.coalesce(F.col(f"b_{c}__n"), F.lit(0))
    n = na + nb
    ma, mb = F.col(f"a_{c}__mean"), F.col(f"b_{c}__mean")
    delta = mb - ma
    mean = (F.when(nb == 0, ma).when(na == 0, mb)
            .otherwise(ma + delta * nb.cast("double") / n.cast("double")))
    m2 = (F.when(nb == 0, F.col(f"a_{c}__m2")).when(na == 0, F.col(f"b_{c}__m2"))
          .otherwise(F.col(f"a_{c}__m2") + F.col(f"b_{c}__m2")
                     + delta * delta * na.cast("double") * nb.cast("double") / n.cast("double")))
    lo = F.least(F.col(f"a_{c}__min"), F.col(f"b_{c}__min"))
    hi = F.greatest(F.col(f"a_{c}__max"), F.col(f"b_{c}__max"))
    sq = F.when(nb == 0, F.col(f"a_{c}__sq")).when(na == 0, F.col(f"b_{c}__sq")).otherwise(
        F.col(f"a_{c}__sq") + F.col(f"b_{c}__sq"))
    return [n.alias(f"{c}__n"), mean.alias(f"{c}__mean"), m2.alias(f"{c}__m2"), lo.alias(f"{c}__min"),
            hi.alias(f"{c}__max"), sq.alias(f"{c}__sq")]


def merge_into_state(spark: SparkSession, batch: DataFrame, state_path: str, staging: str, epoch: int) -> None:
    """Merge one batch's moments into the stored state, rewriting only touched buckets."""
    moments = batch_moments(batch)
    cols = [f"{c}__{m}" for c in CHANNELS for m in _MOMENTS]
    b = moments.select("bucket", "recording_id", F.lit(True).alias("b_present"), F.col("subject").alias("b_subject"),
                       F.col("movement").alias("b_movement"), *[F.col(x).alias(f"b_{x}") for x in cols])
    if path_exists(spark, state_path):
        touched = moments.select("bucket").distinct()
        stored = spark.read.parquet(state_path).join(touched, "bucket", "left_semi")
    else:
        schema = ("bucket int, recording_id string, subject int, movement int, last_epoch long, "
                  + ", ".join(f"{x} double" if not x.endswith("__n") else f"{x} long" for x in cols))
        stored = spark.createDataFrame([], schema)
    a = stored.select("bucket", "recording_id", F.col("subject").alias("a_subject"),
                      F.col("movement").alias("a_movement"), F.col("last_epoch").alias("a_epoch"),
                      *[F.col(x).alias(f"a_{x}") for x in cols])
    joined = a.join(b, ["bucket", "recording_id"], "full_outer")
    applied = F.coalesce(F.col("a_epoch"), F.lit(-1)) >= epoch
    merging = F.coalesce(F.col("b_present"), F.lit(False)) & ~applied
    out_cols = []
    for c in CHANNELS:
        merged = _merge(c)
        for m, expr in zip(_MOMENTS, merged):
            out_cols.append(F.when(merging, expr).otherwise(F.col(f"a_{c}__{m}")).alias(f"{c}__{m}"))
    result = joined.select(
        "bucket", "recording_id",
        F.coalesce(F.col("a_subject"), F.col("b_subject")).alias("subject"),
        F.coalesce(F.col("a_movement"), F.col("b_movement")).alias("movement"),
        F.when(merging, F.lit(epoch).cast("long")).otherwise(F.col("a_epoch")).alias("last_epoch"),
        *out_cols)
    result.write.mode("overwrite").parquet(staging)
    (by_bucket(spark.read.parquet(staging)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(state_path))


def features_from_state(state: DataFrame) -> DataFrame:
    """recording_id, subject, fall and the 63-value array, as the batch feature job defines them."""
    return state.select("recording_id", "subject", feat.fall_label().alias("fall"), moment_features().alias("features"))


def run_feature_stream(spark: SparkSession, samples_path: str, files: DataFrame, folder: str,
                       out_dir: str, checkpoint: str, max_files: int | None = None,
                       revise: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Ingest stream whose every batch also updates the per-recording moments.

    The features of the recordings that an epoch touches are written to ``updates``.  With ``revise``, what it
    makes of them is written instead.
    """
    def update(new: DataFrame, epoch: int) -> None:
        merge_into_state(spark, new, f"{out_dir}/state", f"{out_dir}/staging/state/epoch={epoch}", epoch)
        touched = new.select("recording_id").distinct()
        updated = spark.read.parquet(f"{out_dir}/state").join(touched, "recording_id", "left_semi")
        features = features_from_state(updated)
        (revise(features) if revise else features).write.mode("overwrite").parquet(f"{out_dir}/updates/epoch={epoch}")

    run_ingest_stream(spark, samples_path, files, folder, out_dir, checkpoint, max_files, on_batch=update)


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return features_from_state(spark.read.parquet(f"{out_dir}/state"))
