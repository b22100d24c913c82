"""Incremental jobs end equal to the batch jobs, across batches, restarts and replays."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fallwatch.plans import ingest, streams
from fallwatch.plans.feature_table import build_feature_table
from fallwatch.plans.ingest import TRIAL_FOLDER
from fallwatch.sources.sinks import write_results
from fallwatch.sources.tables import RECORDING_FILES, SENSOR_SAMPLES, read_table
from fallwatch.streaming import samples as stream
from tests.support import assert_same_rows, spark_rows


def _split_by_arrival(spark, base_dir, parts):
    """Write the sample rows as ``parts`` files in arrival order (upload batches)."""
    folder = tempfile.mkdtemp(prefix="uploads-")
    rows = read_table(spark, base_dir, SENSOR_SAMPLES)
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "path", "row_idx")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").write.parquet(f"{folder}/all/part{p:02d}")
    return folder


def _same(df_a, df_b):
    ca, ra = spark_rows(df_a)
    cb, rb = spark_rows(df_b)
    assert_same_rows(ca, ra, cb, rb)


def test_stream_ingest_equals_batch_after_restart(spark, odd_dir):
    folder = _split_by_arrival(spark, odd_dir, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    files = read_table(spark, odd_dir, RECORDING_FILES)
    source = f"{folder}/live"
    # First run sees two upload files; the second run resumes after two more arrive.
    for p in (1, 2):
        shutil.copytree(f"{folder}/all/part{p:02d}", f"{source}/part{p:02d}")
    stream.run_ingest_stream(spark, f"{source}/*", files, TRIAL_FOLDER, out, f"{out}/_cp", max_files=1)
    for p in (3, 4):
        shutil.copytree(f"{folder}/all/part{p:02d}", f"{source}/part{p:02d}")
    stream.run_ingest_stream(spark, f"{source}/*", files, TRIAL_FOLDER, out, f"{out}/_cp", max_files=1)
    _same(stream.read_clean(spark, out), ingest.ingest_recordings(spark, odd_dir))


def test_small_uploads_share_a_batch(spark, odd_dir):
    base, out = tempfile.mkdtemp(prefix="small-uploads-"), tempfile.mkdtemp(prefix="stream-small-")
    shutil.copy(f"{odd_dir}/recording_files.parquet", base)
    read_table(spark, odd_dir, SENSOR_SAMPLES).repartition(12).write.parquet(f"{base}/sensor_samples.parquet")
    _same(streams.stream_ingest_samples(spark, base, out), ingest.ingest_recordings(spark, odd_dir))
    stored = spark.read.parquet(f"{out}/clean")
    assert stored.select("epoch").distinct().count() == 1
    # A bucket is not scattered over as many files as there were tasks.
    assert len(stored.inputFiles()) <= 2 * stored.select("bucket").distinct().count()


def test_replayed_epoch_adds_nothing(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="stream-replay-")
    files = read_table(spark, odd_dir, RECORDING_FILES)
    verdicts = stream.listing_verdicts(files, TRIAL_FOLDER)
    batch = read_table(spark, odd_dir, SENSOR_SAMPLES)
    stream.ingest_batch(spark, batch, 0, verdicts, out)
    first = stream.read_clean(spark, out).count()
    stream.ingest_batch(spark, batch, 0, verdicts, out)
    stream.ingest_batch(spark, batch, 1, verdicts, out)
    assert stream.read_clean(spark, out).count() == first


def test_feature_stream_equals_batch_features(spark, odd_dir):
    folder = _split_by_arrival(spark, odd_dir, 3)
    out = tempfile.mkdtemp(prefix="stream-feat-")
    files = read_table(spark, odd_dir, RECORDING_FILES)
    stream.run_feature_stream(spark, f"{folder}/all/*", files, TRIAL_FOLDER, out, f"{out}/_cp", max_files=1)
    _same(stream.read_features(spark, out), ingest.recording_features(spark, odd_dir))


def test_upsert_equals_batch_features(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="upsert-")
    got = streams.upsert_recording_features(spark, odd_dir, out_dir=out)
    _same(got, ingest.recording_features(spark, odd_dir))
