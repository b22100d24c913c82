"""Incremental jobs: streaming ingest, streaming features and the feature-table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.operators.features import split_of
from fallwatch.operators.scoring import FallScorer
from fallwatch.plans.feature_table import build_feature_table
from fallwatch.plans.ingest import TRIAL_FOLDER
from fallwatch.plans.models import fit_fall_scorer
from fallwatch.session import scratch_path
from fallwatch.sources.sinks import read_results, write_results
from fallwatch.sources.tables import RECORDING_FILES, SENSOR_SAMPLES, read_table, table_path
from fallwatch.streaming import samples as stream
from fallwatch.streaming import upsert as up


def stream_ingest_samples(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Stream the decoded rows into the clean sample table; returns the table once caught up."""
    out = out_dir or scratch_path(spark, "stream-ingest")
    files = read_table(spark, base_dir, RECORDING_FILES)
    stream.run_ingest_stream(spark, table_path(base_dir, SENSOR_SAMPLES), files, TRIAL_FOLDER, out,
                             f"{out}/_checkpoint", max_files)
    return stream.read_clean(spark, out)


def stream_recording_features(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Stream the decoded rows and keep per-recording statistics current."""
    out = out_dir or scratch_path(spark, "stream-features")
    files = read_table(spark, base_dir, RECORDING_FILES)
    stream.run_feature_stream(spark, table_path(base_dir, SENSOR_SAMPLES), files, TRIAL_FOLDER, out,
                              f"{out}/_checkpoint", max_files)
    return stream.read_features(spark, out)


def stream_score_recordings(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Score held-out volunteers' recordings while their samples arrive, and revise a score when late rows come in.

    The model is fitted once on the stored training recordings and kept under ``model``; a restart reads it from there.
    Every batch writes the revised scores of the recordings it touches under ``updates``.
    """
    out = out_dir or scratch_path(spark, "stream-scores")
    if not stream.path_exists(spark, f"{out}/model/_SUCCESS"):
        write_results(fit_fall_scorer(build_feature_table(spark, base_dir)).table(spark), f"{out}/model")
    scorer = FallScorer.from_table(read_results(spark, f"{out}/model"))

    def score(features: DataFrame) -> DataFrame:
        held_out = features.where(split_of() == "test").select(
            "recording_id", F.when(F.col("fall") == "yes", 1).otherwise(0).alias("label"), "features")
        return scorer.score(held_out)

    files = read_table(spark, base_dir, RECORDING_FILES)
    stream.run_feature_stream(spark, table_path(base_dir, SENSOR_SAMPLES), files, TRIAL_FOLDER, out,
                              f"{out}/_checkpoint", max_files, revise=score)
    return score(stream.read_features(spark, out))


def upsert_recording_features(spark: SparkSession, base_dir: str, cutoff=None,
                              out_dir: str | None = None) -> DataFrame:
    """Feature table of rows before the cut-off, then upserted with the rows after it."""
    out = out_dir or scratch_path(spark, "feature-upsert")
    files = read_table(spark, base_dir, RECORDING_FILES)
    samples = read_table(spark, base_dir, SENSOR_SAMPLES)
    t = cutoff if cutoff is not None else up.midpoint(samples)
    up.build_stored(samples, files, TRIAL_FOLDER, t, f"{out}/features")
    return up.upsert(spark, samples, files, TRIAL_FOLDER, t, f"{out}/features", f"{out}/staging")
