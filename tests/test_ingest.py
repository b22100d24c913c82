"""Load jobs against their plain-SQL statement, on regular and dirty tables."""

from __future__ import annotations

import pytest

from fallwatch.plans import ingest
from tests.support import assert_matches_sql

JOBS = [
    ("scan_recordings", ingest.SCAN_RECORDINGS_SQL),
    ("recording_metadata", ingest.RECORDING_METADATA_SQL),
    ("validate_recordings", ingest.VALIDATE_RECORDINGS_SQL),
    ("dedupe_samples", ingest.DEDUPE_SAMPLES_SQL),
    ("select_channels", ingest.SELECT_CHANNELS_SQL),
    ("time_to_seconds", ingest.TIME_TO_SECONDS_SQL),
    ("derive_label", ingest.DERIVE_LABEL_SQL),
    ("subject_split", ingest.SUBJECT_SPLIT_SQL),
    ("split_counts", ingest.SPLIT_COUNTS_SQL),
    ("ingest_recordings", ingest.INGEST_RECORDINGS_SQL),
    ("channel_mean", ingest.CHANNEL_MEAN_SQL),
    ("channel_std", ingest.CHANNEL_STD_SQL),
    ("channel_var", ingest.CHANNEL_VAR_SQL),
    ("channel_min", ingest.CHANNEL_MIN_SQL),
    ("channel_max", ingest.CHANNEL_MAX_SQL),
    ("channel_range", ingest.CHANNEL_RANGE_SQL),
    ("channel_rms", ingest.CHANNEL_RMS_SQL),
    ("recording_features", ingest.RECORDING_FEATURES_SQL),
    ("encode_label", ingest.ENCODE_LABEL_SQL),
    ("class_distribution", ingest.CLASS_DISTRIBUTION_SQL),
    ("feature_preview", ingest.FEATURE_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(ingest, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", JOBS[9:], ids=[j[0] for j in JOBS[9:]])
def test_job_matches_sql(spark, sf_small, name, sql):
    assert_matches_sql(getattr(ingest, name)(spark, sf_small), sf_small, sql)
