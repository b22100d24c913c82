"""Signal exploration jobs: resampled recordings and per-class mean profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.channels import CHANNELS
from fallwatch.operators import features as feat
from fallwatch.operators.signals import class_profile as profile_of
from fallwatch.operators.signals import resample_linear as resample
from fallwatch.plans import ingest
from fallwatch.plans.feature_table import run_feature_job
from fallwatch.session import scratch_path
from fallwatch.sources import recordings as rec
from fallwatch.sources.sinks import store
from fallwatch.sources.tables import RECORDING_FILES, SENSOR_SAMPLES, read_table

PROFILE_POINTS = 648


def resample_linear(spark: SparkSession, base_dir: str, m: int = PROFILE_POINTS) -> DataFrame:
    return resample(ingest.ingest_recordings(spark, base_dir), m)


def _training_profile(clean: DataFrame, m: int) -> DataFrame:
    train = clean.filter(F.col("subject") <= feat.TRAIN_MAX_SUBJECT)
    classes = train.select("recording_id", feat.fall_label().alias("fall")).distinct()
    return profile_of(resample(train, m), classes)


def class_profile(spark: SparkSession, base_dir: str, m: int = PROFILE_POINTS) -> DataFrame:
    """Profiles over the training recordings of the stored feature table."""
    table = run_feature_job(spark, base_dir)["features"]
    train = table.filter(F.col("split") == "train").select("recording_id", "fall")
    clean = ingest.ingest_recordings(spark, base_dir).join(train.select("recording_id"), "recording_id", "left_semi")
    return profile_of(resample(clean, m), train)


def explore_class_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine, then the 648-point class profiles of the training volunteers, stored."""
    out = out_dir or scratch_path(spark, "class-profiles")
    files = read_table(spark, base_dir, RECORDING_FILES)
    samples = read_table(spark, base_dir, SENSOR_SAMPLES)
    store(rec.quarantine(files, samples, ingest.TRIAL_FOLDER), f"{out}/quarantine")
    clean = rec.ingest_recordings(files, samples, ingest.TRIAL_FOLDER)
    return store(_training_profile(clean, PROFILE_POINTS), f"{out}/profiles")


# ---------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables.

_CHANNELS = ", ".join(CHANNELS)


def _resample_cte(m: int) -> str:
    return ingest._CLEAN_SQL + f""",
pos AS (
  SELECT recording_id, subject, movement, row_number() OVER (PARTITION BY recording_id ORDER BY sample_idx) - 1 AS q,
    count(*) OVER (PARTITION BY recording_id) AS n, {_CHANNELS}
  FROM clean
),
longpos AS (
  SELECT recording_id, q, channel, v FROM pos UNPIVOT INCLUDE NULLS (v FOR channel IN ({_CHANNELS}))
),
idx AS (
  SELECT DISTINCT recording_id, n, j, least((j * (n - 1)) // {m - 1}, n - 2) AS i,
    j * (n - 1) / {float(m - 1)} AS p
  FROM (SELECT DISTINCT recording_id, n FROM pos WHERE n >= 2), range(0, {m}) t(j)
),
resampled AS (
  SELECT idx.recording_id, a.channel, CAST(idx.j AS INTEGER) AS point_idx,
    a.v + (idx.p - idx.i) * (b.v - a.v) AS value
  FROM idx
  JOIN longpos a ON a.recording_id = idx.recording_id AND a.q = idx.i
  JOIN longpos b ON b.recording_id = idx.recording_id AND b.q = idx.i + 1 AND b.channel = a.channel
)"""


RESAMPLE_LINEAR_SQL = "WITH" + _resample_cte(PROFILE_POINTS) + "\nSELECT * FROM resampled"

CLASS_PROFILE_SQL = "WITH" + _resample_cte(PROFILE_POINTS) + """,
cls AS (SELECT DISTINCT recording_id, CASE WHEN movement = 2 THEN 'yes' ELSE 'no' END AS fall
        FROM clean WHERE subject <= 18),
agg AS (
  SELECT fall, channel, point_idx, count(*) AS recordings,
    CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN avg(value) END AS mean,
    CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN stddev_pop(value) END AS std
  FROM resampled JOIN cls USING (recording_id) GROUP BY fall, channel, point_idx
)
SELECT fall, split_part(channel, '_', 1) AS sensor, channel, point_idx, recordings, mean, std,
  mean - std AS lower, mean + std AS upper FROM agg"""

EXPLORE_CLASS_PROFILES_SQL = CLASS_PROFILE_SQL
