"""Jobs that watch devices and wear time: where falls happen, how often alarms are false, what data are missing.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the stored tables.  The ``*_SQL`` constants
state the same results in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.channels import CHANNELS, FEATURE_NAMES, SAMPLE_RATE_HZ
from fallwatch.operators.drift import period_distances
from fallwatch.operators.dropouts import channel_gaps
from fallwatch.operators.features import FALL_MOVEMENT, split_of
from fallwatch.operators.windows import alarm_starts, window_features
from fallwatch.plans import ingest
from fallwatch.plans.feature_table import build_feature_table, run_feature_job
from fallwatch.plans.models import fit_fall_scorer
from fallwatch.session import scratch_path
from fallwatch.sources.recordings import usable_recordings
from fallwatch.sources.sinks import store
from fallwatch.sources.tables import RECORDING_FILES, read_table


def _scored_windows(spark: SparkSession, base_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """(clean samples, scored windows); the samples are stored once for the model and for the windows."""
    clean = store(ingest.ingest_recordings(spark, base_dir), f"{out}/clean")
    scorer = fit_fall_scorer(run_feature_job(spark, base_dir, f"{out}/feature_job", clean)["features"])
    return clean, scorer.score(window_features(clean))


def locate_falls(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every window of every recording, to find when in a long session a fall happened.

    Windows of 648 samples (the length that signals are resampled to) overlap by half.  The model is the logistic
    one fitted on whole training recordings.  Windows with a missing feature are left out.
    """
    return _scored_windows(spark, base_dir, out_dir or scratch_path(spark, "locate-falls"))[1]


def alarm_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per volunteer: falls that raise an alarm, and false alarms for each hour of wear without a fall.

    An alarm is an unbroken run of windows predicted as falls.  Alarms in a fall's recording are never false.
    """
    clean, windows = _scored_windows(spark, base_dir, out_dir or scratch_path(spark, "alarm-report"))
    alarms = alarm_starts(store(windows, scratch_path(spark, "scored-windows"))).groupBy("recording_id").agg(
        F.count("*").alias("alarms"))
    worn = clean.groupBy("recording_id").agg(
        F.first("subject").alias("subject"), F.first("movement").alias("movement"), F.count("*").alias("samples"))
    fell = F.col("movement") == FALL_MOVEMENT
    per_subject = worn.join(alarms, "recording_id", "left").groupBy("subject").agg(
        F.count_if(fell).alias("falls"), F.count_if(fell & (F.col("alarms") > 0)).alias("falls_found"),
        (F.coalesce(F.sum(F.when(~fell, F.col("samples"))), F.lit(0)) / F.lit(SAMPLE_RATE_HZ * 3600)).alias("hours"),
        F.coalesce(F.sum(F.when(~fell, F.col("alarms"))), F.lit(0)).alias("false_alarms"))
    return per_subject.select("subject", split_of().alias("split"), "falls", "falls_found", "hours", "false_alarms",
                              F.try_divide("false_alarms", "hours").alias("false_alarms_per_hour"))


def sensor_dropouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share and longest gap of every channel in every recording, to judge recordings before training."""
    return channel_gaps(ingest.ingest_recordings(spark, base_dir))


def week_of(moment: Column) -> Column:
    """The Monday (UTC) that starts the week of a timestamp, whatever the session's time zone."""
    day = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")
    # Day 0, 1 January 1970, was a Thursday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected files for each week, folder and reason, with their share of the files stored there that week.

    A week and folder without rejected files has one row with a null reason.
    """
    files = read_table(spark, base_dir, RECORDING_FILES).select("path", "folder", week_of(F.col("modified_at")).alias("week"))
    counts = (files.join(ingest.validate_recordings(spark, base_dir), "path").groupBy("week", "folder", "reason")
              .agg(F.count("*").alias("n"))
              .groupBy("week", "folder").agg(F.sum("n").alias("files"), F.collect_list(F.struct("reason", "n")).alias("all")))
    # There are only a few reasons.
    rejected = F.filter("all", lambda x: x["reason"].isNotNull())
    return (counts.select("week", "folder", "files", F.explode_outer(rejected).alias("x"))
            .select("week", "folder", "x.reason", F.coalesce("x.n", F.lit(0)).alias("rejected"), "files")
            .withColumn("rejected_share", F.col("rejected") / F.col("files")))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each week's new recordings lie from all earlier ones, feature by feature.

    ``distance`` is the greatest difference between the shares of values up to any number (0: alike, 1: apart).
    It shows when devices, or the way they are worn, change.
    """
    stored = read_table(spark, base_dir, RECORDING_FILES)
    files = usable_recordings(stored, ingest.TRIAL_FOLDER).join(stored.select("path", "modified_at"), "path")
    weeks = build_feature_table(spark, base_dir).join(
        files.select("recording_id", week_of(F.col("modified_at")).alias("week")), "recording_id")
    named = F.arrays_zip(F.array(*map(F.lit, FEATURE_NAMES)).alias("feature"), F.col("features").alias("value"))
    values = store(weeks.select("week", F.explode(named).alias("x")).select("week", "x.*"), scratch_path(spark, "weekly-features"))
    first = values.agg(F.min("week")).first()[0]
    week_number = F.floor(F.date_diff("week", F.lit(first).cast("date")) / 7).cast("int")
    distances = period_distances(values.select("feature", week_number.alias("period"), "value"))
    return distances.select(F.date_add(F.lit(first).cast("date"), F.col("period") * 7).alias("week"), "feature",
                            "recordings", "earlier", "distance")


# ---------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables.

SENSOR_DROPOUTS_SQL = ingest.INGEST_RECORDINGS_SQL.removesuffix("SELECT * FROM clean") + f""",
ends AS (SELECT recording_id, max(sample_idx) + 1 AS positions FROM clean GROUP BY recording_id),
present AS (
  {" UNION ALL ".join(f"SELECT recording_id, '{c}' AS channel, sample_idx FROM clean WHERE {c} IS NOT NULL" for c in CHANNELS)}
),
edges AS (
  SELECT recording_id, channel, sample_idx FROM present
  UNION ALL SELECT recording_id, unnest({CHANNELS}), -1 FROM ends
  UNION ALL SELECT recording_id, unnest({CHANNELS}), positions FROM ends
),
gaps AS (
  SELECT *, sample_idx - lag(sample_idx) OVER (PARTITION BY recording_id, channel ORDER BY sample_idx) - 1 AS gap FROM edges
)
SELECT recording_id, channel, any_value(positions) AS positions, CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing,
  coalesce(sum(gap), 0) / any_value(positions) AS missing_share, count(*) FILTER (gap > 0) AS gaps,
  coalesce(max(gap), 0) / 100 AS longest_gap_s
FROM gaps JOIN ends USING (recording_id) GROUP BY recording_id, channel"""

QUARANTINE_REPORT_SQL = ingest.VALIDATE_RECORDINGS_SQL.rpartition("\nSELECT")[0] + """,
placed AS (
  SELECT CAST(date_trunc('week', modified_at AT TIME ZONE 'UTC') AS DATE) AS week, folder, reason
  FROM recording_files JOIN verdict USING (path)
),
totals AS (SELECT week, folder, count(*) AS files, count(reason) AS bad FROM placed GROUP BY ALL)
SELECT week, folder, reason, count(*) AS rejected, any_value(files) AS files, count(*) / any_value(files) AS rejected_share
FROM placed JOIN totals USING (week, folder) WHERE reason IS NOT NULL GROUP BY week, folder, reason
UNION ALL SELECT week, folder, NULL, 0, files, 0 FROM totals WHERE bad = 0"""
