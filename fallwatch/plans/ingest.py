"""Load jobs over the stored listing and decoded samples.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the
stored tables, and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the tables (registered as views under their names);
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fallwatch.functions.channels import CHANNELS
from fallwatch.operators import features as feat
from fallwatch.sources import recordings as rec
from fallwatch.sources.tables import RECORDING_FILES, SENSOR_SAMPLES, read_table

# Folder the upload service stores trials in; the load step lists it non-recursively.
TRIAL_FOLDER = "/mnt/wear/trials/"


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RECORDING_FILES)


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SENSOR_SAMPLES)


def scan_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.scan_recordings(_files(spark, base_dir), TRIAL_FOLDER)


def recording_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.recording_metadata(scan_recordings(spark, base_dir))


def validate_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.validate_recordings(_files(spark, base_dir), _samples(spark, base_dir), TRIAL_FOLDER)


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.quarantine(_files(spark, base_dir), _samples(spark, base_dir), TRIAL_FOLDER)


def dedupe_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.dedupe_samples(_samples(spark, base_dir))


def select_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.select_channels(_samples(spark, base_dir))


def time_to_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.time_to_seconds(_samples(spark, base_dir))


def derive_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.derive_label(recording_metadata(spark, base_dir))


def subject_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.subject_split(recording_metadata(spark, base_dir))


def accepted_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.accepted_recordings(_files(spark, base_dir), _samples(spark, base_dir), TRIAL_FOLDER)


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.split_counts(accepted_recordings(spark, base_dir))


def ingest_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.ingest_recordings(_files(spark, base_dir), _samples(spark, base_dir), TRIAL_FOLDER)


def _channel_stat(stat: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return feat.channel_stat(ingest_recordings(spark, base_dir), stat)
    job.__name__ = f"channel_{stat}"
    job.__doc__ = f"Per recording and channel: the {stat} of its clean samples."
    return job


channel_mean = _channel_stat("mean")
channel_std = _channel_stat("std")
channel_var = _channel_stat("var")
channel_min = _channel_stat("min")
channel_max = _channel_stat("max")
channel_range = _channel_stat("range")
channel_rms = _channel_stat("rms")


def recording_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.recording_features(ingest_recordings(spark, base_dir))


def labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with split, before label encoding."""
    return feat.features_with_split(ingest_recordings(spark, base_dir))


def encode_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.encode_label(labelled_features(spark, base_dir)).select(
        "recording_id", "split", "fall", "label")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.class_distribution(feat.encode_label(labelled_features(spark, base_dir)))


def feature_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_preview(labelled_features(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables.

_LISTED_SQL = f"""
listed AS (
  SELECT path, file_name, size_bytes, modified_at FROM recording_files
  WHERE folder = '{TRIAL_FOLDER}' AND suffix(file_name, '.mat')
),
toks AS (
  SELECT path, regexp_replace(file_name, '\\.mat$', '') AS recording_id,
         string_split(regexp_replace(file_name, '\\.mat$', ''), '.') AS t
  FROM listed
),
parsed AS (
  SELECT path, recording_id,
    CASE WHEN regexp_full_match(regexp_replace(t[1], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(t[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(regexp_replace(t[3], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(t[3], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS r,
    CASE WHEN regexp_full_match(regexp_replace(t[4], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(t[4], '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS s
  FROM toks
),
meta AS (
  SELECT path, recording_id,
    CASE WHEN m IS NOT NULL AND r IS NOT NULL AND s IS NOT NULL THEN m END AS movement,
    CASE WHEN m IS NOT NULL AND r IS NOT NULL AND s IS NOT NULL THEN r END AS repetition,
    CASE WHEN m IS NOT NULL AND r IS NOT NULL AND s IS NOT NULL THEN s END AS subject,
    (m IS NOT NULL AND r IS NOT NULL AND s IS NOT NULL) AS valid
  FROM parsed
)"""

_VERDICT_SQL = _LISTED_SQL + """,
has_rows AS (SELECT DISTINCT path FROM sensor_samples),
verdict AS (
  SELECT f.path,
    CASE WHEN m.valid IS NULL THEN 'not_listed'
         WHEN NOT m.valid THEN 'bad_name'
         WHEN f.matrix_name IS NULL OR f.matrix_name <> 'newData' THEN 'no_matrix'
         WHEN f.n_cols IS NULL OR f.n_cols < 10 THEN 'too_few_columns'
         WHEN h.path IS NULL THEN 'empty' END AS reason
  FROM recording_files f LEFT JOIN meta m USING (path) LEFT JOIN has_rows h USING (path)
),
accepted AS (
  SELECT m.* FROM meta m JOIN verdict v USING (path) WHERE v.reason IS NULL
)"""

_CHANNEL_LIST = ", ".join(CHANNELS)

_CLEAN_SQL = _VERDICT_SQL + f""",
dedup AS (
  SELECT path, row_idx, k.tempo AS tempo, {", ".join(f"k.{c} AS {c}" for c in CHANNELS)}
  FROM (SELECT path, row_idx,
          arg_min({{'tempo': tempo, {", ".join(f"'{c}': {c}" for c in CHANNELS)}}}, received_at) AS k
        FROM sensor_samples GROUP BY path, row_idx)
),
clean AS (
  SELECT a.recording_id, a.movement, a.repetition, a.subject, d.row_idx AS sample_idx,
    d.tempo * 0.01 AS time_s,
    {", ".join(f"CASE WHEN isnan(d.{c}) THEN NULL ELSE d.{c} END AS {c}" for c in CHANNELS)}
  FROM dedup d JOIN accepted a USING (path)
)"""

SCAN_RECORDINGS_SQL = "WITH" + _LISTED_SQL + "\nSELECT * FROM listed"

RECORDING_METADATA_SQL = "WITH" + _LISTED_SQL + "\nSELECT * FROM meta"

VALIDATE_RECORDINGS_SQL = ("WITH" + _VERDICT_SQL +
                           "\nSELECT path, reason IS NULL AS accepted, reason FROM verdict")

DEDUPE_SAMPLES_SQL = f"""
SELECT path, row_idx, k.tempo AS tempo, {", ".join(f"k.{c} AS {c}" for c in CHANNELS)},
  k.extra AS extra, received_at
FROM (SELECT path, row_idx, min(received_at) AS received_at,
        arg_min({{'tempo': tempo, {", ".join(f"'{c}': {c}" for c in CHANNELS)}, 'extra': extra}},
                received_at) AS k
      FROM sensor_samples GROUP BY path, row_idx)"""

SELECT_CHANNELS_SQL = f"SELECT path, row_idx, tempo, {_CHANNEL_LIST} FROM sensor_samples"

TIME_TO_SECONDS_SQL = "SELECT path, row_idx, tempo * 0.01 AS time_s FROM sensor_samples"

DERIVE_LABEL_SQL = ("WITH" + _LISTED_SQL + "\nSELECT recording_id, movement, "
                    "CASE WHEN movement = 2 THEN 'yes' ELSE 'no' END AS fall FROM meta WHERE valid")

SUBJECT_SPLIT_SQL = ("WITH" + _LISTED_SQL + "\nSELECT recording_id, subject, "
                     "CASE WHEN subject <= 18 THEN 'train' ELSE 'test' END AS split FROM meta WHERE valid")

SPLIT_COUNTS_SQL = ("WITH" + _VERDICT_SQL + "\nSELECT CASE WHEN subject <= 18 THEN 'train' ELSE 'test' END"
                    " AS split, count(*) AS recordings FROM accepted GROUP BY 1")

INGEST_RECORDINGS_SQL = "WITH" + _CLEAN_SQL + "\nSELECT * FROM clean"

_STAT_SQL = {
    "mean": "avg({c})",
    "std": "stddev_samp({c})",
    "var": "var_samp({c})",
    "min": "min({c})",
    "max": "max({c})",
    "range": "max({c}) - min({c})",
    "rms": "sqrt(avg({c} * {c}))",
}


def _channel_stat_sql(stat: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT recording_id, '{c}' AS channel, CAST({_STAT_SQL[stat].format(c=c)} AS DOUBLE) AS value "
        f"FROM clean GROUP BY recording_id" for c in CHANNELS)
    return "WITH" + _CLEAN_SQL + "\n" + parts


CHANNEL_MEAN_SQL = _channel_stat_sql("mean")
CHANNEL_STD_SQL = _channel_stat_sql("std")
CHANNEL_VAR_SQL = _channel_stat_sql("var")
CHANNEL_MIN_SQL = _channel_stat_sql("min")
CHANNEL_MAX_SQL = _channel_stat_sql("max")
CHANNEL_RANGE_SQL = _channel_stat_sql("range")
CHANNEL_RMS_SQL = _channel_stat_sql("rms")

_FEATURE_LIST_SQL = "[" + ", ".join(
    f"CAST({_STAT_SQL[s].format(c=c)} AS DOUBLE)" for c in CHANNELS for s in _STAT_SQL) + "]"

_FEATURES_CTE = _CLEAN_SQL + f""",
feats AS (
  SELECT recording_id, any_value(subject) AS subject, any_value(repetition) AS repetition,
    CASE WHEN any_value(movement) = 2 THEN 'yes' ELSE 'no' END AS fall,
    CASE WHEN any_value(subject) <= 18 THEN 'train' ELSE 'test' END AS split,
    {_FEATURE_LIST_SQL} AS features
  FROM clean GROUP BY recording_id
)"""

RECORDING_FEATURES_SQL = "WITH" + _FEATURES_CTE + "\nSELECT recording_id, subject, fall, features FROM feats"

ENCODE_LABEL_SQL = ("WITH" + _FEATURES_CTE + "\nSELECT recording_id, split, fall, "
                    "CASE WHEN fall = 'yes' THEN 1 ELSE 0 END AS label FROM feats")

CLASS_DISTRIBUTION_SQL = ("WITH" + _FEATURES_CTE + "\nSELECT CASE WHEN fall = 'yes' THEN 1 ELSE 0 END AS label, "
                          "count(*) AS recordings FROM feats WHERE split = 'train' GROUP BY 1")

FEATURE_PREVIEW_SQL = "WITH" + _FEATURES_CTE + """
SELECT split, rank, recording_id, subject, fall, features FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY split ORDER BY recording_id) AS INTEGER) AS rank FROM feats)
WHERE rank <= 5"""

BUILD_FEATURE_TABLE_SQL = "WITH" + _FEATURES_CTE + """
SELECT recording_id, subject, repetition, split, fall,
  CASE WHEN fall = 'yes' THEN 1 ELSE 0 END AS label, features FROM feats"""

FEATURES_SQL_CTE = _FEATURES_CTE

