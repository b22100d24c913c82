"""Ingest of trial recordings: listing, name parsing, validation and clean samples.

A trial is stored as one file named ``M.x.R.VO.mat`` (movement, an unparsed
token, repetition, volunteer) whose matrix ``newData`` has been decoded into
one ``sensor_samples`` row per matrix row.  Files that cannot be used are
given a reason and quarantined instead of aborting the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.channels import CHANNELS, SAMPLE_RATE_HZ, TIME_COLUMN, nan_to_null

MATRIX_NAME = "newData"
MIN_COLUMNS = 10
SUFFIX = ".mat"

# Verdict reasons, in the order they are tested.
REASONS = ["not_listed", "bad_name", "no_matrix", "too_few_columns", "empty"]


def scan_recordings(files: DataFrame, folder: str) -> DataFrame:
    """Files directly inside ``folder`` whose name ends in '.mat' (case-sensitive)."""
    return (files
            .filter((F.col("folder") == F.lit(folder)) & F.col("file_name").endswith(SUFFIX))
            .select("path", "file_name", "size_bytes", "modified_at"))


def _int_token(tokens: Column, i: int) -> Column:
    raw = F.get(tokens, i)
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def name_tokens(stem: Column) -> dict[str, Column]:
    """Movement, repetition and subject (tokens 0, 2, 3) of a file stem; all null if one is not an integer."""
    tokens = F.split(stem, r"\.", -1)
    found = {name: _int_token(tokens, i) for name, i in (("movement", 0), ("repetition", 2), ("subject", 3))}
    valid = reduce(lambda a, b: a & b, [c.isNotNull() for c in found.values()])
    return {name: F.when(valid, c) for name, c in found.items()}


def recording_metadata(listed: DataFrame) -> DataFrame:
    """Parse movement, repetition and volunteer (tokens 0, 2, 3 of the stem).

    The stem is the file name without its final '.mat' and is the recording id.
    ``valid`` is false, with all three integers null, when any token is
    missing, empty or not an integer.
    """
    stem = F.regexp_replace(F.col("file_name"), r"\.mat$", "")
    return (listed.select("path", stem.alias("recording_id"), *[c.alias(n) for n, c in name_tokens(stem).items()])
            .withColumn("valid", F.col("movement").isNotNull()))


def sample_paths(samples: DataFrame) -> DataFrame:
    """Distinct paths that have at least one decoded row (map-side partial distinct)."""
    return samples.select("path").distinct().withColumn("_has_rows", F.lit(True))


def _listing_reason() -> Column:
    """Why a file's listing entry alone rules it out; null if it does not."""
    return (F.when(F.col("valid").isNull(), "not_listed")
            .when(~F.col("valid"), "bad_name")
            .when(~F.coalesce(F.col("matrix_name") == F.lit(MATRIX_NAME), F.lit(False)), "no_matrix")
            .when(F.col("n_cols").isNull() | (F.col("n_cols") < MIN_COLUMNS), "too_few_columns"))


def validate_recordings(files: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """One accept/reject verdict per stored file, with the first reason that applies."""
    meta = recording_metadata(scan_recordings(files, folder)).select("path", "valid")
    judged = (files.select("path", "matrix_name", "n_cols")
              .join(meta, "path", "left")
              .join(sample_paths(samples), "path", "left"))
    reason = F.coalesce(_listing_reason(), F.when(F.col("_has_rows").isNull(), "empty"))
    return judged.select("path", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_recordings(files: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """Accepted files with their parsed metadata (one row per recording)."""
    verdicts = validate_recordings(files, samples, folder).filter("accepted").select("path")
    meta = recording_metadata(scan_recordings(files, folder))
    return meta.join(verdicts, "path").drop("valid")


def usable_recordings(files: DataFrame, folder: str) -> DataFrame:
    """Files that the listing accepts, with their parsed metadata.

    Some may have no samples.  A join to the samples drops these, so jobs on samples need not look for them first.
    """
    listed = recording_metadata(scan_recordings(files, folder))
    return (listed.join(files.select("path", "matrix_name", "n_cols"), "path")
            .where(_listing_reason().isNull()).select(*[c for c in listed.columns if c != "valid"]))


def quarantine(files: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """Rejected files with their reason."""
    return (validate_recordings(files, samples, folder)
            .filter(~F.col("accepted")).select("path", "reason"))


def first_arrivals(samples: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per (path, row_idx): the values of the earliest-received copy.

    ``min_by`` is a partial aggregate, so a hot file's repeats are combined on
    the map side before the shuffle on (path, row_idx).  Each column has a
    ``min_by`` of its own, which lets Spark aggregate numbers by hash instead of
    sorting; copies that arrived at the same moment are equal.
    """
    return (samples.groupBy("path", "row_idx")
            .agg(*[F.min_by(c, "received_at").alias(c) for c in value_cols], F.min("received_at").alias("received_at")))


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per (path, row_idx), as first delivered (earliest received_at)."""
    value_cols = [c for c in samples.columns if c not in ("path", "row_idx", "received_at")]
    return first_arrivals(samples, value_cols).select(*samples.columns)


def select_channels(samples: DataFrame) -> DataFrame:
    """The time column and the nine sensor channels as doubles; extra columns dropped."""
    return samples.select("path", "row_idx",
                          *[F.col(c).cast("double").alias(c) for c in [TIME_COLUMN, *CHANNELS]])


def time_to_seconds(samples: DataFrame, rate_hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Sample counter to seconds; the counter is not re-based."""
    return samples.select("path", "row_idx", (F.col(TIME_COLUMN) * F.lit(1.0 / rate_hz)).alias("time_s"))


CLEAN_COLUMNS = ["recording_id", "movement", "repetition", "subject", "sample_idx", "time_s", *CHANNELS]


def clean_samples(samples: DataFrame, accepted: DataFrame, rate_hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Drop repeated deliveries, keep accepted files, convert NaN to null.

    De-duplication shuffles on (path, row_idx), which spreads even a file
    holding a large share of all rows over every task; the join to accepted
    files (one row per file) follows, where AQE either broadcasts the file
    side once measured or splits skewed partitions.  Repeated deliveries keep
    the values of their earliest copy.
    """
    rows = samples.select("path", "row_idx", "received_at", TIME_COLUMN, *CHANNELS)
    distinct_rows = first_arrivals(rows, [TIME_COLUMN, *CHANNELS]).join(accepted, "path")
    return distinct_rows.select(
        "recording_id", "movement", "repetition", "subject",
        F.col("row_idx").alias("sample_idx"),
        (F.col(TIME_COLUMN) * F.lit(1.0 / rate_hz)).alias("time_s"),
        *[nan_to_null(F.col(c)).alias(c) for c in CHANNELS],
    )


def ingest_recordings(files: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """Clean sample table keyed by (recording_id, sample_idx), with metadata."""
    return clean_samples(samples, usable_recordings(files, folder))
