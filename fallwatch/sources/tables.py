"""Readers for the stored tables this library works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDING_FILES = "recording_files"
SENSOR_SAMPLES = "sensor_samples"
MODEL_SCORES = "model_scores"
SEARCH_SCORES = "search_scores"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
