"""Result tables are persisted as Parquet in place of figures and console output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_results(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> str:
    """Write a result table; overwriting makes a re-run after a failure idempotent."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table and continue from the stored copy, cutting the lineage."""
    write_results(df, path)
    return df.sparkSession.read.parquet(path)
