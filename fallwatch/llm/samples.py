"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(rows: DataFrame, label: str) -> dict:
    """Number of rows of each non-null label."""
    return {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def sample_classes(rows: DataFrame, label: str, wanted: dict, key: str = "doc_id") -> DataFrame:
    """About ``wanted[c]`` rows of every class c, chosen by a hash of ``key``, so a rerun takes the same rows.

    ``wanted`` holds (number wanted, number there) of each class.
    """
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for c, (most, there) in wanted.items() for x in (c, min(1.0, most / there))])
    return rows.where(F.col(label).isNotNull() & (draw < share[F.col(label)]))
