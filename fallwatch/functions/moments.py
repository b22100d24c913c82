"""Mergeable moments of the channels, and the 63 features they determine.

The columns of channel ``c`` are ``c__n``, ``c__mean``, ``c__m2`` (sum of squared deviations), ``c__min``, ``c__max``
and ``c__sq`` (sum of squares).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fallwatch.functions.channels import CHANNELS, STATS


def moment_aggs() -> list[Column]:
    """Aggregates that make the moments of a group of samples."""
    aggs = []
    for c in CHANNELS:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 (F.var_pop(x) * F.count(x)).alias(f"{c}__m2"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"), F.sum(x * x).alias(f"{c}__sq")]
    return aggs


def merge_two_aggs() -> list[Column]:
    """Aggregates that merge the moments of a group of at most two rows (Chan et al.)."""
    aggs = []
    for c in CHANNELS:
        n, mean = F.col(f"{c}__n"), F.col(f"{c}__mean")
        total = F.sum(n)
        apart = F.max(mean) - F.min(mean)
        # With two rows, (n1 + n2)^2 - n1^2 - n2^2 = 2 n1 n2.
        between = F.try_divide(apart * apart * (total * total - F.sum(n * n)), 2 * total)
        aggs += [total.alias(f"{c}__n"), F.try_divide(F.sum(n * mean), total).alias(f"{c}__mean"),
                 (F.sum(f"{c}__m2") + F.coalesce(between, F.lit(0.0))).alias(f"{c}__m2"),
                 F.min(f"{c}__min").alias(f"{c}__min"), F.max(f"{c}__max").alias(f"{c}__max"),
                 F.sum(f"{c}__sq").alias(f"{c}__sq")]
    return aggs


def _stat(c: str, stat: str) -> Column:
    n, m2 = F.col(f"{c}__n"), F.col(f"{c}__m2")
    if stat == "std":
        return F.when(n > 1, F.sqrt(m2 / (n - 1)))
    if stat == "var":
        return F.when(n > 1, m2 / (n - 1))
    if stat == "range":
        return F.when(n > 0, F.col(f"{c}__max") - F.col(f"{c}__min"))
    if stat == "rms":
        return F.when(n > 0, F.sqrt(F.col(f"{c}__sq") / n))
    return F.when(n > 0, F.col(f"{c}__{stat}"))


def moment_features() -> Column:
    """The feature array (channel by channel), as the batch feature job defines it."""
    return F.array(*[_stat(c, s).cast("double") for c in CHANNELS for s in STATS])
