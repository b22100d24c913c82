"""Binary classification metrics as column expressions over confusion counts.

Class 1 (a fall) is positive.  Every ratio whose denominator is zero is 0,
matching the usual convention for precision, recall and F-scores; plain
division by zero would raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]


def accuracy() -> Column:
    return ratio(F.col("tp") + F.col("tn"), F.col("rows"))


def precision() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f_beta(beta: float) -> Column:
    b2 = float(beta) ** 2
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return ratio((1 + b2) * tp, (1 + b2) * tp + b2 * fn + fp)


def mcc() -> Column:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return ratio(tp * tn - fp * fn, den)


def all_metrics() -> list[Column]:
    return [accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"),
            f_beta(1).alias("f1"), f_beta(2).alias("f2"), f_beta(4).alias("f4"), mcc().alias("mcc")]
