"""Drift of numeric features: each period's values against those of all earlier periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.operators.ordering import running_totals


def period_distances(values: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov distance between each period's values and all earlier ones.

    ``values`` has ``feature``, ``period`` (a whole number, not negative) and ``value``.  Returns ``feature``,
    ``period``, ``recordings`` and ``earlier`` (values that are not null, of the period and before it) and
    ``distance``, null where one of them is 0.

    Comparing every period with all before it would read early values again for each later period.  Instead,
    a value meets the earlier ones level by level: two periods differ first at one binary digit, and there the
    earlier one has 0 and the later one 1.  So one running count for each digit finds every pair of periods
    once, and the work grows with the logarithm of their number.
    """
    present = values.where(F.col("value").isNotNull()).groupBy("feature", "period", "value").agg(F.count("*").alias("n"))
    last = values.agg(F.max("period")).first()[0] or 0
    digits = F.sequence(F.lit(0), F.lit(max(int(last).bit_length(), 1) - 1))
    placed = present.select("feature", "period", "value", "n", F.explode(digits).alias("digit"))
    later = F.expr("shiftright(period, digit) & 1") == 1
    # Rows are one for each different value, with the later periods that have it.
    merged = placed.groupBy("feature", "digit", F.expr("shiftright(period, digit + 1)").alias("prefix"), "value").agg(
        F.coalesce(F.sum(F.when(~later, F.col("n"))), F.lit(0)).alias("before"),
        F.collect_list(F.when(later, F.col("period"))).alias("periods"))
    counted = running_totals(merged, ["feature", "digit", "prefix"], [F.col("value")], {"up_to": F.col("before")})
    earlier = (counted.select("feature", "value", "before", "up_to", F.explode("periods").alias("period"))
               .groupBy("feature", "period", "value").agg(F.sum("up_to").alias("up_to"), F.sum("before").alias("before")))
    own = running_totals(present, ["feature", "period"], [F.col("value")], {"own": F.col("n")})

    # There is one row for each feature and period here.
    sizes = values.groupBy("feature", "period").agg(F.count("value").alias("recordings"))
    sizes = running_totals(sizes, ["feature"], [F.col("period")], {"so_far": F.col("recordings")}).select(
        "feature", "period", "recordings", (F.col("so_far") - F.col("recordings")).alias("earlier"))

    def gap(own_count, earlier_count):
        return F.abs(own_count / F.col("recordings") - earlier_count / F.col("earlier"))

    # The shares differ most at one of the period's values or just below it.
    at_value = gap(F.col("own"), F.col("up_to"))
    below = gap(F.col("own") - F.col("n"), F.col("up_to") - F.col("before"))
    distances = (own.join(earlier, ["feature", "period", "value"])
                 .join(sizes.where("earlier > 0"), ["feature", "period"])
                 .groupBy("feature", "period").agg(F.max(F.greatest(at_value, below)).alias("distance")))
    return sizes.join(distances, ["feature", "period"], "left")
