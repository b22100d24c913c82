"""Evaluation of scored rows: confusion counts, metric reports and ROC curves.

Every operator takes grouping columns, so one pass covers all model runs and
folds.  A null grouping value (held-out rows have no fold) forms its own group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.functions import classification as cls
from fallwatch.operators.ordering import next_row_join, running_totals


def distinct_scores(scores: DataFrame, key: str = "score_id") -> DataFrame:
    """Repeated exports of a row (same id) count once."""
    return scores.dropDuplicates([key])


def confusion_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    return scored.groupBy(*by).agg(*cls.confusion_aggs())


def confusion_matrix(scored: DataFrame, by: list[str]) -> DataFrame:
    """All four (label, prediction) cells per group, empty cells counted as 0."""
    counts = confusion_counts(scored, by)
    cells = F.array(*[F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(c).alias("count"))
                      for y, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return (counts.select(*by, F.explode(cells).alias("_c"))
            .select(*by, F.col("_c.label").cast("int").alias("label"),
                    F.col("_c.prediction").cast("int").alias("prediction"),
                    F.col("_c.count").cast("long").alias("count")))


def metric_table(scored: DataFrame, by: list[str]) -> DataFrame:
    """rows plus accuracy, precision, recall, f1, f2, f4 and mcc per group."""
    return confusion_counts(scored, by).select(*by, "rows", *cls.all_metrics())


def _score_steps(scored: DataFrame, by: list[str]) -> DataFrame:
    """Distinct thresholds per group with the positives and negatives scored exactly there."""
    return (scored.filter(F.col("score").isNotNull())
            .groupBy(*by, "score")
            .agg(F.count_if(F.col("label") == 1).alias("pos"),
                 F.count_if(F.col("label") == 0).alias("neg")))


def roc_steps(scored: DataFrame, by: list[str]) -> DataFrame:
    """Cumulative true and false positives at each distinct threshold, descending.

    ``r`` numbers the thresholds from 1 within the group.
    """
    steps = _score_steps(scored, by)
    return running_totals(steps, by, [F.col("score").desc()],
                          {"tps": F.col("pos"), "fps": F.col("neg"), "r": F.lit(1)})


def _group_totals(steps: DataFrame, by: list[str]) -> DataFrame:
    return steps.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.count(F.lit(1)).alias("n_thresholds"),
        F.sum(F.col("neg") * (F.col("tps") - F.col("pos") / 2.0)).alias("_pairs"))


def _join_groups(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    if not by:
        return left.join(right, how=how) if how != "inner" else left.join(right)
    renamed = right.select(*[F.col(b).alias(f"_g_{b}") for b in by],
                           *[c for c in right.columns if c not in by])
    cond = reduce(lambda a, b: a & b, [left[b].eqNullSafe(renamed[f"_g_{b}"]) for b in by])
    return left.join(renamed, cond, how).drop(*[f"_g_{b}" for b in by])


def roc_auc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Trapezoid area under the exact ROC curve, per group.

    Equal to the share of (positive, negative) pairs where the positive scores
    higher, ties counting one half: each negative at threshold s pairs with
    the positives above s and half of those tied at s.  Null without both classes.
    """
    steps = roc_steps(scored, by)
    totals = _group_totals(steps, by)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return totals.select(*by, (F.col("n_pos") + F.col("n_neg")).alias("rows"), auc.alias("auc"))


def roc_curve(scored: DataFrame, by: list[str]) -> DataFrame:
    """ROC points per group: the origin, then each threshold that changes direction.

    A threshold other than the first and last is dropped when its step (new
    positives, new negatives) equals the next threshold's step, i.e. when it
    lies on a straight segment.  ``point`` numbers the kept points from 0.
    """
    steps = roc_steps(scored, by)
    totals = _group_totals(steps, by).select(*by, "n_pos", "n_neg", "n_thresholds")
    with_next = next_row_join(steps, by, "r", ["pos", "neg"])
    with_totals = _join_groups(with_next, totals, by)
    keep = ((F.col("r") == 1) | (F.col("r") == F.col("n_thresholds"))
            | (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg")))
    kept = with_totals.filter(keep)
    numbered = running_totals(kept, by, [F.col("r")], {"point": F.lit(1)})
    fpr = F.when(F.col("n_neg") > 0, F.col("fps") / F.col("n_neg").cast("double"))
    tpr = F.when(F.col("n_pos") > 0, F.col("tps") / F.col("n_pos").cast("double"))
    points = numbered.select(*by, F.col("point").cast("int").alias("point"),
                             F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    origin = totals.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(points)


def best_thresholds(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group: the score from which on rows should count as falls, by F2, and that F2.

    Of thresholds with equal F2 the greatest is taken.  Groups without a positive row are left out.
    """
    steps = roc_steps(scored, by)
    totals = _group_totals(steps, by).where("n_pos > 0").select(*by, "n_pos")
    hits, all_marked = 5 * F.col("tps"), F.col("tps") + 4 * F.col("n_pos") + F.col("fps")
    # Decimals tell apart fractions of large counts that are the same double.
    exact = hits.cast("decimal(19,0)") / all_marked.cast("decimal(19,0)")
    return (_join_groups(steps, totals, by)
            .groupBy(*by).agg(F.max(F.struct(exact.alias("f2"), "score", (hits / all_marked).alias("as_double"))).alias("best"))
            .select(*by, F.col("best.score").alias("threshold"), F.col("best.as_double").alias("f2")))
