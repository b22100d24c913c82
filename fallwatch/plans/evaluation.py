"""Reports over exported model scores: one row per model run (and fold).

Scoring jobs export one row per model run and scored recording; an export
row repeated under the same ``score_id`` counts once.  The ``*_SQL``
constants state each report in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import classification as cls
from fallwatch.operators import evaluation as ev
from fallwatch.operators.comparison import compare_pairs
from fallwatch.sources.recordings import name_tokens
from fallwatch.sources.tables import MODEL_SCORES, read_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.distinct_scores(read_table(spark, base_dir, MODEL_SCORES))


def _metric(name: str, *columns):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        counts = ev.confusion_counts(_scores(spark, base_dir), ["run_id"])
        return counts.select("run_id", "rows", *[make().alias(alias) for alias, make in columns])
    job.__name__ = name
    job.__doc__ = f"Per model run: {name} of the predicted classes (class 1 positive)."
    return job


accuracy = _metric("accuracy", ("accuracy", cls.accuracy))
precision = _metric("precision", ("precision", cls.precision))
recall = _metric("recall", ("recall", cls.recall))
f_beta = _metric("f_beta", ("f2", lambda: cls.f_beta(2)), ("f4", lambda: cls.f_beta(4)))
fall_f1 = _metric("fall_f1", ("f1", lambda: cls.f_beta(1)))
mcc = _metric("mcc", ("mcc", cls.mcc))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scores(spark, base_dir), ["run_id"])


def fold_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    folded = _scores(spark, base_dir).filter(F.col("fold").isNotNull())
    return ev.confusion_matrix(folded, ["run_id", "fold"])


def error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed falls and false alarms of each model run by movement and by volunteer.

    Both are read from the recording's name and are null, a group of their own, where it does not parse.
    """
    names = name_tokens(F.col("recording_id"))
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), names[d].alias("value")) for d in ("movement", "subject")])
    missed, false_alarm = "label = 1 and prediction = 0", "label = 0 and prediction = 1"
    return (_scores(spark, base_dir).select("run_id", "label", "prediction", F.explode(groups).alias("g"))
            .groupBy("run_id", "g.dimension", "g.value")
            .agg(F.count("*").alias("rows"), F.count_if(F.expr("label = 1")).alias("falls"),
                 F.count_if(F.expr(missed)).alias("missed"), F.count_if(F.expr(false_alarm)).alias("false_alarms"))
            .withColumn("error_rate", (F.col("missed") + F.col("false_alarms")) / F.col("rows")))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_curve(_scores(spark, base_dir), ["run_id"])


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area per run; a run without any scored row reports 0 rows and no area."""
    scores = _scores(spark, base_dir)
    runs = scores.select("run_id").distinct()
    auc = ev.roc_auc(scores, ["run_id"])
    return (runs.join(auc, "run_id", "left")
            .select("run_id", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "auc"))


def fold_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    folded = _scores(spark, base_dir).filter(F.col("fold").isNotNull())
    by = ["run_id", "fold"]
    curve = ev.roc_curve(folded, by)
    auc = ev.roc_auc(folded, by).select(*by, "auc")
    return curve.join(auc, by).select(*by, "point", "threshold", "fpr", "tpr", "auc")


def _report(scored: DataFrame, by: list[str]) -> DataFrame:
    metrics = ev.metric_table(scored, by)
    auc = ev.roc_auc(scored, by).select(*[F.col(b).alias(f"_a_{b}") for b in by], "auc")
    cond = None
    for b in by:
        c = metrics[b].eqNullSafe(auc[f"_a_{b}"])
        cond = c if cond is None else cond & c
    return metrics.join(auc, cond, "left").drop(*[f"_a_{b}" for b in by])


def holdout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    held_out = _scores(spark, base_dir).filter(F.col("fold").isNull())
    return _report(held_out, ["run_id"]).select(
        "run_id", "rows", "accuracy", "precision", "recall", "f1", "f2", "f4", "mcc", "auc")


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = _scores(spark, base_dir)
    models = scores.groupBy("run_id").agg(F.min("model").alias("model"))
    report = _report(scores, ["run_id", "fold"])
    return report.join(models, "run_id").select(
        "run_id", "fold", "model", "rows", "accuracy", "precision", "recall", "f1", "f2", "f4",
        "mcc", "auc")


def choose_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarm threshold of each model run, chosen by F2 on its cross-validation scores, and its gain on held-out volunteers.

    ``default_f2`` is that of the exported predictions.  Held-out rows never affect the threshold.
    """
    scores = _scores(spark, base_dir)
    usable = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    chosen = ev.best_thresholds(usable.where("fold IS NOT NULL"), ["run_id"]).withColumnRenamed("f2", "cv_f2")
    held_out = usable.where("fold IS NULL").join(chosen.select("run_id", "threshold"), "run_id", "left")
    above = held_out.withColumn("prediction", F.when(F.col("score") >= F.col("threshold"), 1).otherwise(0))
    default = ev.confusion_counts(held_out, ["run_id"]).select("run_id", cls.f_beta(2).alias("default_f2"))
    test = ev.confusion_counts(above.where("threshold IS NOT NULL"), ["run_id"]).select("run_id", cls.f_beta(2).alias("test_f2"))
    return (scores.select("run_id").distinct().join(chosen, "run_id", "left").join(test, "run_id", "left")
            .join(default, "run_id", "left").select("run_id", "threshold", "cv_f2", "test_f2", "default_f2"))


def compare_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two model runs: is one right on held-out recordings more often than chance explains?"""
    return compare_pairs(read_table(spark, base_dir, MODEL_SCORES).where("fold IS NULL"))


def write_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the per-run, per-fold report as Parquet and continue from the stored copy."""
    from fallwatch.session import scratch_path
    from fallwatch.sources.sinks import store
    out = out_dir or scratch_path(spark, "results")
    return store(run_report(spark, base_dir), f"{out}/run_report")


# ---------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables.

_COUNTS = """
s AS (SELECT DISTINCT * FROM model_scores),
c AS (
  SELECT {by}, count(*) AS rows,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM s {where} GROUP BY {by}
)"""

_METRICS = {
    "accuracy": "CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / rows END",
    "precision": "CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END",
    "recall": "CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END",
    "f1": "CASE WHEN 2*tp + fn + fp = 0 THEN 0.0 ELSE 2.0*tp / (2*tp + fn + fp) END",
    "f2": "CASE WHEN 5*tp + 4*fn + fp = 0 THEN 0.0 ELSE 5.0*tp / (5*tp + 4*fn + fp) END",
    "f4": "CASE WHEN 17*tp + 16*fn + fp = 0 THEN 0.0 ELSE 17.0*tp / (17*tp + 16*fn + fp) END",
    "mcc": ("CASE WHEN (tp+fp)*(tp+fn)*(tn+fp)*(tn+fn) = 0 THEN 0.0 ELSE "
            "(tp::DOUBLE*tn - fp::DOUBLE*fn) / sqrt((tp+fp)::DOUBLE*(tp+fn)*(tn+fp)*(tn+fn)) END"),
}


def _metric_sql(*names: str) -> str:
    cols = ", ".join(f"{_METRICS[n]} AS {n}" for n in names)
    return "WITH" + _COUNTS.format(by="run_id", where="") + f"\nSELECT run_id, rows, {cols} FROM c"


ACCURACY_SQL = _metric_sql("accuracy")
PRECISION_SQL = _metric_sql("precision")
RECALL_SQL = _metric_sql("recall")
F_BETA_SQL = _metric_sql("f2", "f4")
FALL_F1_SQL = _metric_sql("f1")
MCC_SQL = _metric_sql("mcc")


def _confusion_sql(by: str, where: str) -> str:
    return "WITH" + _COUNTS.format(by=by, where=where) + f"""
SELECT {by}, l AS label, p AS prediction, n AS count FROM (
  SELECT {by}, 0 AS l, 0 AS p, tn AS n FROM c UNION ALL
  SELECT {by}, 0, 1, fp FROM c UNION ALL
  SELECT {by}, 1, 0, fn FROM c UNION ALL
  SELECT {by}, 1, 1, tp FROM c)"""


CONFUSION_MATRIX_SQL = _confusion_sql("run_id", "")
FOLD_CONFUSION_SQL = _confusion_sql("run_id, fold", "WHERE fold IS NOT NULL")


def _roc_ctes(by: str, where: str) -> str:
    part = by
    return f"""
s AS (SELECT DISTINCT * FROM model_scores),
steps AS (
  SELECT {by}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s WHERE score IS NOT NULL {where} GROUP BY {by}, score
),
cum AS (
  SELECT *, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps, row_number() OVER w AS r,
    count(*) OVER (PARTITION BY {part}) AS nthr,
    lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg
  FROM steps WINDOW w AS (PARTITION BY {part} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot AS (
  SELECT {by}, sum(pos) AS npos, sum(neg) AS nneg, sum(neg * (tps - pos / 2.0)) AS pairs
  FROM cum GROUP BY {by}
),
auc AS (
  SELECT {by}, npos + nneg AS scored_rows, CASE WHEN npos > 0 AND nneg > 0 THEN pairs / (npos::DOUBLE * nneg) END AS auc FROM tot
),
curve AS (
  SELECT {by}, 0 AS point, NULL::DOUBLE AS threshold,
    CASE WHEN nneg > 0 THEN 0.0 END AS fpr, CASE WHEN npos > 0 THEN 0.0 END AS tpr FROM tot
  UNION ALL
  SELECT {by}, CAST(row_number() OVER (PARTITION BY {part} ORDER BY r) AS INTEGER), score,
    CASE WHEN nneg > 0 THEN fps::DOUBLE / nneg END, CASE WHEN npos > 0 THEN tps::DOUBLE / npos END
  FROM cum JOIN tot USING ({by})
  WHERE r = 1 OR r = nthr OR pos <> next_pos OR neg <> next_neg
)"""


ROC_CURVE_SQL = "WITH" + _roc_ctes("run_id", "") + "\nSELECT * FROM curve"

ROC_AUC_SQL = "WITH" + _roc_ctes("run_id", "") + """
SELECT r.run_id, coalesce(a.scored_rows, 0) AS rows, a.auc
FROM (SELECT DISTINCT run_id FROM model_scores) r LEFT JOIN auc a USING (run_id)"""

FOLD_ROC_SQL = "WITH" + _roc_ctes("run_id, fold", "AND fold IS NOT NULL") + """
SELECT run_id, fold, point, threshold, fpr, tpr, auc FROM curve JOIN auc USING (run_id, fold)"""

_ALL = ["accuracy", "precision", "recall", "f1", "f2", "f4", "mcc"]

HOLDOUT_REPORT_SQL = ("WITH" + _COUNTS.format(by="run_id", where="WHERE fold IS NULL") + ","
                      + _roc_ctes("run_id", "AND fold IS NULL").replace("s AS (SELECT DISTINCT * FROM model_scores),", "")
                      + f"""
SELECT c.run_id, c.rows AS rows, {", ".join(f"{_METRICS[n]} AS {n}" for n in _ALL)}, auc.auc
FROM c LEFT JOIN auc USING (run_id)""")

RUN_REPORT_SQL = ("WITH" + _COUNTS.format(by="run_id, fold", where="") + ","
                  + _roc_ctes("run_id, fold", "").replace("s AS (SELECT DISTINCT * FROM model_scores),", "")
                  .replace("USING (run_id, fold)", "ON cum.run_id = tot.run_id AND cum.fold IS NOT DISTINCT FROM tot.fold")
                  .replace("SELECT run_id, fold, CAST(row_number()", "SELECT cum.run_id, cum.fold, CAST(row_number()")
                  + f""",
m AS (SELECT run_id, min(model) AS model FROM s GROUP BY run_id)
SELECT c.run_id, c.fold, m.model, c.rows AS rows, {", ".join(f"{_METRICS[n]} AS {n}" for n in _ALL)}, auc.auc
FROM c JOIN m USING (run_id)
LEFT JOIN auc ON c.run_id = auc.run_id AND c.fold IS NOT DISTINCT FROM auc.fold""")

ERROR_BREAKDOWN_SQL = """
WITH scores AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
tokens AS (
  SELECT run_id, label, prediction, list_transform([1, 3, 4], lambda i:
    CASE WHEN regexp_full_match(trim(string_split(recording_id, '.')[i]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(string_split(recording_id, '.')[i]) AS INTEGER) END) AS t
  FROM scores
),
valid AS (SELECT *, t[1] IS NOT NULL AND t[2] IS NOT NULL AND t[3] IS NOT NULL AS ok FROM tokens),
grouped AS (
  SELECT *, 'movement' AS dimension, CASE WHEN ok THEN t[1] END AS value FROM valid
  UNION ALL SELECT *, 'subject', CASE WHEN ok THEN t[3] END FROM valid
)
SELECT run_id, dimension, value, count(*) AS rows, count(*) FILTER (label = 1) AS falls,
  count(*) FILTER (label = 1 AND prediction = 0) AS missed, count(*) FILTER (label = 0 AND prediction = 1) AS false_alarms,
  count(*) FILTER (label <> prediction) / count(*) AS error_rate
FROM grouped GROUP BY run_id, dimension, value"""

CHOOSE_THRESHOLDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores),
usable AS (SELECT * FROM s WHERE score IS NOT NULL AND NOT isnan(score)),
steps AS (
  SELECT run_id, score, sum(sum(label)) OVER w AS tp, sum(sum(1 - label)) OVER w AS fp,
    sum(sum(label)) OVER (PARTITION BY run_id) AS falls
  FROM usable WHERE fold IS NOT NULL GROUP BY run_id, score WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)
),
chosen AS (
  SELECT run_id, score AS threshold, 5 * tp / (tp + 4 * falls + fp) AS cv_f2 FROM steps WHERE falls > 0
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY 5 * tp / (tp + 4 * falls + fp) DESC, score DESC) = 1
),
held_out AS (
  SELECT run_id, any_value(threshold) AS threshold, count(*) FILTER (label = 1) AS falls,
    count(*) FILTER (label = 1 AND score >= threshold) AS tp, count(*) FILTER (score >= threshold) AS marked,
    count(*) FILTER (label = 1 AND prediction = 1) AS default_tp, count(*) FILTER (prediction = 1) AS default_marked
  FROM usable LEFT JOIN chosen USING (run_id) WHERE fold IS NULL GROUP BY run_id
)
SELECT run_id, c.threshold, cv_f2,
  CASE WHEN h.threshold IS NOT NULL THEN coalesce(5 * tp / nullif(4 * falls + marked, 0), 0) END AS test_f2,
  CASE WHEN h.run_id IS NOT NULL THEN coalesce(5 * default_tp / nullif(4 * falls + default_marked, 0), 0) END AS default_f2
FROM (SELECT DISTINCT run_id FROM s) LEFT JOIN chosen c USING (run_id) LEFT JOIN held_out h USING (run_id)"""

COMPARE_RUNS_SQL = """
WITH latest AS (
  SELECT run_id, recording_id, label = prediction AS ok FROM model_scores WHERE fold IS NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, recording_id ORDER BY score_id DESC) = 1
),
pairs AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS recordings,
    count(*) FILTER (a.ok AND NOT b.ok) AS only_a, count(*) FILTER (b.ok AND NOT a.ok) AS only_b
  FROM latest a JOIN latest b ON a.recording_id IS NOT DISTINCT FROM b.recording_id AND a.run_id < b.run_id GROUP BY ALL
)
SELECT *, least(1, 2 * list_sum(list_transform(range(0, least(only_a, only_b) + 1), lambda i: exp(
  lgamma(only_a + only_b + 1) - lgamma(i + 1) - lgamma(only_a + only_b - i + 1) - (only_a + only_b) * ln(2))))) AS p_value
FROM pairs"""
