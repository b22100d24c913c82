"""The stored feature table and the model inputs derived from it.

``build_feature_table`` runs the whole feature job: validate and quarantine
files, clean the samples, compute the 63 statistics per recording, attach
split and label code, and store the result.  Every model job starts from the
stored table, so the sample scan and aggregation run once per build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators import features as feat
from fallwatch.operators import splits
from fallwatch.operators.decomposition import fit_pca, project_with
from fallwatch.operators.scaling import fit_scaler, no_null_feature
from fallwatch.operators.scaling import standardize as apply_scaler
from fallwatch.plans import ingest
from fallwatch.session import scratch_path
from fallwatch.sources import recordings as rec
from fallwatch.sources.sinks import store, write_results
from fallwatch.sources.tables import RECORDING_FILES, SENSOR_SAMPLES, read_table

DIM = len(FEATURE_NAMES)
TABLE_COLUMNS = ["recording_id", "subject", "repetition", "split", "fall", "label", "features"]


def run_feature_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    clean: DataFrame | None = None) -> dict[str, DataFrame]:
    """Quarantine, feature table and split counts, each written under ``out_dir``.

    Jobs that have stored the ``clean`` samples already pass them, so they are cleaned once.
    """
    out = out_dir or scratch_path(spark, "features")
    files = read_table(spark, base_dir, RECORDING_FILES)
    samples = read_table(spark, base_dir, SENSOR_SAMPLES)
    quarantined = store(rec.quarantine(files, samples, ingest.TRIAL_FOLDER), f"{out}/quarantine")
    if clean is None:
        clean = rec.ingest_recordings(files, samples, ingest.TRIAL_FOLDER)
    labelled = store(feat.features_with_split(clean), f"{out}/labelled")
    table = store(feat.encode_label(labelled).select(*TABLE_COLUMNS), f"{out}/features")
    counts = table.groupBy("split").agg(F.count(F.lit(1)).alias("recordings"))
    write_results(counts, f"{out}/split_counts")
    return {"features": table, "quarantine": quarantined,
            "split_counts": spark.read.parquet(f"{out}/split_counts")}


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_feature_job(spark, base_dir)["features"]


def fit_rows(table: DataFrame) -> DataFrame:
    """Training recordings whose 63 features are all present."""
    return table.filter((F.col("split") == "train") & no_null_feature())


def held_out_rows(table: DataFrame) -> DataFrame:
    return table.filter((F.col("split") == "test") & no_null_feature())


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.assemble_features(build_feature_table(spark, base_dir))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.class_weights(build_feature_table(spark, base_dir))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    table = build_feature_table(spark, base_dir)
    scaler = fit_scaler(table.filter(F.col("split") == "train"), DIM)
    return apply_scaler(table, scaler).select("recording_id", "split", "label", "features")


def _train(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_feature_table(spark, base_dir).filter(F.col("split") == "train")


def stratified_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.stratified_holdout(_train(spark, base_dir), seed=0).select("recording_id", "label", "part")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.stratified_folds(_train(spark, base_dir), k=10, seed=1).select("recording_id", "label", "fold")


def ordered_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.ordered_folds(_train(spark, base_dir), k=10).select("recording_id", "label", "fold")


# ---------------------------------------------------------------------------
# Principal components of the standardised training features.

def _variance_table(spark: SparkSession, fit: DataFrame) -> DataFrame:
    model = fit_pca(fit, DIM)
    total = float(model.eigenvalues.sum())
    rows, running = [], 0.0
    for c, value in enumerate(model.eigenvalues, start=1):
        ratio = float(value) / total if total > 0 else 0.0
        running += ratio
        rows.append((c, float(value), ratio, running))
    return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double, cumulative double")


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _variance_table(spark, fit_rows(build_feature_table(spark, base_dir)))


def pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    model = fit_pca(fit_rows(build_feature_table(spark, base_dir)), DIM)
    comps = model.components
    rows = [(FEATURE_NAMES[f], c + 1, -float(comps[f, c])) for c in range(comps.shape[1]) for f in range(DIM)]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


def pca_project(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    table = build_feature_table(spark, base_dir)
    model = fit_pca(fit_rows(table), DIM)
    rows = table.filter(no_null_feature())
    projected = project_with(rows, model, k)
    return projected.select("recording_id", F.posexplode("pcs").alias("_c", "value")).select(
        "recording_id", (F.col("_c") + 1).cast("int").alias("component"), "value")


def explore_pca_variance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """70/30 holdout of the training rows, scaling and PCA fitted on the 70%."""
    out = out_dir or scratch_path(spark, "pca-variance")
    table = run_feature_job(spark, base_dir, f"{out}/feature_job")["features"]
    parts = splits.stratified_holdout(fit_rows(table), seed=0)
    variance = _variance_table(spark, parts.filter(F.col("part") == "fit"))
    return store(variance, f"{out}/variance")


# ---------------------------------------------------------------------------
# The same results stated in plain SQL over the stored tables.

_TABLE_CTE = ingest.FEATURES_SQL_CTE + """,
ft AS (SELECT recording_id, subject, repetition, split, fall,
         CASE WHEN fall = 'yes' THEN 1 ELSE 0 END AS label, features FROM feats)"""

BUILD_FEATURE_TABLE_SQL = "WITH" + _TABLE_CTE + "\nSELECT * FROM ft"

ASSEMBLE_FEATURES_SQL = "WITH" + _TABLE_CTE + "\nSELECT recording_id, split, label, features FROM ft"

CLASS_WEIGHTS_SQL = ("WITH" + _TABLE_CTE + "\nSELECT recording_id, label, "
                     "CASE WHEN label = 1 THEN 10.0 ELSE 1.0 END AS weight FROM ft WHERE split = 'train'")

STANDARDIZE_SQL = "WITH" + _TABLE_CTE + """,
e AS (SELECT recording_id, split, label, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM ft),
st AS (SELECT i, avg(x) AS m, stddev_pop(x) AS s FROM e WHERE split = 'train' GROUP BY i),
z AS (
  SELECT e.recording_id, e.split, e.label, e.i,
    (e.x - st.m) / CASE WHEN st.s IS NULL OR st.s <= 1e-12 * greatest(1, abs(st.m)) THEN 1 ELSE st.s END AS z
  FROM e LEFT JOIN st USING (i)
)
SELECT recording_id, split, label, list(z ORDER BY i) AS features FROM z GROUP BY recording_id, split, label"""

STRATIFIED_HOLDOUT_SQL = "WITH" + _TABLE_CTE + """,
r AS (
  SELECT recording_id, label,
    row_number() OVER (PARTITION BY label ORDER BY md5('0:' || recording_id), recording_id) - 1 AS pos,
    count(*) OVER (PARTITION BY label) AS n
  FROM ft WHERE split = 'train'
)
SELECT recording_id, label, CASE WHEN pos < floor(n * 0.3 + 0.5) THEN 'validation' ELSE 'fit' END AS part FROM r"""

STRATIFIED_FOLDS_SQL = "WITH" + _TABLE_CTE + """
SELECT recording_id, label,
  CAST((row_number() OVER (PARTITION BY label ORDER BY md5('1:' || recording_id), recording_id) - 1) % 10
       AS INTEGER) AS fold
FROM ft WHERE split = 'train'"""

ORDERED_FOLDS_SQL = "WITH" + _TABLE_CTE + """,
r AS (
  SELECT recording_id, label, row_number() OVER (PARTITION BY label ORDER BY recording_id) - 1 AS pos,
    count(*) OVER (PARTITION BY label) AS n
  FROM ft WHERE split = 'train'
),
q AS (SELECT *, n // 10 AS q, n % 10 AS rem FROM r)
SELECT recording_id, label, CAST(CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1)
  ELSE rem + (pos - rem * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold FROM q"""
