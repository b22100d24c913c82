"""Per-recording signal statistics and the feature table built from them."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fallwatch.functions.channels import CHANNELS, FEATURE_NAMES, STATS, stat_expr

FALL_MOVEMENT = 2
TRAIN_MAX_SUBJECT = 18


def fall_label(movement_col: str = "movement"):
    """'yes' when the movement code is a fall, otherwise 'no'."""
    return F.when(F.col(movement_col) == F.lit(FALL_MOVEMENT), "yes").otherwise("no")


def split_of(subject_col: str = "subject"):
    """Volunteers up to 18 train the models; the rest are held out for testing."""
    return F.when(F.col(subject_col) <= F.lit(TRAIN_MAX_SUBJECT), "train").otherwise("test")


def derive_label(metadata: DataFrame) -> DataFrame:
    return (metadata.filter("valid")
            .select("recording_id", "movement", fall_label().alias("fall")))


def subject_split(metadata: DataFrame) -> DataFrame:
    return (metadata.filter("valid")
            .select("recording_id", "subject", split_of().alias("split")))


def channel_stat(clean: DataFrame, stat: str) -> DataFrame:
    """One statistic for every recording and channel, as a long table.

    A single partial aggregation per recording: the map side combines each
    hot recording's rows before anything is shuffled.
    """
    wide = clean.groupBy("recording_id").agg(
        *[stat_expr(c, stat).cast("double").alias(c) for c in CHANNELS])
    return wide.unpivot("recording_id", CHANNELS, "channel", "value")


def channel_stats_wide(clean: DataFrame) -> DataFrame:
    """All 63 statistics of a recording in one row, plus its metadata."""
    aggs = [stat_expr(c, s).cast("double").alias(f"{c}_{s}") for c in CHANNELS for s in STATS]
    return clean.groupBy("recording_id").agg(
        F.first("movement").alias("movement"),
        F.first("repetition").alias("repetition"),
        F.first("subject").alias("subject"),
        *aggs)


def recording_features(clean: DataFrame) -> DataFrame:
    """recording_id, subject, fall and the 63-value feature array (channel-major)."""
    wide = channel_stats_wide(clean)
    return wide.select(
        "recording_id", "subject", fall_label().alias("fall"),
        F.array(*[F.col(n) for n in FEATURE_NAMES]).alias("features"))


def features_with_split(clean: DataFrame) -> DataFrame:
    wide = channel_stats_wide(clean)
    return wide.select(
        "recording_id", "subject", "repetition", split_of().alias("split"),
        fall_label().alias("fall"),
        F.array(*[F.col(n) for n in FEATURE_NAMES]).alias("features"))


def encode_label(labelled: DataFrame) -> DataFrame:
    """Integer classes fitted on the training rows' labels in code-point order.

    'no' becomes 0 and 'yes' 1 whatever the class counts.  A test label never
    seen in training has no code and fails the job with the label named.
    """
    indexer = StringIndexer(inputCol="fall", outputCol="_code",
                            stringOrderType="alphabetAsc", handleInvalid="error")
    model = indexer.fit(labelled.filter(F.col("split") == "train"))
    return (model.transform(labelled)
            .withColumn("label", F.col("_code").cast("int")).drop("_code"))


def class_distribution(encoded: DataFrame) -> DataFrame:
    return (encoded.filter(F.col("split") == "train")
            .groupBy("label").agg(F.count(F.lit(1)).alias("recordings")))


def split_counts(accepted_meta: DataFrame) -> DataFrame:
    return (accepted_meta.select(split_of().alias("split"))
            .groupBy("split").agg(F.count(F.lit(1)).alias("recordings")))


def feature_preview(features: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows of each split in file-name order.

    ``row_number() <= rows`` is planned as a partial per-partition limit before
    the shuffle, so a split with many recordings sends only ``rows`` per task.
    """
    w = Window.partitionBy("split").orderBy("recording_id")
    return (features.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= rows)
            .select("split", F.col("rank").cast("int").alias("rank"),
                    "recording_id", "subject", "fall", "features"))


def assemble_features(table: DataFrame) -> DataFrame:
    return table.select("recording_id", "split", "label", "features")


def class_weights(table: DataFrame, positive_weight: float = 10.0) -> DataFrame:
    """Falls weigh ``positive_weight`` times as much as non-falls in training."""
    return (table.filter(F.col("split") == "train")
            .select("recording_id", "label",
                    F.when(F.col("label") == 1, F.lit(positive_weight))
                    .otherwise(F.lit(1.0)).alias("weight")))
