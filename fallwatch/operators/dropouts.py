"""Gaps in sensor signals: positions without a row, or with a null channel.

A recording is cut into blocks of positions, so even one that holds a large share of all samples is spread over the
tasks.  Each block reports its gaps between two present values, and its first and last present position; a gap that
reaches over blocks shows between the last position of one and the first of a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fallwatch.functions.channels import CHANNELS, SAMPLE_RATE_HZ

BLOCK_POSITIONS = 8192


def _gap(position: str, previous: str):
    """Missing positions between two present ones."""
    return F.col(position) - F.col(previous) - 1


def channel_gaps(clean: DataFrame, block_positions: int = BLOCK_POSITIONS, rate_hz: float = SAMPLE_RATE_HZ) -> DataFrame:
    """Missing share and longest gap of every recording and channel.

    Positions run from 0 to the recording's largest ``sample_idx``.  A gap is an unbroken run of missing positions;
    ``longest_gap_s`` is 0 without one.
    """
    block = F.floor(F.col("sample_idx") / block_positions).alias("block")
    earlier = Window.partitionBy("recording_id", "block").orderBy("sample_idx").rowsBetween(Window.unboundedPreceding, -1)
    rows = clean.select("recording_id", block, "sample_idx", *[
        F.when(F.col(c).isNotNull(), F.col("sample_idx")).alias(c) for c in CHANNELS])
    rows = rows.withColumns({f"{c}_before": F.last(c, ignorenulls=True).over(earlier) for c in CHANNELS})
    blocks = rows.groupBy("recording_id", "block").agg(
        F.max("sample_idx").alias("end"),
        *[F.struct(F.lit(c).alias("channel"), F.count(c).alias("present"), F.min(c).alias("first"), F.max(c).alias("last"),
                   F.count_if(_gap(c, f"{c}_before") > 0).alias("gaps"),
                   F.max(_gap(c, f"{c}_before")).alias("longest")).alias(c) for c in CHANNELS])
    by_channel = blocks.select("recording_id", "block", "end", F.explode(F.array(*CHANNELS)).alias("c")).select(
        "recording_id", "block", "end", "c.*")

    order = Window.partitionBy("recording_id", "channel").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("last", ignorenulls=True).over(order), F.lit(-1))
    totals = (by_channel.withColumn("before", before).withColumn("between", _gap("first", "before"))
              .groupBy("recording_id", "channel")
              .agg((F.max("end") + 1).alias("positions"), F.sum("present").alias("present"),
                   (F.sum("gaps") + F.count_if(F.col("between") > 0)).alias("gaps"),
                   F.greatest(F.max("longest"), F.max("between"), F.lit(0)).alias("longest"),
                   (F.max("end") - F.coalesce(F.max("last"), F.lit(-1))).alias("tail")))
    missing = F.col("positions") - F.col("present")
    return totals.select(
        "recording_id", "channel", "positions", missing.alias("missing"), (missing / F.col("positions")).alias("missing_share"),
        (F.col("gaps") + (F.col("tail") > 0).cast("long")).alias("gaps"),
        (F.greatest("longest", "tail") * F.lit(1.0 / rate_hz)).alias("longest_gap_s"))
