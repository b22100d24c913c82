"""Running totals and ranks over an ordering, without one task per group.

A window ``PARTITION BY g ORDER BY o`` sends every row of a group to a single
task.  That is fine for small groups, but a label column has two groups and
an ungrouped ordering has one, so at scale such windows become one huge task.
Here the rows are range-partitioned on ``(g, o)`` into balanced blocks; the
running total inside each block is a small window, and each block then adds
the totals of the blocks before it, which form a table of at most
``blocks`` rows per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fallwatch.session import shared_dir


def running_totals(df: DataFrame, by: list[str], order: list[Column],
                   values: dict[str, Column], blocks: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` within ``by`` in ``order``.

    ``order`` must be a total order inside each group (add a unique tie-breaker
    if needed).  Group columns may be null; a null key is its own group.
    """
    if blocks is None:
        blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tmp = {k: f"_v_{k}" for k in values}
    keyed = df.withColumns({tmp[k]: v for k, v in values.items()})
    shared_dir(df.sparkSession)
    # The block of each row must be the same for the local sums and for the
    # block totals.  Range bounds come from sampling, and two exchanges may
    # sample differently, so the blocked rows are checkpointed once to the
    # shared folder; both branches read that copy, which also survives
    # executor loss.
    ranged = (keyed.repartitionByRange(blocks, *[F.col(b) for b in by], *order)
              .withColumn("_blk", F.spark_partition_id())
              .checkpoint(eager=True))
    inner = Window.partitionBy(*by, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_l_{k}": F.sum(tmp[k]).over(inner) for k in values})
    totals = ranged.groupBy(*by, "_blk").agg(*[F.sum(tmp[k]).alias(f"_t_{k}") for k in values])
    before = (Window.partitionBy(*by).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(b).alias(f"_k_{b}") for b in by], F.col("_blk").alias("_k_blk"),
                            *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}")
                              for k in values])
    cond = reduce(lambda a, b: a & b,
                  [local[b].eqNullSafe(offsets[f"_k_{b}"]) for b in by] + [local["_blk"] == offsets["_k_blk"]])
    joined = local.join(offsets, cond)
    out = joined.withColumns({k: F.col(f"_l_{k}") + F.col(f"_o_{k}") for k in values})
    drop = ["_blk", *tmp.values(), *[f"_l_{k}" for k in values], *[f"_o_{k}" for k in values],
            *[f"_k_{b}" for b in by], "_k_blk"]
    return out.drop(*drop)


def row_positions(df: DataFrame, by: list[str], order: list[Column], name: str = "position",
                  blocks: int | None = None) -> DataFrame:
    """0-based position of each row within ``by`` in ``order`` (a total order)."""
    out = running_totals(df, by, order, {name: F.lit(1)}, blocks)
    return out.withColumn(name, (F.col(name) - 1).cast("long"))


def next_row_join(df: DataFrame, by: list[str], position: str, cols: list[str]) -> DataFrame:
    """Attach ``cols`` of the row at position + 1 in the same group (null at the end).

    An equi-join on (group, position) spreads one long group over all tasks,
    unlike ``lead`` over a window partitioned by the group.
    """
    nxt = df.select(*[F.col(b).alias(f"_n_{b}") for b in by],
                    (F.col(position) - 1).alias("_n_pos"),
                    *[F.col(c).alias(f"next_{c}") for c in cols])
    conds = [df[b].eqNullSafe(nxt[f"_n_{b}"]) for b in by] + [df[position] == nxt["_n_pos"]]
    return df.join(nxt, reduce(lambda a, b: a & b, conds), "left").drop(
        *[f"_n_{b}" for b in by], "_n_pos")
