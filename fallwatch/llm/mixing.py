"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed in cells of source, language and topic.  The cell weights are
scaled to the target share of every source, then of every language, then of
every topic, and again, until all three agree (raking).  The weights then share
out a budget of tokens.  A cell that is due more than it holds has its
documents repeated, so a tiny cell never decides how much of the others stays.

By default the tokens of every cell are raised to ``POWER``, which lifts small
sources, languages and topics without letting them take over, and the target
shares are the margins of that table.  They can thus always be met together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fallwatch.session import shared_dir
from fallwatch.sources.tables import read_table

POWER = 0.8
MARGINS = ("source", "lang", "topic")
STALLED_SWEEPS = 30
TOLERANCE = 1e-3
UNKNOWN = "unknown"

#: Topic to a pattern that marks it; the first match counts, other texts are ``general``.
TOPICS = {
    "legal": r"[Ll]icen[cs]e|[Cc]opyright|[Ww]arrant[yi]",
    "contact": r"\w@\w|\+\d[\d ()-]{7}",
    "tables": r" \| ",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """First topic whose pattern occurs in the text, else ``general``."""
    return reduce(lambda later, t: F.when(text.rlike(topics[t]), F.lit(t)).otherwise(later),
                  reversed(topics), F.lit("general"))


def token_cells(docs: DataFrame) -> DataFrame:
    """Keys, cell and number of words of every document; missing values are ``unknown``."""
    return docs.select(
        _row_key().alias("row_key"), "doc_id", F.coalesce("source", F.lit(UNKNOWN)).alias("source"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        topic_of(F.coalesce("text", F.lit(""))).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"))


def default_targets(cells: DataFrame, margin: str, power: float = POWER) -> DataFrame:
    """Target share of each value of ``margin``: the tokens of its cells, each to the ``power``, of those of all cells."""
    shares = cells.groupBy(margin).agg(F.sum(F.pow("tokens", F.lit(power))).alias("share"))
    return shares.join(shares.agg(F.sum("share").alias("total"))).select(
        margin, (F.col("share") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``weight`` to cells (``tokens`` by the margins) so that its shares meet all ``targets``.

    ``targets`` holds (value, ``share``) of each margin; values without a target get no weight.  Sweeps
    stop when no share is off by more than ``TOLERANCE`` of itself.  Targets that contradict each other, so
    that ``STALLED_SWEEPS`` bring them no closer, raise an error.  The default targets never do.
    """
    shared_dir(cells.sparkSession)
    may_contradict = targets is not None
    targets = targets or {m: default_targets(cells, m) for m in MARGINS}
    held = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for margin, shares in targets.items():
        held = held.join(shares.select(margin, F.col("share").alias(f"share_{margin}")), margin)
    left: list[float] = []
    while not may_contradict or len(left) <= STALLED_SWEEPS or left[-1] < 0.99 * left[-1 - STALLED_SWEEPS]:
        worst = F.lit(0.0)
        for margin in targets:
            present = F.sum("weight").over(Window.partitionBy(margin))
            held = held.withColumn("factor", F.col(f"share_{margin}") / present)
            held = held.withColumn("weight", F.col("weight") * F.col("factor")).withColumn(f"off_{margin}", F.col("factor"))
            worst = F.greatest(worst, F.abs(F.col(f"off_{margin}") - 1))
        held = held.checkpoint()
        left.append(held.agg(F.max(worst)).first()[0] or 0.0)
        if left[-1] <= TOLERANCE:
            return held.select(*cells.columns, "weight")
    raise ValueError("the targets of the margins contradict each other")


def _row_key() -> Column:
    """Tells apart documents that share an id, or have none."""
    return F.xxhash64("doc_id", "source", "lang", "text")


def _drawn(docs: DataFrame, targets: dict[str, DataFrame] | None, budget: int | None) -> DataFrame:
    """``calibrate`` with the ``row_key`` of every document."""
    shared_dir(docs.sparkSession)
    keyed = token_cells(docs).checkpoint()  # a few bytes per document, so the texts are read once
    cells = keyed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    weights = rake(cells, targets)
    if budget is None:
        budget = cells.agg(F.sum("tokens")).first()[0] or 0
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    rates = weights.select(*MARGINS, (F.col("weight") / F.col("tokens") * F.lit(budget / total)).alias("rate"))
    draw = F.pmod(F.xxhash64("row_key", F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    expected = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0)
    whole = F.floor("expected_copies")
    return (keyed.join(rates, list(MARGINS), "left").withColumn("expected_copies", expected)
            .withColumn("copies", (whole + (draw < F.col("expected_copies") - whole).cast("int")).cast("int"))
            .select("row_key", "doc_id", *MARGINS, "tokens", "expected_copies", "copies"))


def calibrate(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: int | None = None) -> DataFrame:
    """How often every document is sampled, for about ``budget`` tokens in all (by default as many as there are).

    Returns ``doc_id``, the cell, ``tokens``, ``expected_copies`` and ``copies``: the whole part of the
    expected number, and one more by a draw for the rest.  A hash of the document draws, so a rerun samples
    the same.  Documents without words are never sampled.
    """
    return _drawn(docs, targets, budget).drop("row_key")


def sample_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: int | None = None) -> DataFrame:
    """The sampled documents with all their columns, each as often as ``calibrate`` says."""
    chosen = _drawn(docs, targets, budget).where("copies > 0").select(
        F.col("row_key").alias("_key"), F.col("doc_id").alias("_id"), F.col("copies").alias("_copies")).distinct()
    same = (_row_key() == F.col("_key")) & docs["doc_id"].eqNullSafe(F.col("_id"))
    return (docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """``calibrate`` over the stored documents."""
    return calibrate(read_table(spark, base_dir, "documents"))
