"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

One model is fitted on toxic documents, one on as many ordinary ones.  Both
discount their own counts and give the probability that this frees, each by
its own total, to lower orders; the lowest order, how many different words a
word follows, is counted over both classes.  Counts are of different contexts,
not of occurrences.  A rare expression therefore gets a similar probability
from both.
Expressions that the two models rate within a factor of ``LEAST_RATIO`` count
as shared too, because the classes also differ a little by topic and language.
A text's score is a logistic function of its mean log-likelihood difference
per word, on a logarithmic scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fallwatch.llm import words
from fallwatch.llm.id_filter import may_contain
from fallwatch.llm.samples import class_counts, sample_classes
from fallwatch.sources.tables import read_table

TRAINING_DOCS = 5000
DISCOUNTS = (1.0, 3.0, 10.0, 20.0, 40.0)
LEAST_RATIO = 2.0
TOXIC_SCORE = 0.7

# Bytes of ASCII letters, digits and all other scripts stay; the rest separates words.
_WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


@dataclass
class ToxicityModel:
    """Known words and pairs with log P(word | toxic) - log P(word | ordinary), a column per discount tried."""

    words: np.ndarray       # sorted hashes
    word_ratio: np.ndarray  # without a known pair; the last row is for unknown words
    pairs: np.ndarray       # sorted keys of known pairs
    pair_ratio: np.ndarray
    spread: float = 1.0     # of the mean difference among ordinary texts
    slope: float = 1.0
    offset: float = 0.0

    def mean_difference(self, texts: pa.Array) -> np.ndarray:
        """Mean log-likelihood difference per word of each text; 0 for a text without words."""
        data, offsets = words.text_buffer(texts)
        out = [np.zeros((0, self.word_ratio.shape[1]))]
        for first, last in words.row_blocks(offsets):
            part = offsets[first:last + 1]
            hashes, starts = _hashed_words(data[part[0]:part[-1]], part - part[0])
            at = _find(self.words, hashes)
            before = np.concatenate([[len(self.words)], at[:-1]])[:len(at)]
            before[starts[:-1][np.diff(starts) > 0]] = len(self.words)
            ratio = self.word_ratio[at]
            pair = _find(self.pairs, before * (len(self.words) + 1) + at)
            known = pair < len(self.pairs)
            ratio[known] = self.pair_ratio[pair[known]]
            total = np.concatenate([np.zeros((1, ratio.shape[1])), np.cumsum(ratio, axis=0)])[starts]
            out.append(np.diff(total, axis=0) / np.maximum(np.diff(starts), 1)[:, None])
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability (0 to 1) that each text is toxic."""
        evidence = np.arcsinh(np.maximum(self.mean_difference(texts)[:, 0], 0) / self.spread)
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted table; the table's length if it is not there."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    at = np.searchsorted(table, values)
    at[table[np.minimum(at, len(table) - 1)] != values] = len(table)
    return at


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words.word_hashes(_WORD_BYTES[data], offsets)


def _runs_of_three(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different runs of three words with the classes they occur in; words before a text's start are 0."""
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        data, offsets = words.text_buffer(batch["text"])
        for first, last in words.row_blocks(offsets):
            part = offsets[first:last + 1]
            after, starts = _hashed_words(data[part[0]:part[-1]], part - part[0])
            place = np.arange(len(after)) - np.repeat(starts[:-1], np.diff(starts))
            before = np.where(place >= 1, np.roll(after, 1), np.uint64(0))
            earlier = np.where(place >= 2, np.roll(after, 2), np.uint64(0))
            toxic = np.repeat(labels[first:last], np.diff(starts)) == 1
            _, at = np.unique(words.mix(words.mix(earlier) + before) + after + toxic, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(x[at].view(np.int64)) for x in (earlier, before, after)],
                 pa.array((~toxic[at]).astype(np.int32)), pa.array(toxic[at].astype(np.int32))],
                names=["earlier", "before", "after", "ordinary", "toxic"])


def _estimate(sample: DataFrame) -> ToxicityModel | None:
    """Kneser-Ney estimates from the counts of ``sample`` (columns text and toxic)."""
    # A pair counts once for each different word before it, so copies of a document add nothing.
    runs = sample.select("text", "toxic").mapInArrow(
        _runs_of_three, "earlier long, before long, after long, ordinary int, toxic int")
    pairs = (runs.groupBy("before", "after", "earlier").agg(F.max("ordinary").alias("n0"), F.max("toxic").alias("n1"))
             .groupBy("before", "after").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).persist())
    by_word = pairs.groupBy(F.col("after").alias("word")).agg(
        F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1"), F.count("*").alias("follows"))
    totals = by_word.agg(F.sum("n0"), F.sum("n1"), F.sum("follows")).first()
    if not totals[0] or not totals[1]:
        pairs.unpersist()
        return None
    # Of rarer words and pairs no discount leaves anything, so each is rated like any other that follows as seldom.
    counts_enough = F.greatest("n0", "n1") > min(DISCOUNTS)
    frequent = pairs.where(counts_enough).toPandas()
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("n0").alias("c0"), F.sum("n1").alias("c1"))
    known = (by_word.join(contexts, "word", "full").where(counts_enough | (F.greatest("c0", "c1") > min(DISCOUNTS)))
             .fillna(0).toPandas())
    pairs.unpersist()

    known = known.iloc[np.argsort(known["word"].to_numpy().view(np.uint64))]
    hashes = known["word"].to_numpy().view(np.uint64)
    size = len(hashes)
    before, after = [_find(hashes, frequent[c].to_numpy().view(np.uint64)) for c in ("before", "after")]
    order = np.argsort(before * (size + 1) + after)
    before, after, pair_counts = before[order], after[order], frequent[["n0", "n1"]].to_numpy()[order]

    # The last row is for all other words.
    counts = np.vstack([known[["n0", "n1"]], [0, 0]])
    seen = np.maximum(np.vstack([known[["c0", "c1"]], [0, 0]]), 1)
    shared = np.maximum(np.append(known["follows"], 1), 1) / totals[2]
    word_ratio, pair_ratio = [], []
    for discount in DISCOUNTS:
        kept = np.maximum(counts - discount, 0) / np.array(totals[:2], float)
        prob = kept + (1 - kept.sum(axis=0)) * shared[:, None]
        word_ratio.append(_log_ratio(prob))
        kept = np.maximum(pair_counts - discount, 0) / seen[before]
        used = np.stack([np.bincount(before, kept[:, c], size + 1) for c in (0, 1)], axis=1)
        pair_ratio.append(_log_ratio(kept + (1 - used[before]) * prob[after]))
    return ToxicityModel(hashes, np.stack(word_ratio, axis=1), before * (size + 1) + after, np.stack(pair_ratio, axis=1))


def _log_ratio(prob: np.ndarray) -> np.ndarray:
    """log(toxic / ordinary), or 0 where the two are close."""
    ratio = np.log(prob[:, 1] / prob[:, 0])
    return np.where(np.abs(ratio) < np.log(LEAST_RATIO), 0.0, ratio)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float]:
    """Loss, spread, slope and offset of a logistic regression on arcsinh(max(x, 0) / spread), by Newton's method.

    The spread is that of the ordinary texts.  Beyond it evidence counts by its logarithm, since toxic
    texts differ in how much of them is toxic.  Being milder than ordinary texts is no evidence.
    """
    spread = max(float(x[y == 0].std()), 1e-4)
    design = np.stack([np.arcsinh(np.maximum(x, 0) / spread), np.ones(len(x))], axis=1)
    beta, penalty = np.zeros(2), np.array([1e-1, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    loss = np.logaddexp(0, np.where(y > 0, -1, 1) * (design @ beta)).mean()
    return float(loss), spread, float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel | None:
    """Learn from the ``text`` of ``docs`` and their ``toxic`` labels (0 or 1; others are ignored), joined by ``doc_id``.

    At most about ``training_docs`` documents of each class are read, equally many of both; a hash of
    the id chooses them.  Three quarters give the counts, the rest chooses the discount and sets the logistic function.
    Returns None unless both classes occur.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").distinct()
    there = class_counts(labels, "toxic")
    if len(there) < 2:
        return None
    most = min(training_docs, *there.values())
    # The labels are sampled first, so only the texts of that many documents are moved and kept.
    chosen = sample_classes(labels, "toxic", {c: (most, n) for c, n in there.items()}).persist()
    sample = (docs.select("doc_id", "text").where(may_contain(chosen.select("doc_id"))("doc_id"))
              .join(chosen, "doc_id").persist())
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    model = _estimate(sample.where(part > 0))
    if model is None:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("array<double>")
    def differences(column: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.mean_difference(pa.array(column, pa.large_string(), from_pandas=True))))

    rest = sample.where(part == 0).select("toxic", differences("text").alias("x")).toPandas()
    sample.unpersist()
    chosen.unpersist()
    best = 0
    if rest["toxic"].nunique() == 2:
        x, y = np.stack(rest["x"]), rest["toxic"].to_numpy(float)
        fits = [_logistic(x[:, k], y) for k in range(len(DISCOUNTS))]
        best = int(np.argmin([f[0] for f in fits]))
        _, model.spread, model.slope, model.offset = fits[best]
        # The sample has equal classes; the offset brings back their true shares.
        model.offset += float(np.log(there[1] / there[0]))
    model.word_ratio, model.pair_ratio = model.word_ratio[:, [best]], model.pair_ratio[:, [best]]
    return model


def toxicity_of(text: Column, model: ToxicityModel | None, spark: SparkSession) -> Column:
    """Score from 0 to 1 of each text; null counts as empty.  Without a model every score is 0."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(column, pa.large_string(), from_pandas=True)))

    return score.asNondeterministic()(text)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen a third of the labels.

    A checksum of ``doc_id`` holds out the third (``held_out``).  ``predicted`` is 1 from ``TOXIC_SCORE`` up.
    """
    def held_out(frame: DataFrame) -> Column:
        return F.coalesce(F.crc32(frame["doc_id"].cast("string")) % 3 == 1, F.lit(False))

    model = fit(docs, labels.where(~held_out(labels)))
    scored = docs.select("doc_id", held_out(docs).alias("held_out"),
                         toxicity_of(docs["text"], model, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """``score_held_out`` over the stored documents and labels."""
    return score_held_out(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
