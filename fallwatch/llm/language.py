"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a space, and each run of
two or three characters is hashed to one of ``BUCKETS`` buckets.  A matrix of
log-probabilities (buckets by languages) is broadcast; its size depends on the
number of languages only.  A text's score sums the matrix rows of its n-grams.

The score compares the learned languages with each other, so it is high for
other languages and for noise as well.  These show in the share of n-grams that
the likeliest language has no more often than chance would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fallwatch.llm.samples import class_counts, sample_classes
from fallwatch.sources.tables import read_table

BUCKETS = 1 << 16
NGRAM_SIZES = (2, 3)
SMOOTHING = 0.5
TRAINING_DOCS = 4000
UNKNOWN = "und"
MOST_STRANGE = 0.3


@dataclass
class LanguageModel:
    """Languages in alphabetical order, log-probability of each bucket, and log prior."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


@lru_cache
def _letters() -> np.ndarray:
    """Lower-case form of every letter's code point; a space for all other characters."""
    table = np.full(0x110000, 32, np.uint32)
    for k in range(0x110000):
        if chr(k).isalpha():
            low = chr(k).lower()
            table[k] = ord(low) if len(low) == 1 else k
    return table


def ngram_buckets(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: first and last row, n-gram buckets, each row's first one, and whether it has letters."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 20), "right")) - 1)
        # A space ends every text, and two more the block, so no run of letters joins two texts.
        joined = " ".join([*texts[first:last], "  "])
        codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        starts = ends[first:last] - ends[first]
        size = int(ends[last] - ends[first])
        found = []
        for n in NGRAM_SIZES:
            key = np.full(size, n, np.uint32)
            for k in range(n):
                key = (key ^ codes[k:size + k]) * np.uint32(0x01000193)
            found.append(((key ^ (key >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(16))
        has_letter = np.logical_or.reduceat(codes[:size] != 32, starts)
        yield first, last, np.stack(found, axis=1).ravel(), starts * len(NGRAM_SIZES), has_letter
        first = last


def fit(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from columns ``doc_id``, ``text`` and ``lang``; rows without a language are ignored.

    ``training_docs`` bounds the documents read per language; a hash of the id chooses them.
    """
    counts = class_counts(labelled, "lang")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, last, buckets, starts, _ in ngram_buckets([t or "" for t in batch["text"].to_pylist()]):
                sizes = np.diff(np.append(starts, len(buckets)))
                for lang in set(langs[first:last]):
                    chosen = buckets[np.repeat(langs[first:last] == lang, sizes)]
                    total[lang] = total.get(lang, 0) + np.bincount(chosen, minlength=BUCKETS)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["lang", "bucket", "n"])

    sample = sample_classes(labelled, "lang", {c: (training_docs, n) for c, n in counts.items()})
    grams = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[grams["bucket"], np.searchsorted(languages, grams["lang"].astype(str))] += grams["n"]
    prior = np.array([counts[c] for c in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)), np.log(prior / prior.sum()))


def _excess(model: LanguageModel, buckets: np.ndarray, starts: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """By how much each text's share of strange n-grams exceeds what its language has itself.

    An n-gram is strange if the language has it less often than equal shares of all buckets would.  Few
    training texts leave most n-grams strange, so nothing exceeds.  The sampling error of a short text is taken off.
    """
    strange = model.log_prob < -np.log(BUCKETS)
    usual = np.where(strange, np.exp(model.log_prob), 0.0).sum(axis=0)
    blank = np.isin(np.arange(BUCKETS), next(ngram_buckets([" " * 3]))[2])  # says nothing about the language
    sizes = np.diff(np.append(starts, len(buckets)))
    found = np.add.reduceat((strange[buckets, np.repeat(lang, sizes)] & ~blank[buckets]).astype(np.int64), starts)
    n = np.maximum(np.add.reduceat((~blank[buckets]).astype(np.int64), starts), 1)
    return found / n - usual[lang] - 1 / np.sqrt(n)


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of the likeliest language ``lang``, its posterior ``score`` and how ``strange`` the text is in it.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double, strange double")
    def identify(column: pd.Series) -> pd.DataFrame:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        lang, score, excess = np.full(len(column), len(names) - 1), np.zeros(len(column)), np.zeros(len(column))
        blocks = ngram_buckets([t or "" for t in column]) if known.languages else ()
        for first, last, buckets, starts, has_letter in blocks:
            total = np.stack([np.add.reduceat(known.log_prob[:, k][buckets], starts)
                              for k in range(len(known.languages))], axis=1) + known.log_prior
            best = total.max(axis=1)
            lang[first:last] = np.where(has_letter, total.argmax(axis=1), len(names) - 1)
            score[first:last] = np.where(has_letter, 1 / np.exp(total - best[:, None]).sum(axis=1), 0.0)
            excess[first:last] = np.where(has_letter, _excess(known, buckets, starts, total.argmax(axis=1)), 0.0)
        return pd.DataFrame({"lang": names[lang], "score": score, "strange": excess})

    # Marked so that a later filter on the result does not run it a second time.
    return identify.asNondeterministic()(text)


def keep_identified(docs: DataFrame, least_score: float = 0.5, most_strange: float = MOST_STRANGE) -> DataFrame:
    """Documents whose language can be told; the others have no letters, no clear language or one never learned.

    Learns from the documents' own ``lang`` values; if there are none, all documents with letters stay.
    All columns stay as they are.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    name = "_language" + "_" * max(map(len, docs.columns))
    found = docs.withColumn(name, language_of(docs["text"], model, docs.sparkSession))
    return found.where((F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= least_score)
                       & (F.col(name)["strange"] <= most_strange)).drop(name)


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Predict every document's language from a model that has not seen a quarter of them.

    A checksum of ``doc_id`` holds out the quarter (``held_out``), whose accuracy is thus honest.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(docs["text"], model, docs.sparkSession)
                        .alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``predict_held_out`` over the stored documents."""
    return predict_held_out(read_table(spark, base_dir, "documents"))
