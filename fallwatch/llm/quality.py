"""Quality rules for documents, run as a short-circuit cascade of SQL expressions.

Each rule rejects a document by a few cheap statistics of its text.  Rules are
timed and counted on a bounded sample and then ordered by rejections per
second, so most bad documents leave after the first rules and the costly ones
see few.  The order changes the cost only: a document is kept if no rule
rejects it.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as empty.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.sources.tables import read_table

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def split_words(text: Column) -> Column:
    """Array of the words of ``text``; empty for a text without words."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES)), " "), "")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.coalesce(F.length(F.translate(text, f" {SPACES}", "")), F.lit(0)).cast("long")


def count_symbols(text: Column) -> Column:
    """Characters that markup and table remains are full of (``SYMBOLS``)."""
    return F.coalesce(F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.translate(x, f" {SPACES}", "") != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a ``size``-word window found twice or more in the text, the first one included.

    Windows are compared by a 64-bit hash.  Sorting them with their places brings equal ones
    together; each repeated window then adds the words that the one before does not cover.
    """
    def windows(words: Column) -> Column:
        hashes = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - F.lit(size - 1), F.lit(0)))

    def repeated_places(items: Column) -> Column:
        again = F.filter(items, lambda x, i: (x["hash"] == F.when(i > 0, F.get(items, i - 1)["hash"]))
                         | (x["hash"] == F.get(items, i + 1)["hash"]))
        return F.array_sort(F.transform(again, lambda x: x["place"]))

    def covered(hashes: Column) -> Column:
        items = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        return once(once(items, repeated_places), lambda places: F.aggregate(
            F.transform(places, lambda p, i: F.least(
                F.lit(size), F.coalesce(F.get(places, i + 1) - p, F.lit(size)))), F.lit(0), lambda a, n: a + n))

    # Most texts repeat little, which a hash set shows faster than sorting.
    return once(once(words, windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)).cast("long")


def reported_statistics(text: Column, words: Column) -> dict[str, Column]:
    """Statistics that ``measure_quality`` returns for every text."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": count_symbols(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
    }


def rule_statistics(text: Column) -> dict[str, Column]:
    """Statistics that only rules need, so they are computed where a rule is reached."""
    return {
        "n_lines": F.size(F.split(text, "\n")),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """Expressions that the rules choose from; ``text`` is not null and ``words`` are its words."""
    return reported_statistics(text, words) | rule_statistics(text)


#: Rule name to the condition, on the statistics it needs, that rejects a document.
RULES: dict[str, Callable[[dict[str, Column]], Column]] = {
    "few_words": lambda s: s["n_words"] < LEAST_WORDS,
    "many_symbols": lambda s: s["n_symbols"] * 5 > s["n_words"],
    "odd_word_length": lambda s: ~(s["word_chars"] / F.greatest(s["n_words"], F.lit(1))).between(2, 14),
    "repeated_lines": lambda s: s["n_dup_lines"] * 10 > 3 * s["n_lines"],
    "repeated_words": lambda s: s["n_repeat_words"] * 100 > s["n_words"] * MOST_REPEATED_PERCENT,
    "shouting": lambda s: s["n_capitals"] * 2 > s["n_letters"],
}


def order_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, best first, measured on a random sample of about ``sample_rows`` rows.

    Every rule runs alone on the sample.  Rules that reject nothing there come last, cheapest first.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(share, seed=0).persist()
    measured = {}
    sample.count()
    text = F.coalesce("text", F.lit(""))
    for name, rejects in {"": lambda s: s["n_words"] < 0, **RULES}.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(once(split_words(text), lambda w: rejects(statistics(text, w))))).first()[0]
        measured[name] = (rejected, time.perf_counter() - began)
    sample.unpersist()
    idle = measured.pop("")[1]
    cost = {name: max(spent - idle, 1e-3) for name, (_, spent) in measured.items()}
    return sorted(measured, key=lambda name: (-measured[name][0] / cost[name], cost[name]))


def rejected_by(measured: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the document; null for a good one.

    Statistics given as expressions are not computed for documents that an earlier rule rejects.
    """
    return reduce(lambda later, name: F.when(RULES[name](measured), F.lit(name)).otherwise(later),
                  reversed(order), F.lit(None).cast("string"))


def keep_good(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Documents that no rule rejects, with all their columns; ``order`` defaults to the measured one."""
    order = order or order_rules(docs)
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.where(once(split_words(text), lambda w: rejected_by(statistics(text, w), order)).isNull())


def measure_quality(docs: DataFrame) -> DataFrame:
    """Text statistics and verdict of every document.

    ``base_failed`` marks texts with under 50 words or with over half of their words in repeated
    three-word windows; ``kept`` is true if neither that nor a rule rejects the text, and
    ``rejected_by`` names the rule.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), split_words(text).alias("words"))
    reported = reported_statistics(F.col("text"), F.col("words"))
    measured = split.select("doc_id", "text", *[column.alias(name) for name, column in reported.items()])
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    # What is left for the rules is computed inside the cascade, for texts that no earlier rule rejects.
    known = {name: F.col(name) for name in reported} | rule_statistics(F.col("text"))
    return (measured.select("doc_id", *reported, failed.alias("base_failed"), rejected_by(known, order_rules(docs)).alias("rejected_by"))
            .select("doc_id", *reported, "base_failed",
                    (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """``measure_quality`` over the stored documents."""
    return measure_quality(read_table(spark, base_dir, "documents"))
