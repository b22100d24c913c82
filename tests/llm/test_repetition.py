"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random
import re

from fallwatch.llm.repetition import collapse_repetition


def _brute_force(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, n = set(), len(found)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and found[end] == found[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period) and not any(
                    (s <= at and at + period + end - at <= s + size) and period % p == 0 for s, size, p in runs):
                runs.add((at, end + period - at, period))
            at = end + 1
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return (n, sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(found) if k not in gone))


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    # Made-up texts over few words, with planted repetitions inside each other.
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "x" + " a" * 9 + "b", "é é  é é é é é é", "A a " * 5]
    for _ in range(400):
        text = []
        while len(text) < rng.choice([5, 30, 90, 300]):
            unit = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13]))]
            text += unit * rng.choice([1, 1, 2, 3, 4, 5, 9]) + unit[:rng.randrange(len(unit))]
        if rng.random() < 0.3:
            text = text * 4 + ["z"] * rng.randrange(8)
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t \r"]) for w in text)[:None if rng.random() < 0.5 else -1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_repetition(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert got[k] == _brute_force(text), text


def test_long_text_and_other_columns(spark):
    text = " ".join(f"w{k}" for k in range(200_000)) + " go on" * 50_000
    docs = spark.createDataFrame([(None, text, 1), (None, text, 1)], "doc_id long, text string, runs int")
    for row in collapse_repetition(docs).collect():
        assert [tuple(r) for r in row.runs] == [(200_000, 100_000, 2)]
        assert row.collapsed.endswith("w199999 go on")


def test_empty_table(spark):
    assert collapse_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
