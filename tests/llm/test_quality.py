"""Text statistics against a brute-force version, and the cascade against its rules one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

from fallwatch.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered))


def _texts():
    # Made-up texts from few words, so that windows and lines repeat.
    rng = random.Random(2)
    odd = [None, "", " \t\n\x0b\x0c\r ", "a", "a a a", "a a a a", "\n\n\n", "é é é é\né é é é", "x" * 3000, "a b   c",
           " ".join(["one two three"] * 400), "\n".join(["same line of words"] * 90)]
    vocabulary = ["a", "b", "c&", "#d", "é中", "long-word", *[f"w{k}" for k in range(40)]]
    return odd + ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t", "\r\n"])
                          for _ in range(rng.choice([3, 30, 60, 300]))) for _ in range(300)]


def test_statistics_match_brute_force(spark):
    texts = _texts()
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] * 2, "doc_id long, text string, words string")
    got = quality.measure_quality(df).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        want = _expected(texts[row.doc_id])
        assert tuple(row)[1:6] == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row.kept == (not row.base_failed and row.rejected_by is None)


def test_order_does_not_change_the_verdict(spark):
    df = spark.createDataFrame([(k, t) for k, t in enumerate(_texts())], "doc_id long, text string")
    order = quality.order_rules(df)
    assert sorted(order) == sorted(quality.RULES)
    kept = [{r.doc_id for r in quality.keep_good(df, o).collect()} for o in (order, order[::-1])]
    assert kept[0] == kept[1] == {r.doc_id for r in quality.measure_quality(df).collect() if r.rejected_by is None}


def test_plain_prose_is_kept(spark):
    rng = random.Random(1)
    prose = " ".join(rng.choices([f"{a}{b}" for a in ("wa", "lo", "mi", "ter") for b in ("n", "re", "sto", "")], k=200))
    df = spark.createDataFrame([(1, prose), (2, prose.replace(" ", "%%% ")), (3, prose.upper())], "doc_id long, text string")
    assert [r.doc_id for r in quality.keep_good(df).collect()] == [1]
    assert quality.measure_quality(df.limit(0)).count() == 0
