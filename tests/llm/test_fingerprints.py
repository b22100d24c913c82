"""Fingerprints against exact Jaccard similarity and a plain rebuild of the edited texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fallwatch.llm import fingerprints, words

SCHEMA = "doc_id long, text string, near_edited string, n_chars long"


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.fixture(scope="module")
def texts():
    # Made-up words, odd cases first.
    rng = random.Random(5)
    odd = [None, "", " \n\t ", "one", "One two", "é ü ñ 漢字 \U0001f600 end", "x" * 5000, "same words here again now yes"] * 2
    vocabulary = [f"w{k}" for k in range(3000)]
    return odd + [" ".join(rng.choices(vocabulary, k=rng.choice([6, 40, 400, 3000]))) for _ in range(120)]


def test_edits_match_brute_force(spark, texts):
    ids = [7 * k - 50 for k in range(len(texts))]
    rows = list(zip(ids, texts, ["x"] * len(ids), [0] * len(ids)))
    random.Random(1).shuffle(rows)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for k, doc_id in enumerate(ids):
        text, following = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row.near_edited - jaccard(text, edited)) < 0.12
        assert abs(row.near_next - jaccard(text, following)) < 0.12
        if text == edited:
            assert row.fingerprint == row.edited_fingerprint and row.near_edited == 1.0
    assert got[ids[4]].fingerprint == got[ids[12]].fingerprint != ""


def test_column_and_likeness(spark, texts):
    df = spark.createDataFrame([(t, t, 1) for t in texts], "text string, fingerprint string, other int")
    out = fingerprints.add_fingerprint(df)
    assert out.columns == ["text", "fingerprint", "other"]
    assert out.where(fingerprints.likeness(out.fingerprint, out.fingerprint) != 1).count() == 0
    assert out.select(fingerprints.likeness(out.fingerprint, out.text.substr(0, 0)).alias("x")).where(
        "x is null").count() == 2


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d", "", 0)] * 3 + [(1, "p q r s", "", 0)] * 2 + [(2, None, None, None)]
    out = fingerprints.compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 6
    assert [r.near_next for r in out if r.doc_id is None] == [None] * 3
    assert sorted(r.near_next for r in out if r.doc_id == 1) == [0.0, 1.0]


def test_empty_table(spark):
    assert fingerprints.compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("count", range(1, 7))
def test_few_words_alone_hash_as_among_others(count):
    text = " ".join("abcdef"[:count])
    alone, starts = words.text_shingles(pa.array([text]))
    among, bounds = words.text_shingles(pa.array([text, "more words than one shingle holds"]))
    assert starts.tolist() == [0, max(1, count - 4)]
    assert np.array_equal(alone, among[:bounds[1]])


def test_few_words_in_the_whole_table(spark):
    texts = ["two words", "now three words"]
    got = fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [0, 1] and all(r.fingerprint for r in got)
