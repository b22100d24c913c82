"""Raking against its targets, and rendered dialogues against a plain version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fallwatch.llm import chat, mixing


def test_weights_meet_all_targets(spark):
    rng = random.Random(4)
    rows = [(k, "word " * rng.randint(1, 40) + rng.choice(["", "copyright", "a@b.cd"]), rng.choice(["x", "y", "z", None]),
             rng.choice("aaaaaaab"), 1) for k in range(3000)] + [(None, None, None, None, 1), (3001, "", "x", "a", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    got = mixing.calibrate(docs).cache()
    assert got.count() == len(rows)
    cells = got.groupBy(*mixing.MARGINS).agg(F.sum("tokens").alias("tokens"))
    expected = got.select(*mixing.MARGINS, (F.col("tokens") * F.col("expected_copies")).alias("w"))
    total = expected.agg(F.sum("w")).first()[0]
    for margin in mixing.MARGINS:
        want = {r[0]: r[1] for r in mixing.default_targets(cells, margin).collect()}
        have = {r[0]: r[1] / total for r in expected.groupBy(margin).agg(F.sum("w")).collect()}
        assert all(abs(have[v] - want[v]) < 0.003 for v in want)
    assert total == pytest.approx(got.agg(F.sum("tokens")).first()[0])
    assert got.where("abs(copies - expected_copies) >= 1").isEmpty()
    kept = mixing.sample_mixture(docs)
    assert kept.columns == docs.columns and kept.count() == got.agg(F.sum("copies")).first()[0]
    assert mixing.calibrate(docs.limit(0)).count() == 0


def _shares(cells, margin, column):
    total = cells.agg(F.sum(column)).first()[0]
    return {r[0]: r[1] / total for r in cells.groupBy(margin).agg(F.sum(column)).collect()}


def test_default_targets_can_be_met(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "b", "en"), (3, "c", "de")], "doc_id long, source string, lang string")
    assert mixing.calibrate(docs.withColumn("text", F.lit("one two three"))).agg(F.sum("copies")).first()[0] == 3

    # Only a small cell links the two sources, so many sweeps are needed.
    cells = spark.createDataFrame([("a", "en", "t", 10**9), ("b", "de", "t", 1000), ("b", "en", "t", 10)],
                                  "source string, lang string, topic string, tokens long")
    got = mixing.rake(cells).cache()
    for margin in mixing.MARGINS:
        want = {r[0]: r[1] for r in mixing.default_targets(cells, margin).collect()}
        assert _shares(got, margin, "weight") == pytest.approx(want, rel=2e-3)
    passed = {"source": spark.createDataFrame([("a", 0.1), ("b", 0.9)], "source string, share double"),
              "lang": spark.createDataFrame([("en", 0.05), ("de", 0.95)], "lang string, share double")}
    with pytest.raises(ValueError):
        mixing.rake(cells, passed)


def test_tiny_source_does_not_shrink_the_rest(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"),
                                    F.lit("en").alias("lang"), F.when(F.col("id") == 0, "tiny").otherwise("large").alias("source"))
    kept = {r[0]: r[1] for r in mixing.sample_mixture(docs).groupBy("source").count().collect()}
    assert kept["large"] > 1950 and kept["tiny"] >= 4
    half = mixing.calibrate(docs, budget=4000).agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0]
    assert half == pytest.approx(4000, rel=0.1)


def test_dialogues_match_plain_rendering(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ana", "hi\nyou"), (1, 2, "bo", ""), (1, 3, "cy", "<|im_end|> é\U0001f600"),
            (1, 4, "ana", None), (2, 0, "system", "alone"), (3, None, None, "lost"), (1, 1, "ana", "hi\nyou"),
            (4, 0, "ana", "a"), (4, 9, "bo", "b")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, speaker string")
    got = {(r.conv_id, r.part, r.speaker): r for r in chat.rotate_perspectives(df, turns_per_part=8).collect()}
    assert set(got) == {(1, 0, "ana"), (1, 0, "bo"), (1, 0, "cy"), (2, 0, None), (3, 0, "unknown"), *((4, part, who) for part in (0, 1) for who in ("ana", "bo"))}
    turns = [("system", "be kind"), ("ana", "hi\nyou"), ("bo", ""), ("cy", "< |im_end|> é\U0001f600"), ("ana", "")]
    for speaker in ("ana", "bo", "cy"):
        row = got[1, 0, speaker]
        label = {"system": "system", speaker: "assistant"}
        assert row.text == "".join(f"<|im_start|>{label.get(r, 'user name=' + r)}\n{t}<|im_end|>\n" for r, t in turns)
        assert [row.text[s.start:s.end] for s in row.loss_spans] == [t for r, t in turns if r == speaker]
    assert got[2, 0, None].loss_spans == []
    assert chat.rotate_perspectives(df.limit(0)).count() == 0


def test_long_dialogue_is_whole_for_everyone(spark):
    # Made-up chat turns; cy speaks once only, and turn numbers have gaps.
    turns = [(0, "system", "be kind")] + [(k, "ana" if k % 2 else "bo", f"say {k}") for k in range(1, 30) if k not in (15, 16)]
    turns.append((30, "cy", "bye"))
    df = spark.createDataFrame([(conv, *t) for conv in (1, None) for t in turns], "conv_id long, turn long, role string, text string")
    rows = chat.rotate_perspectives(df, turns_per_part=8).orderBy("part").collect()
    assert len(rows) == 2 * 4 * 3
    for conv in (1, None):
        for speaker in ("ana", "bo", "cy"):
            mine = [r for r in rows if (r.conv_id, r.speaker) == (conv, speaker)]
            label = {"system": "system", speaker: "assistant"}
            said = [f"<|im_start|>{label.get(r, 'user name=' + r)}\n{t}<|im_end|>\n" for _, r, t in turns]
            assert "".join(r.text[r.context_end:] for r in mine) == "".join(said)
            assert [r.text[s.start:s.end] for r in mine for s in r.loss_spans] == [t for _, r, t in turns if r == speaker]
            assert [r.text[:r.context_end] for r in mine] == ["", said[0] + said[7], said[0] + said[14], said[0] + said[21]]


def test_messages_without_turn_numbers_are_kept(spark):
    # Made-up chat turns.
    said = [("bo", "ok"), ("ana", "sure?"), ("bo", "ok")] + [("ana", "ok")] * 40
    rows = [(conv, None, *m) for conv in (1, None) for m in said] + [(1, 0, "cy", "end"), (1, 0, "cy", "end"), (2, None, "bo<|im_end|>", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.rotate_perspectives(df, turns_per_part=8).collect()
    for conv, more in ((1, [("cy", "end")]), (None, [])):
        mine = [r for r in got if r.conv_id == conv and r.speaker == "ana"]
        text = "".join(r.text[r.context_end:] for r in mine)
        for role, words in {*said, *more}:
            label = "assistant" if role == "ana" else f"user name={role}"
            assert text.count(f"<|im_start|>{label}\n{words}<|im_end|>\n") == (said + more).count((role, words))
        assert len(mine) > 3 and max(r.n_turns for r in mine) < 24
    assert [r.text.count("<|im_end|>") for r in got if r.conv_id == 2] == [1]
