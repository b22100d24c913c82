"""The corpus pipeline on a small table: every stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from fallwatch.llm import byte_bpe
from fallwatch.llm.near_duplicates import group_near_duplicates


def test_stages_drop_what_they_reject(spark, tmp_path):
    rng = random.Random(12)
    # Made-up sentences of an invented language, copies of two of them, and junk.
    syllables = ["ko", "lo", "mi", "ra", "ta", "vo", "si", "le", "pa", "mo", "ru", "di"]
    sentence = lambda: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(12)).capitalize() + "."
    texts = [" ".join(sentence() for _ in range(12)) for _ in range(60)]
    copies, junk = [texts[0], texts[0], texts[1] + " Kolo."], ["12 34 !!", "", None, "# $ % " * 80]
    rows = [(k, t, "aa", "web", len(t or "")) for k, t in enumerate(texts + copies + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        seen[name] = kept
        if name != "tokens":
            assert kept.columns == docs.columns
    ids = {n: {r.doc_id for r in d.select("doc_id").collect()} for n, d in seen.items()}
    assert ids["quality"] == set(range(63))
    assert ids["near_duplicates"] == set(range(60))
    assert group_near_duplicates(seen["near_duplicates"]).where("not kept").count() == 0
    assert ids["mixture"] == ids["tokens"] == ids["near_duplicates"]
    decoded = {r.doc_id: r.text for r in byte_bpe.decode_documents(seen["tokens"]).collect()}
    assert decoded == {k: texts[k] for k in range(60)}
