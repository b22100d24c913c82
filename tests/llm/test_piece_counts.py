"""Token counts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import sentencepiece

from fallwatch.llm import piece_counts


def test_counts_match_library(spark):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_counts.MODEL_FILE))
    # Made-up texts: odd cases, runs, special strings, random letters.
    rng = random.Random(4)
    letters = "aaabbcdeeehinnorstthe   '.\n\t0123éü漢\U0001f600▁<|>"
    texts = [None, "", " ", "<s> x</s><unk><0x0A>", "▁a", "a" * 9000, " " * 500 + "x", "it's\r\n\r\n  we'll", "\0",
             *(" " * k for k in range(40)),
             *("".join(rng.choices(letters, k=rng.choice([1, 5, 30, 400]))) for _ in range(3000))]
    rows = [(k, t, "x") for k, t in enumerate(texts)] * 2
    got = piece_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), limit=100)
    got = got.collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(model.encode(text)), text
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 100)


def test_empty_table(spark):
    assert piece_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
