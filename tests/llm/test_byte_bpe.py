"""Encodings against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from fallwatch.llm import byte_bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: odd cases, runs, special strings, random letters.
    rng = random.Random(3)
    letters = "aaabbcdeeehinnorstthe  '.\n\t0123éü漢\U0001f600<|>"
    return [None, "", " ", "\0\0<|endoftext|>", "a<|endoftext|> b", "a" * 9000, " " * 500 + "x", "it's\r\n\r\n  we'll",
            *("".join(rng.choices(letters, k=rng.choice([1, 5, 30, 400]))) for _ in range(3000))]


def test_digests_match_library(spark, library, texts):
    rows = [(k, t, "x") for k, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = byte_bpe.digest_round_trip(df).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_round_trip(spark, texts):
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(df))
    assert {r.doc_id: r.text for r in back.collect()} == {k: t or "" for k, t in enumerate(texts)}
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert byte_bpe.decode_documents(nothing).first().text == ""
    assert byte_bpe.encode_documents(df.limit(0)).count() == 0


def test_greedy_proposals_need_the_check(library):
    codec = byte_bpe.Codec(library.to_str().encode())
    words = [" " + a + b for a in ("th", "in", "er", "on") for b in ("tion", "ea", "able", "nd", "rest")]
    wrong = [w for w in words if codec.propose(w.encode()) != library.encode(w).ids]
    flat, sizes = codec.encode_words(words)
    assert wrong
    assert flat.tolist() == [i for w in words for i in library.encode(w).ids] and len(sizes) == len(words)
