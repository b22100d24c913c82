"""Token files: exact round trips of the codec and of whole texts."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from fallwatch.llm import simple8b
from fallwatch.llm.token_files import TOKENIZER_FILE, read_token_files, section_starts, write_token_files


def test_codec_round_trip():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 59, 511, 512, 513, 5000):
        for bits in (1, 3, 16, 60, 61, 64):
            width = rng.integers(0, bits, size, endpoint=True).astype(np.uint64)
            values = np.array([int(x) % (1 << int(w)) for x, w in zip(
                rng.integers(0, 1 << 64, size, np.uint64, endpoint=False) if size else [], width)], np.uint64)
            words, starts = simple8b.pack(values)
            assert (simple8b.unpack(words, starts, size) == values).all()
            # A later block can be read by itself.
            if size > simple8b.BLOCK:
                own = simple8b.unpack(words[starts[1]:], starts[1:] - starts[1], size - simple8b.BLOCK)
                assert (own == values[simple8b.BLOCK:]).all()


def test_small_ids_share_words():
    words, _ = simple8b.pack(np.ones(600, np.uint64))
    assert len(words) == 11


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path):
    # Made-up texts with the tokenizer's special strings, all kinds of white space and combining marks.
    texts = [None, "", " \n ", "It's DONE 123!", "ΟΔΟΣ ΟΔΟΣ x y\x1cz\x85!", "a<|endoftext|>b <|startoftext|>",
             "é ́e ﬁ \U0001f600\U0001f600", "word " * 30_000, "x" * 3000]
    rows = [(k * 7 % 11, t, 0) for k, t in enumerate(texts)] + [(None, "no id", 0), (None, "no id", 0), (5, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, end_id=1)
    found = read_token_files(spark, path).join(section_starts(spark, path), ["partition", "section"]).collect()
    found.sort(key=lambda r: r.start + r.place)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [r[0] for r in want]
    encoded = [(r[0], [*known.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in want]
    at = 0
    for row in found:
        assert row.start + row.place == at
        encoded.remove((row.doc_id, row.ids))
        at += len(row.ids)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, end_id=1)
    assert read_token_files(spark, path).count() == section_starts(spark, path).count() == 0
