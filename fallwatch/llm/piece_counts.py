"""Token counts of texts under a sentencepiece BPE model, without building the tokens.

Most words of a text are a single token.  The calling process proves once, by
exact merging, which vocabulary strings encode alone as one token.  Words found
among them count as one, and only the others are merged.  Every distinct word
is counted once and kept for later batches.

Texts fall apart where no vocabulary string can reach across: before a space
that follows something else, and around characters that no longer string holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from fallwatch.llm import words
from fallwatch.llm.merging import PairMerger
from fallwatch.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
KEPT_WORDS = 400_000
SPACE = "▁"

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@dataclass
class PieceCounter:
    """Counts tokens of strings; ``whole`` holds the vocabulary strings proven to be one token."""

    ids: dict[str, int]
    cost: np.ndarray
    merger: PairMerger
    word: re.Pattern
    whole: dict[str, int] = field(default_factory=dict)
    known: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        """Read a model and prove its whole-token strings."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if [model.normalize(t) for t in ("ﬁ  A ", "\t　")] != [f"{SPACE}ﬁ{SPACE * 2}A{SPACE}", f"{SPACE}\t　"]:
            raise ValueError("only models that leave texts as they are, with a leading space, are supported")
        special = [i for i in range(model.get_piece_size())
                   if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)]
        scores = {model.id_to_piece(i): model.get_score(i)
                  for i in set(range(model.get_piece_size())) - set(special)}
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("a vocabulary string goes on after a space")
        letters = {c for p in scores for c in p}
        ids = {p: k for k, p in enumerate([*scores, *sorted(letters - scores.keys())])}
        # A character outside the vocabulary becomes its UTF-8 bytes; the last four symbols stand for 1 to 4 bytes.
        cost = np.array([1 if p in scores else len(p.encode()) for p in ids] + [1, 2, 3, 4])
        rank = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = np.array([(ids[p[:k]], ids[p[k:]], ids[p], rank[s]) for p, s in scores.items()
                          for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids], np.int64)
        joined = {c for p in scores if len(p) > 1 for c in p}
        apart = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined and chr(c) != " ")
        counter = cls(ids, cost, PairMerger(*pairs.T, len(cost)),
                      re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[{apart}]"))
        counter.whole = {p: 1 for p, n in zip(scores, counter.merged_counts(list(scores)).tolist()) if n == 1}
        return counter

    def merged_counts(self, strings: list[str]) -> np.ndarray:
        """Number of tokens of each string, by exact merging."""
        fallback = len(self.cost) - 5
        flat = np.array([self.ids.get(c) or (0 if c in self.ids else fallback + len(c.encode()))
                         for s in strings for c in s], np.int64)
        tokens, sizes = self.merger.merge(flat, np.array([len(s) for s in strings], np.int64))
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), self.cost[tokens], len(sizes)).astype(np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.known) > KEPT_WORDS or not self.known:
            self.known = dict(self.whole)
        found, sizes = [], []
        for text in texts:
            part = self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []
            found += part
            sizes.append(len(part))
        new = list({w for w in found if w not in self.known})
        if new:
            self.known.update(zip(new, self.merged_counts(new).tolist()))
        total = np.cumsum(np.fromiter(map(self.known.__getitem__, found), np.int64, len(found)))
        return np.diff(np.concatenate([[0], total])[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])])


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether they are over ``limit`` tokens.

    No begin, end or other special token is counted.  A null text counts as empty (0 tokens).
    The model file defaults to the one in the folder that ``TOKENIZER_DIR`` names; the
    calling process reads it and broadcasts what counting needs (a few MB).
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PieceCounter.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = words.text_buffer(batch["text"])[1]
            for first, last in words.row_blocks(sizes):
                part = batch.slice(first, last - first)
                tokens = counter.value.count([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(sizes[first:last + 1])), pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNT_SCHEMA)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``count_tokens`` over the stored documents."""
    return count_tokens(read_table(spark, base_dir, "documents"))
