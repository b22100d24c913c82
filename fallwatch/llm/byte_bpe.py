"""Byte-level BPE encoding and decoding of whole text columns.

Encoding speculates and verifies.  Greedy longest match proposes tokens for
every distinct word.  A proposal is the true encoding exactly when no two
neighbours in it would have exchanged bytes while they were built, which is
checked for all neighbouring pairs at once with NumPy.  Only words with a
failing pair go through exact merging.  Word results are kept for later
batches, so a frequent word costs one lookup.

The tokenizer is a ``tokenizers`` JSON file with a byte-level BPE model.  The
calling process reads it and broadcasts it (a few MB), so executors need no copy.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fallwatch.llm import words
from fallwatch.llm.merging import PairMerger, gather
from fallwatch.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_WORDS = 400_000
# The word pattern of byte-level BPE models of this family.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>"


def _byte_letters() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Encoder and decoder of one tokenizer file, with the words seen so far."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        model, before = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = _byte_letters()
        token_bytes = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()}
        self.ids = {b: i for i, b in token_bytes.items()}
        self.added = {}
        for token in spec["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"unsupported options of the added token {token['content']}")
            self.added[token["content"]] = token["id"]
            token_bytes[token["id"]] = token["content"].encode()
        self.size = max(token_bytes) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        vocab = model["vocab"]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.merger = PairMerger(left, right, merged, np.arange(len(pairs)), self.size)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        # How and when each token is built; single bytes are there from the start.
        self.built = np.full(self.size, -1, np.int64)
        self.built[merged] = np.arange(len(pairs))
        self.left_part, self.right_part = np.zeros((2, self.size), np.int64)
        self.left_part[merged], self.right_part[merged] = left, right
        self.matcher = ahocorasick.Automaton()
        for b, i in self.ids.items():
            self.matcher.add_word(b.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.bytes_of = np.frombuffer(b"".join(token_bytes.get(i, b"") for i in range(self.size)), np.uint8)
        self.byte_sizes = np.array([len(token_bytes.get(i, b"")) for i in range(self.size)])
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        self.word = regex.compile(WORD_PATTERN)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(1 << 16, np.int32)
        self.starts, self.sizes = np.zeros((2, 1 << 14), np.int64)
        self.used = 0
        for content, i in self.added.items():
            # Added tokens are looked up with a leading NUL pair that no word of the pattern has.
            self._keep(["\0\0" + content], np.array([i], np.int32), np.array([1]))

    def _keep(self, new: list[str], flat: np.ndarray, sizes: np.ndarray) -> None:
        first, last = len(self.known), len(self.known) + len(new)
        while self.used + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while last > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.flat[self.used:self.used + len(flat)] = flat
        self.starts[first:last] = self.used + np.cumsum(sizes) - sizes
        self.sizes[first:last] = sizes
        self.used += len(flat)
        self.known.update(zip(new, range(first, last)))

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left; every byte is a token, so no gap can arise."""
        return [i for _, i in self.matcher.iter_long(word.decode("latin-1"))]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays apart when its bytes are encoded together.

        Walks back through the moments at which the two facing edges changed.  Between
        two such moments, the parts that touch would merge if their merge came first.
        """
        result = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        until = np.full(len(a), self.merger.never)  # a merge of this rank or later comes too late
        while len(open_):
            meets = self.merger.ranks(a, b) < until
            result[open_[meets]] = False
            # Undo the later of the two last merges; of equals, the right one was later.
            left_later = self.built[a] > self.built[b]
            rank = np.where(left_later, self.built[a], self.built[b])
            go = ~meets & (rank >= 0)
            # Of equal merges the leftmost is first: the crossing pair lies left of the right token's merge.
            until = np.where(left_later, rank, rank + 1)[go]
            a, b = (np.where(left_later, self.right_part[a], a)[go], np.where(left_later, b, self.left_part[b])[go])
            open_ = open_[go]
        return result

    def encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, end to end, and the number of ids of each."""
        raw = [w.encode() for w in new]
        proposed = [self.propose(w) for w in raw]
        sizes = np.array([len(p) for p in proposed], np.int64)
        flat = np.array([i for p in proposed for i in p], np.int64)
        owner = np.repeat(np.arange(len(new)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        keys, place = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        failing = np.unique(owner[inner[~self.compatible(keys // self.size, keys % self.size)[place]]])
        if len(failing):
            again = [raw[k] for k in failing.tolist()]
            merged, merged_sizes = self.merger.merge(
                self.byte_ids[np.frombuffer(b"".join(again), np.uint8)], np.array([len(w) for w in again], np.int64))
            starts = np.cumsum(sizes) - sizes
            starts[failing] = len(flat) + np.cumsum(merged_sizes) - merged_sizes
            sizes[failing] = merged_sizes
            flat = gather(np.concatenate([flat, merged]), starts, sizes)
        return flat.astype(np.int32), sizes

    def _words(self, text: str) -> list[str]:
        if self.split is None or not any(token in text for token in self.added):
            return self.word.findall(text)
        return [w for k, part in enumerate(self.split.split(text))
                for w in (["\0\0" + part] if k % 2 else self.word.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, end to end, and each text's first id (one more at the end)."""
        found, counts = [], []
        for text in texts:
            part = self._words(text)
            found += part
            counts.append(len(part))
        new = list({w for w in found if w not in self.known})
        if len(self.known) + len(new) > KEPT_WORDS and len(self.known) > len(self.added):
            self._forget()
            new = list({w for w in found if w not in self.known})
        if new:
            self._keep(new, *self.encode_words(new))
        at = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return gather(self.flat, self.starts[at], sizes), ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """Texts of the id sequences that begin at ``starts`` (one more at the end)."""
        sizes = self.byte_sizes[ids]
        data = gather(self.bytes_of, self.byte_starts[ids], sizes).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[starts].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _codec(content: bytes) -> Codec:
    return Codec(content)


def _tokenizer(spark: SparkSession, path: str | None):
    """The tokenizer file's content, broadcast; the default is in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in words.row_blocks(words.text_buffer(batch[column])[1]):
            yield batch.slice(first, last - first)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens`` and ``ids``.  A null text has no tokens."""
    content = _tokenizer(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for part in _blocks(batches, "text"):
            ids, starts = codec.encode([t or "" for t in part["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(starts)), pa.ListArray.from_arrays(starts.astype(np.int32), ids)],
                names=["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Text of every id sequence: ``doc_id`` and ``text``.  Null ids give an empty text."""
    content = _tokenizer(encoded.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, words.BLOCK_ROWS):
                part = batch.slice(first, words.BLOCK_ROWS)
                ids = [np.array(x or [], np.int64) for x in part["ids"].to_pylist()]
                starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(codec.decode(np.concatenate(ids), starts), pa.string())],
                    names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def digest_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text and return digests of both, to compare tokenisations cheaply.

    One row per document: number of tokens, SHA-256 of the ids as little-endian 32-bit
    integers, and SHA-256 of the decoded text.  A null text counts as empty.
    """
    content = _tokenizer(docs.sparkSession, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for part in _blocks(batches, "text"):
            ids, starts = codec.encode([t or "" for t in part["text"].to_pylist()])
            stored, ends = ids.astype("<u4"), starts.tolist()
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(np.diff(starts)),
                pa.array([hashlib.sha256(stored[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in codec.decode(ids, starts)], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, DIGEST_SCHEMA)


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``digest_round_trip`` over the stored documents."""
    return digest_round_trip(read_table(spark, base_dir, "documents"))
