"""Token ids of documents in compact binary files, written and read by Spark.

A folder holds files of sections.  A section has the ids of some documents in order, packed by ``simple8b``:

| 64-bit words, little-endian | content |
|---|---|
| 6 | ``MAGIC``, partition, number in the partition, documents, ids, blocks |
| 1 per document | its ``doc_id`` |
| 1 per document | its number of ids, times two, plus one if it has no ``doc_id`` |
| 1 per block, and one | first packed word of each block; then the number of packed words |
| the rest | packed ids |
| 1 | ``SECTION_END`` |

Sections in the order of partition and number hold the documents by ascending ``doc_id``.  Spark's own writer puts the
files in place, so a lost executor leaves none behind, and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec
from tokenizers import Tokenizer

from fallwatch.llm import simple8b, words
from fallwatch.llm.merging import gather

TOKENIZER_FILE = "word_bpe_49k.json"
SECTIONS_PER_FILE = 16
KEPT_WORDS, KEPT_IDS = 2_000_000, 16_000_000
ENCODED_AT_ONCE = 10_000
MAGIC = int.from_bytes(b"tokens8b", "little")
SECTION_END = "section\n"

SECTION_KEY = ["partition", "section"]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that the words between it are encoded by themselves.

    Each different word is encoded once and kept for later texts, up to ``KEPT_WORDS`` words and ``KEPT_IDS`` ids.
    """

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # sorted
        self.starts, self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, spelled: list[bytes]) -> None:
        parts, sizes = [self.ids], []
        for k in range(0, len(spelled), ENCODED_AT_ONCE):
            found = self.tokenizer.encode_batch_fast(
                [w.decode() for w in spelled[k:k + ENCODED_AT_ONCE]], add_special_tokens=False)
            lists = [x.ids for x in found]
            parts.append(np.fromiter(chain.from_iterable(lists), np.int32))
            sizes += map(len, lists)
        sizes = np.array(sizes, np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.hashes = np.insert(self.sizes, at, sizes), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate(parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the number of ids of each text."""
        data, offsets = words.text_buffer(texts)
        hashes, starts = words.word_hashes(data, offsets, lower=False)
        different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS or len(self.ids) > KEPT_IDS:
            self._forget()
        new = np.flatnonzero(~np.isin(different, self.hashes, assume_unique=True))
        if len(new):
            first, last = words.word_bounds(data, offsets)
            bounds = zip(first[example[new]].tolist(), last[example[new]].tolist())
            self._learn(different[new], [data[a:b].tobytes() for a, b in bounds])
        at = np.searchsorted(self.hashes, different)[which]
        sizes = self.sizes[at]
        return gather(self.ids, self.starts[at], sizes), np.diff(np.concatenate([[0], np.cumsum(sizes)])[starts])


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> WordEncoder:
    return WordEncoder(content)


def _section(number: int, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> bytes:
    packed, starts = simple8b.pack(ids.astype(np.uint64))
    header = [MAGIC, TaskContext.get().partitionId(), number, len(sizes), len(ids), len(starts) - 1]
    missing = np.asarray(doc_ids.is_null())
    parts = [np.array(header), doc_ids.fill_null(0).to_numpy(), 2 * sizes + missing, starts, packed.view(np.int64)]
    return b"".join(x.astype("<i8").tobytes() for x in parts)


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer_path: str | None = None) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to the new folder ``path``.

    ``tokenizer_path`` names the file of a tokenizer that drops white space; the default is in the folder that
    ``TOKENIZER_DIR`` names.  A null text has the end id alone.  Documents without a ``doc_id`` come first, and
    those that share one follow each other.  Other columns are ignored.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(content.value), 0
        for batch in batches:
            for low, high in words.row_blocks(words.text_buffer(batch["text"])[1]):
                part = batch.slice(low, high - low)
                ids, sizes = encoder.encode(part["text"])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_section(number, part["doc_id"], ids, sizes + 1)], pa.binary())], names=["section"])
                number += 1

    by_id = F.col("doc_id").asc_nulls_first()
    # Range bounds are drawn from a sample of the keys, which hold a checksum and no texts.
    (docs.select("doc_id", "text").repartitionByRange(by_id, F.xxhash64("text"))
     .sortWithinPartitions(by_id, F.xxhash64("text"), "text")
     .mapInArrow(sections, "section binary")
     # The text writer puts the bytes of a string into the file as they are.
     .select(F.col("section").cast("string"))
     .write.option("lineSep", SECTION_END).option("maxRecordsPerFile", SECTIONS_PER_FILE).text(path))


def _sections_of(content: memoryview) -> Iterator[tuple[list[int], np.ndarray]]:
    """Header and remaining words of every section in a file."""
    file, at = np.frombuffer(content, "<i8"), 0
    while at < len(file):
        header = file[at:at + 6].tolist()
        if header[0] != MAGIC:
            raise ValueError("this is not a file of token ids")
        docs, blocks = header[3], header[5]
        body = at + 6
        end = body + 2 * docs + blocks + 1 + int(file[body + 2 * docs + blocks])
        yield header[1:], file[body:end]
        at = end + 1


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """For every section: the columns partition, section, place and doc_id, all ids, and each document's first one."""
    for batch in batches:
        for content in batch["content"]:
            for (partition, section, docs, size, blocks), body in _sections_of(content.as_buffer()):
                packed = body[2 * docs + blocks + 1:].view(np.uint64)
                ids = simple8b.unpack(packed, body[2 * docs:2 * docs + blocks + 1], size)
                starts = np.concatenate([[0], np.cumsum(body[docs:2 * docs] >> 1)])
                yield [pa.array(np.full(docs, partition)), pa.array(np.full(docs, section)), pa.array(starts[:-1]),
                       pa.array(body[:docs], mask=body[docs:2 * docs] % 2 == 1)], ids, starts


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``partition``, ``section``, ``place`` of its first id there, ``doc_id`` and ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, starts in _decoded(batches):
            lists = pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int64))
            yield pa.RecordBatch.from_arrays([*columns, lists], names=[*SECTION_KEY, "place", "doc_id", "ids"])

    return _files(spark, path).mapInArrow(
        documents, "partition long, section long, place long, doc_id long, ids array<long>")


def check_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all files and give a checksum of each document's ids, to compare folders without moving the ids.

    Columns are those of ``read_token_files``, with ``n_tokens`` and ``ids_crc32`` (of little-endian 32-bit integers)
    in place of ``ids``.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, starts in _decoded(batches):
            stored, ends = ids.astype("<u4"), starts.tolist()
            sums = [zlib.crc32(stored[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                                             names=[*SECTION_KEY, "place", "doc_id", "n_tokens", "ids_crc32"])

    return _files(spark, path).mapInArrow(
        checksums, "partition long, section long, place long, doc_id long, n_tokens long, ids_crc32 long")


def section_starts(spark: SparkSession, path: str) -> DataFrame:
    """``start``, the number of ids before each section (``partition``, ``section``), from the headers alone."""

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found = [header for header, _ in _sections_of(content.as_buffer())]
                yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in found], pa.int64()) for k in (0, 1, 3)],
                                                 names=[*SECTION_KEY, "size"])

    found = _files(spark, path).mapInArrow(headers, "partition long, section long, size long")

    def before(size: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # The first window has one row for each written partition, the second one for each section of a partition.
    partitions = found.groupBy("partition").agg(F.sum("size").alias("size")).select(
        "partition", before("size", Window.orderBy("partition")).alias("offset"))
    inside = before("size", Window.partitionBy("partition").orderBy("section"))
    return (found.withColumn("inside", inside).join(partitions, "partition")
            .select(*SECTION_KEY, (F.col("offset") + F.col("inside")).alias("start")))
