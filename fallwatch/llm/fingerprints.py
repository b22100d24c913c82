"""Document fingerprints: packed low-order bits of a one-permutation MinHash.

The fingerprint of a text is the base64 form of ``BITS`` bits for each of
``BINS`` bins over its lower-cased five-word shingles.  Its size is fixed,
equal texts have equal fingerprints, and the share of agreeing bins, corrected
for chance agreement, estimates the Jaccard similarity of two texts with a
standard error of about 0.02.  A null text counts as empty; a text without
words has the empty fingerprint, which is like itself (1) and unlike any other (0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fallwatch.llm import minhash, words
from fallwatch.sources.tables import read_table

BINS = 512
BITS = 4

EDIT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
               "edited_fingerprint string, near_edited double, near_next double")


def packed_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed signature of every text, and whether the text has words."""
    data, offsets = words.text_buffer(texts)
    packed, found = [np.empty((0, BINS * BITS // 8), np.uint8)], [np.empty(0, bool)]
    for first, last in words.row_blocks(offsets):
        part = offsets[first:last + 1]
        shingles, starts = words.shingle_hashes(*words.word_hashes(data[part[0]:part[-1]], part - part[0]))
        packed.append(minhash.pack_low_bits(minhash.bin_minima(shingles, starts, BINS), BITS))
        found.append(np.diff(starts) > 0)
    return np.concatenate(packed), np.concatenate(found)


def _encoded(packed: np.ndarray, found: np.ndarray) -> list[str]:
    return [base64.b64encode(row).decode() if some else "" for row, some in zip(packed, found)]


def _likeness(a: np.ndarray, a_found: np.ndarray, b: np.ndarray, b_found: np.ndarray) -> np.ndarray:
    return np.where(a_found & b_found, minhash.similarity(a, b, BITS), (a_found == b_found).astype(float))


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add (or replace) the column ``name`` with the fingerprint of ``text``; other columns stay."""
    @pandas_udf("string")
    def fingerprint(column: pd.Series) -> pd.Series:
        return pd.Series(_encoded(*packed_fingerprints(pa.array(column, pa.large_string(), from_pandas=True))))

    return df.withColumn(name, fingerprint(F.col(text)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of two fingerprint columns; null if either is null."""
    @pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        size = BINS * BITS // 8
        known = (left.notna() & right.notna()).to_numpy()

        def unpack(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
            raw = [base64.b64decode(x or "") for x in column[known]]
            found = np.array([bool(x) for x in raw], bool)
            return np.frombuffer(b"".join(x or bytes(size) for x in raw), np.uint8).reshape(-1, size), found

        out = np.full(len(left), np.nan)
        out[known] = _likeness(*unpack(left), *unpack(right))
        return pd.Series(out).astype(object).where(known, None)

    return compare(a, b)


def _in_order_with_next(docs: DataFrame) -> DataFrame:
    """Rows (bucket, is_guest, doc_id, text) sorted so that each document is followed by the next one.

    Ids are cut into contiguous buckets at actual ids.  The document a bucket
    starts with also goes to the bucket before (round to the last), as a guest at its end,
    so no text has to be looked up elsewhere.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [k / parts for k in range(1, parts)], 20 * parts)).first()
    bounds = np.unique(np.array([cuts[0], *(cuts[1] or [])], np.int64)) if cuts[0] is not None else np.zeros(1, np.int64)

    @pandas_udf("array<int>")
    def buckets(ids: pd.Series) -> pd.Series:
        ids = ids.to_numpy(np.int64)
        own = np.searchsorted(bounds, ids, "right") - 1
        return pd.Series([[b, (b - 1) % len(bounds)] if starts else [b]
                          for b, starts in zip(own.tolist(), (bounds[own] == ids).tolist())])

    # Rows without an id have no next document, so they are dealt out by text.
    alone = F.array((-1 - F.pmod(F.xxhash64("text"), F.lit(parts))).cast("int"))
    placed = docs.select("doc_id", "text", F.when(F.col("doc_id").isNull(), alone).otherwise(
        buckets(F.coalesce("doc_id", F.lit(int(bounds[0]))))).alias("buckets"))
    return (placed.select("doc_id", "text", F.posexplode("buckets").alias("is_guest", "bucket"))
            .repartition("bucket").sortWithinPartitions("bucket", "is_guest", "doc_id", "text"))


def _edited(text: str, following: str) -> str:
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compare_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its edited text and with the row after it in the same bucket."""
    held: tuple | None = None
    for batch in batches:
        offsets = words.text_buffer(batch["text"])[1]
        for first, last in words.row_blocks(offsets):
            part = batch.slice(first, last - first)
            rows = list(zip(part["bucket"].to_pylist(), part["is_guest"].to_pylist(),
                            part["doc_id"].to_pylist(), (x or "" for x in part["text"].to_pylist())))
            if held:
                rows.insert(0, held)
            held = rows.pop()
            yield _compared([*rows, held], False)
    if held:
        yield _compared([held], True)


def _compared(rows: list[tuple], ended: bool) -> pa.RecordBatch:
    """Results for all rows but the last, which only serves as a next one unless the input has ended."""
    texts = [r[3] for r in rows]
    after = [*range(1, len(rows)), None]
    due = [k for k, r in enumerate(rows) if not r[1] and (ended or after[k] is not None)]
    following = [after[k] if after[k] is not None and rows[k][0] == rows[after[k]][0] >= 0 else None for k in due]
    edited = [_edited(texts[k], texts[n] if n is not None else "") for k, n in zip(due, following)]
    own, own_found = packed_fingerprints(pa.array(texts, pa.large_string()))
    new, new_found = packed_fingerprints(pa.array(edited, pa.large_string()))
    has_next = np.array([n is not None for n in following], bool)
    following = np.array([n or 0 for n in following], int)
    due = np.array(due, int)
    near_next = _likeness(own[due], own_found[due], own[following], own_found[following])
    return pa.RecordBatch.from_arrays([
        pa.array([rows[k][2] for k in due], pa.int64()),
        pa.array([len(texts[k]) for k in due], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array(_encoded(own[due], own_found[due]), pa.string()),
        pa.array(_encoded(new, new_found), pa.string()),
        pa.array(_likeness(own[due], own_found[due], new, new_found), pa.float64()),
        pa.array(near_next, pa.float64(), mask=~has_next),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, to show how a fingerprint reacts to edits.

    The edit replaces the last quarter of the characters with the start of the
    next document (by ascending ``doc_id``; after the last comes the first).
    Returns one row per document: its length in code points, the SHA-256 of the
    edited text, both fingerprints and the likeness of the first to the edited
    text's and to the next document's.  Repeated ids follow each other in text
    order.  Rows without an id have no next document: their last quarter is cut
    off and ``near_next`` is null.
    """
    return _in_order_with_next(docs).mapInArrow(_compare_rows, EDIT_SCHEMA)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """``compare_with_edits`` over the stored documents."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))
