"""Sharding by extendible hashing: shards of bounded size, found without moving texts.

A document's 64-bit hash decides its shard.  A directory maps prefixes of hash
bits to shards: it starts with one prefix, and a prefix whose documents exceed
the byte limit is split on its next bit, again and again, while all others
stay as they are.  Splitting works on a histogram of hash prefixes that is
refined only under oversized ones, so documents are read a few times at most
and only their hash and size are ever grouped.  Texts move once, when the
shards are written.

The hash covers all columns, so only equal rows share it.  Where these alone
exceed the limit they are counted, and the copies get hashes of their own, a
shard's worth at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fallwatch.session import scratch_path, shared_dir
from fallwatch.sources.tables import read_table

SHARD_BYTES = 8 << 20
HASH_BITS = 60
BITS_PER_PASS = 10


def _prefix(bits: Column, depth: Column) -> Column:
    """The first ``depth`` of the hash bits, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(bits), HASH_BITS, "0"), F.lit(1), depth)


def build_directory(sized: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shards of the rows (``bits``, ``n_bytes``): ``shard`` (its bit prefix), ``shard_bytes`` and ``shard_docs``.

    A shard is over the limit only if it holds a single document, or documents that share all bits.
    """
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    depth = 0
    reach = min(HASH_BITS, max(0, math.ceil(math.log2(max(total, 1) / shard_bytes))) + BITS_PER_PASS // 2)
    open_rows, directory = sized, None
    while True:
        cells = open_rows.groupBy(_prefix(F.col("bits"), F.lit(reach)).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        # Sizes of every prefix between the depth reached before and the new one, from the same histogram.
        sizes = (cells.select(F.explode(F.sequence(F.lit(depth), F.lit(reach))).alias("depth"), "cell", "n_bytes", "n")
                 .groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth")
                 .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_docs"))).checkpoint()
        fits = (F.col("shard_bytes") <= shard_bytes) | (F.col("shard_docs") == 1) | (F.col("depth") == HASH_BITS)
        # A shard is a prefix that fits while the prefix one bit shorter does not.
        parents = sizes.where(~fits).select(F.col("shard").alias("parent"), (F.col("depth") + 1).alias("depth"))
        first = sizes.where(fits & (F.col("depth") == depth)) if depth == 0 else sizes.where("false")
        found = first.unionByName(sizes.where(fits).withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
                                  .join(parents, ["parent", "depth"]).select(sizes.columns))
        directory = found if directory is None else directory.unionByName(found)
        oversized = sizes.where(~fits & (F.col("depth") == reach)).select(F.col("shard").alias("cell"))
        if reach == HASH_BITS or oversized.isEmpty():
            return directory.drop("depth")
        open_rows = sized.join(oversized, _prefix(sized["bits"], F.lit(reach)) == oversized["cell"], "left_semi")
        depth, reach = reach, min(HASH_BITS, reach + BITS_PER_PASS)


def _hash_bits(*columns: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _repeated_rows(hashed: DataFrame, shard_bytes: int) -> DataFrame:
    """Hashes (``_bits``) whose equal rows exceed the limit together, with how many copies fit into a shard (``fit``)."""
    return (hashed.groupBy(F.col("bits").alias("_bits")).agg(F.count("*").alias("n"), F.max("n_bytes").alias("size"))
            .where((F.col("n") > 1) & (F.col("n") * F.col("size") > shard_bytes))
            .select("_bits", F.greatest(F.floor(F.lit(shard_bytes) / F.col("size")), F.lit(1)).alias("fit")))


def _split_repeats(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with new ``bits`` for the copies of repeated rows.

    Equal rows are counted where they lie and written out again from their number, so a copy needs no number of its own.
    """
    same = rows["bits"] == repeated["_bits"]
    copies = (rows.join(repeated, same).groupBy(*rows.columns, "fit").agg(F.count("*").alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
              .withColumn("bits", _hash_bits("bits", F.floor(F.col("_copy") / F.col("fit")))))
    return rows.join(repeated, same, "left_anti").unionByName(copies.select(rows.columns))


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the documents with all columns as Parquet, one folder for each shard, and return the directory.

    The folders are ``shard=b<bits>``; if the documents have a column ``shard``, underscores are added to the folder's
    name until it is free.  The directory has ``shard`` (its bits), ``shard_bytes`` and ``shard_docs``.  Sizes are those
    of texts in UTF-8 (null: 0).  Only a document that is over the limit by itself makes a shard that is.
    """
    shared_dir(docs.sparkSession)
    hashed = docs.select(_text_bytes().alias("n_bytes"), _hash_bits(*docs.columns).alias("bits")).checkpoint()
    repeated = _repeated_rows(hashed, shard_bytes).checkpoint()
    any_repeated = not repeated.isEmpty()
    directory = build_directory(_split_repeats(hashed, repeated) if any_repeated else hashed, shard_bytes).checkpoint()
    # Every shard lies within one prefix of the least depth, so texts move once, to the task of their prefix.
    least = directory.agg(F.min(F.length("shard"))).first()[0] or 0
    folder = folder_column(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), _hash_bits(*docs.columns).alias("bits"))
    if any_repeated:
        rows = _split_repeats(rows, repeated)
    placed = (rows.withColumn("prefix", _prefix(F.col("bits"), F.lit(least))).repartition("prefix")
              .join(directory.select(F.expr(f"substring(shard, 1, {least})").alias("prefix"), "shard"), "prefix")
              .where(_prefix(F.col("bits"), F.length("shard")) == F.col("shard")))
    placed.select("row.*", F.concat(F.lit("b"), "shard").alias(folder)).write.partitionBy(folder).parquet(path)
    return directory


def folder_column(docs: DataFrame) -> str:
    """Name of the column that holds the shard when written shards are read."""
    name, taken = "shard", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES, path: str | None = None) -> DataFrame:
    """Write the shards and report where each document went: ``doc_id``, ``n_bytes``, ``shard``, ``shard_bytes``, ``shard_docs``.

    The rows are read from the written files.  ``path`` defaults to a new folder under the shared checkpoint folder.
    """
    path = path or scratch_path(docs.sparkSession, "shards")
    directory = write_shards(docs, path, shard_bytes)
    folder = folder_column(docs)
    layout = StructType([*docs.select("doc_id", "text").schema, StructField(folder, StringType())])
    written = docs.sparkSession.read.schema(layout).parquet(path)
    return written.select("doc_id", _text_bytes().alias("n_bytes"), F.expr(f"substring({folder}, 2)").alias("shard")).join(
        directory, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """``assign_shards`` over the stored documents."""
    return assign_shards(read_table(spark, base_dir, "documents"))
