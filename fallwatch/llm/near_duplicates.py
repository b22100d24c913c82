"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text's minima are hashed in bands, and one bit of each minimum is kept.
2. Documents with equal shingle sets are one class; only its smallest id goes on.
3. Documents that share a band are candidates.  Each is compared with the band's
   most central one only, which has most in common with the others, so a large
   group of copies costs one comparison per member.  Bit counts estimate the
   similarity, and likely pairs are confirmed by intersecting their full sets.
4. Documents in bands that still hold several connected components are compared
   across components.  Many of them only share a common passage.  Two similar
   sets must share one of their rarest quarter of shingles, so only pairs that do
   are compared, and no link is lost.
5. Links are joined to connected components by star contraction.

A band misses a pair at the threshold with chance 1 - 0.75**5, all 60 bands
together miss it with chance 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import minhash, words
from fallwatch.llm.id_filter import IdFilter, may_contain
from fallwatch.session import scratch_path, shared_dir
from fallwatch.sources.sinks import store
from fallwatch.sources.tables import read_table

LEAST_PERCENT = 75
BINS = 512
BANDS, BAND_ROWS = 60, 5
# Estimates scatter by 0.03; a pair that is this far below the threshold cannot be a link.
ESTIMATE_MARGIN = 0.15

_SIGNED = ("doc_id long, n_shingles long, set_sum long, set_mix long, bits array<long>, bands array<long>")


def _sets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of rows: first and last row, the sorted distinct shingles of each row, and each row's first one."""
    data, offsets = words.text_buffer(column)
    for first, last in words.row_blocks(offsets):
        part = offsets[first:last + 1]
        shingles, starts = words.shingle_hashes(*words.word_hashes(data[part[0]:part[-1]], part - part[0]))
        sets = [np.unique(shingles[a:b]) for a, b in zip(starts.tolist(), starts[1:].tolist())]
        yield first, last, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, shingles, starts in _sets(batch["text"]):
            minima = minhash.bin_minima(shingles, starts, BINS)
            band = np.zeros((last - first, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                band = words.mix(band ^ minima[:, k * BANDS:(k + 1) * BANDS])
            bits = minhash.pack_low_bits(minima, 1).view(np.int64)
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[starts]
                     for x in (shingles, words.mix(shingles))]
            lists = [pa.ListArray.from_arrays(np.arange(last - first + 1, dtype=np.int32) * x.shape[1], x.ravel())
                     for x in (bits, band.view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, last - first), pa.array(np.diff(starts)),
                 *[pa.array(np.diff(t).view(np.int64)) for t in total], *lists],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "bits", "bands"])


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full shingle sets (``doc_id``, ``shingles``) of the ``wanted`` documents, and of a few others."""
    known = IdFilter(wanted)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(known.is_set(batch["slot"].to_numpy())))
            for first, last, shingles, starts in _sets(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first),
                     pa.ListArray.from_arrays(starts.astype(np.int32), shingles.view(np.int64))],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text", known.slot("doc_id").alias("slot")).mapInArrow(
        full_sets, "doc_id long, shingles array<long>")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: columns ``doc_id`` and ``component_id``.

    ``links`` has the columns ``a`` and ``b``.  Each round hangs all neighbours of an id under the smallest
    of them, first the larger ones, then the smaller ones; the number of rounds grows with the logarithm
    of the longest chain, and the number of links never grows.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = links.checkpoint(), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = smaller.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()


def _mixed(keyed: DataFrame, component: DataFrame) -> DataFrame:
    """Rows (``key``, ``doc_id``) of keys that occur in several components, with the ``component`` and the key's ``largest``."""
    placed = (keyed.join(component, "doc_id", "left")
              .withColumn("component", F.coalesce("component_id", "doc_id")).drop("component_id"))
    mixed = (placed.groupBy("key", "component").count().groupBy("key")
             .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return placed.join(mixed, "key")


def _rarest_shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows (``key``, ``doc_id``, ``size``, ``rest``) with the rarest shingles of the chosen documents.

    ``rest`` is the number of shingles from this one on, in order of rarity.

    Sets with at least p % in common share p % of either set, so they meet within the first (100 - p) % of
    both, plus one, in any common order.
    """
    sets = _sets_of(docs, chosen).distinct()
    single = sets.select("doc_id", F.explode("shingles").alias("key")).checkpoint()
    ranked = (single.join(single.groupBy("key").count(), "key").groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("count", "key"))).alias("ranked")))
    most = F.floor(F.size("ranked") * (100 - LEAST_PERCENT) / 100).cast("int") + 1
    return (ranked.select("doc_id", F.size("ranked").alias("size"),
                          F.posexplode(F.slice("ranked", F.lit(1), most)).alias("place", "item"))
            .select("item.key", "doc_id", "size", (F.col("size") - F.col("place")).alias("rest")))


def _across(placed: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of documents in different components whose rarest shingles leave room for a link.

    From the first shingle that two sets share, the rest of either must hold all that they need in common.  For the
    smaller set that is at least ``2 * LEAST_PERCENT / (100 + LEAST_PERCENT)`` of it, so only its first few shingles
    count, and a passage that makes up less of many documents pairs none of them.  Documents of a shingle's largest
    component only meet those of others.
    """
    row = placed.withColumn("in_largest", F.col("component") == F.col("largest")).drop("largest")
    smaller = row.where((100 + LEAST_PERCENT) * F.col("rest") >= 2 * LEAST_PERCENT * F.col("size")).withColumn(
        "meets", F.explode(F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    smaller = smaller.select("key", F.col("meets").alias("in_largest"),
                             *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "size", "rest")])
    enough = (100 + LEAST_PERCENT) * F.least("rest", "rest_a") >= LEAST_PERCENT * (F.col("size") + F.col("size_a"))
    return (smaller.join(row, ["key", "in_largest"])
            .where((F.col("size_a") <= F.col("size")) & (F.col("component") != F.col("component_a")) & enough)
            .select(F.greatest("doc_id", "doc_id_a").alias("a"), F.least("doc_id", "doc_id_a").alias("b")).distinct())


def _confirm(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets are similar enough."""
    known = signed.select("doc_id", "n_shingles", "bits").distinct()
    left, right = [known.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))
                   for c in ("a", "b")]
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    # Unrelated minima agree in their bit half of the time.
    estimate = 1 - 2 * differing / F.lit(BINS)
    likely = (pairs.join(left, "a").join(right, "b")
              .where((100 * F.least("n_a", "n_b") >= LEAST_PERCENT * F.greatest("n_a", "n_b"))
                     & (estimate >= LEAST_PERCENT / 100 - ESTIMATE_MARGIN))
              .select("a", "b", "n_a", "n_b").checkpoint())
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _sets_of(docs, needed).checkpoint()
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(100 * shared >= LEAST_PERCENT * (F.col("n_a") + F.col("n_b") - shared))
            .select("a", "b").distinct().checkpoint())


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of lower-cased five-word shingles have a Jaccard similarity of
    at least ``LEAST_PERCENT`` %.  ``component_id`` is the smallest id reachable over links; that document
    is ``kept``.  A text with fewer words has its whole sequence as its set.  Texts without words
    are linked with nothing.  Rows without an id are kept, without a component; rows that share an id
    are one document.
    """
    shared_dir(docs.sparkSession)
    signed = docs.select("doc_id", "text").mapInArrow(_sign, _SIGNED).checkpoint()
    same = ["set_sum", "set_mix", "n_shingles"]
    linked = signed.where("doc_id is not null and n_shingles > 0")
    classes = linked.groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = (linked.join(classes.select(F.col("class_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
               .select("doc_id", F.explode("bands").alias("band")))
    # Only bands with several documents matter from here on.
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = members.join(sizes, "band").checkpoint()
    # An original shares more bands with its copies than they do with each other.
    central = met.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    middle = met.join(central, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("centrality", -F.col("doc_id"))).alias("middle"))
    met = met.join(middle, "band").where("doc_id != middle").select("band", "doc_id", "middle").checkpoint()
    links = _confirm(met.select(F.greatest("doc_id", "middle").alias("a"), F.least("doc_id", "middle").alias("b"))
                     .distinct(), signed, docs)

    component = connected_components(links)
    unsettled = _mixed(met.select(F.col("band").alias("key"), "doc_id").union(met.select("band", "middle")).distinct(),
                       component).select("doc_id").distinct()
    placed = _mixed(_rarest_shingles(docs, unsettled), component).checkpoint()
    settled = component.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b"))
    component = connected_components(settled.union(_confirm(_across(placed), signed, docs)))

    named = classes.join(component.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select(
        *same, F.coalesce("component_id", "class_id").alias("component_id"))
    found = signed.select("doc_id", *same).join(named, same, "left")
    found = found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns."""
    gone = store(group_near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone")).distinct(),
                 scratch_path(docs.sparkSession, "near-duplicates"))
    # Only documents that may be gone are moved for the exact answer.
    likely = F.coalesce(may_contain(gone.withColumnRenamed("_gone", "doc_id"))("doc_id"), F.lit(False))
    checked = docs.where(likely).join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
    return docs.where(~likely).unionByName(checked)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """``group_near_duplicates`` over the stored documents."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"))
