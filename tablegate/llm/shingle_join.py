"""Similarity join of documents by the Jaccard index of their word n-grams.

Signatures follow the partition-and-enumerate scheme.  Sets are compared within
bands of similar size.  For each band the n-gram domain is cut into partitions,
so many that two sets above the threshold differ in few n-grams of at least one
partition; that partition is cut again, and every choice of enough parts gives
one signature.  Sets above the threshold therefore always share a signature, and
no link is missed.

Parts with few n-grams, or none, are alike in many unrelated sets.  So the domain is
cut into some more parts than needed, which makes similar sets share several
signatures, and each set leaves out as many of its own as it can: those of its
smallest parts.  As all sets leave out by the same order, one is always left in common.

Sets that share a signature are first compared with the smallest set of their
bucket only, which links most of a large group of near copies without forming
its pairs.  After that only sets that are still in different components are
compared.  A bit sketch, which never overstates a difference, discards pairs
before the exact comparison of their n-grams.

Defined cases: documents without words, or without text, have no n-grams and
link with nothing; a shorter text than one n-gram counts as one n-gram; copies
and repeated rows share a component; a row without an id takes part, but never
gives its component the name unless all ids are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablegate.llm.common import checkpointed, lookup_join, read_table, stored
from tablegate.llm.components import components

SKETCH_LONGS = 8
SKETCH = [f"s{i}" for i in range(SKETCH_LONGS)]
# Sets above this size also have a sketch with this many classes, as they fill the small one.
LARGE_SET, LARGE_SKETCH = 800, 8192
# Each first-level partition is cut into PARTS, of which ALLOWED may differ.
PARTS, ALLOWED = 2, 1
# Signatures that similar sets share beyond the one they need: this many, and one more for every so many differences.
SPARE, SPARE_EVERY = 2, 10

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of them act as set hashes."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[1]
    x = (x ^ (x >> np.uint64(29))) * _ODD[3]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams, A to Z lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total * _ODD[0] + hashes[k : len(words) - width + 1 + k])
    return np.unique(total)


@lru_cache(maxsize=None)
def _bands(percent: int) -> list[int]:
    """Smallest size of each band; sets above the threshold lie in the same or in neighbouring bands."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@lru_cache(maxsize=4096)
def _layout(band: int, percent: int) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Edges of the band's parts in the hash domain, a salt for each, and the number of signatures to keep; None if only equal sets can link."""
    starts = _bands(percent)
    sizes = starts[band] - 1 + starts[band + 1] - 1
    differ = sizes * (100 - percent) // (100 + percent)
    if not differ:
        return None
    count = ((differ + SPARE + differ // SPARE_EVERY) // (ALLOWED + 1) + 1) * PARTS
    edges = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
    # Each n-gram that differs changes one signature, so similar sets share all but ``differ``.
    return edges, _mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40)), differ + 1


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of n-gram hashes; two sets with a Jaccard index of ``percent`` % share one or are equal."""
    own = int(np.searchsorted(_bands(percent), len(grams), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(grams), dtype=np.uint64)])
    found = []
    for band in (own, own + 1):
        if len(grams) and (layout := _layout(band, percent)):
            edges, salt, kept = layout
            at = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
            parts, sizes = _mix(sums[at[1:]] - sums[at[:-1]] + salt).reshape(-1, PARTS), np.diff(at).reshape(-1, PARTS)
            chosen = [list(c) for c in combinations(range(PARTS), PARTS - ALLOWED)]
            values = np.concatenate([_mix(parts[:, c].sum(axis=1, dtype=np.uint64)) for c in chosen])
            covered = np.concatenate([sizes[:, c].sum(axis=1) for c in chosen])
            found.append(values[np.lexsort((values, -covered))[:kept]])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _sketch(grams: np.ndarray, classes: int = 64 * SKETCH_LONGS) -> np.ndarray:
    """Parities of the number of n-grams in each of the ``classes``, 64 in a number."""
    odd = np.bincount((grams & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def _set_rows(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """Per row of ``docs``: its id, set size, set hash (null if empty), sketch and signatures."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, large, found = [], [], [], [], []
            for value in batch.column(1):
                grams = shingles(value.as_py(), n)
                sizes.append(len(grams))
                nodes.append(int(_mix(grams).sum(dtype=np.uint64).astype(np.int64)) if len(grams) else None)
                sketches.append(_sketch(grams))
                large.append(_sketch(grams, LARGE_SKETCH).tobytes() if len(grams) > LARGE_SET else None)
                found.append(signatures(grams, percent).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int64)
            table = np.array(sketches, np.int64).reshape(-1, SKETCH_LONGS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *map(pa.array, table.T.copy()),
                 pa.array(large, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                ["id", "size", "node", *SKETCH, "large", "signatures"])

    fields = "".join(f", {s} long" for s in SKETCH)
    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        describe, f"id long, size long, node long{fields}, large binary, signatures array<long>")


def _may_link(percent: int) -> Column:
    """Whether the sketches of x and y leave room for a Jaccard index of ``percent`` %."""
    differ = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH), F.lit(0))
    return differ * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def _without_distant(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) without those of large sets whose large sketches differ too much."""

    @F.arrow_udf(BooleanType())
    def near(x: pa.Array, y: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for a, b, n in zip(x, y, sizes.to_pylist(), strict=True):
            differ = 0
            if a.is_valid and b.is_valid:
                differ = int(np.bitwise_count(np.frombuffer(a.as_buffer(), np.uint64) ^ np.frombuffer(b.as_buffer(), np.uint64)).sum())
            out.append(differ * (100 + percent) <= (n or 0) * (100 - percent) or not differ)
        return pa.array(out, pa.bool_())

    large = sets.filter("large is not null").select("node", "large", "size").dropDuplicates(["node"])
    both = pairs.join(large.toDF("a", "x", "m"), "a", "left").join(large.toDF("b", "y", "n"), "b", "left")
    return both.filter(near("x", "y", F.col("m") + F.col("n"))).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, first: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set hashes whose sets reach the threshold, compared n-gram by n-gram."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), n) for t in batch.column(0)]
            nodes = [int(_mix(g).sum(dtype=np.uint64).astype(np.int64)) if len(g) else None for g in sets]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([g.tobytes() for g in sets], pa.binary())], ["node", "grams"])

    @F.arrow_udf(BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = first.join(needed, "node", "left_semi").select(F.col("id").alias("_id")).distinct()
    texts = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    texts = texts.join(ids, F.col("_key").eqNullSafe(F.col("_id")), "left_semi").select("_text")
    sets = stored(texts.mapInArrow(grams, "node long, grams binary").join(needed, "node", "left_semi").dropDuplicates(["node"]), "ngram_sets")
    both = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b"))
    return both.filter(similar("x", "y")).select("a", "b")


def link_components(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard index of at least ``percent`` % over their word n-grams.

    Returns per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links (the row's own where it has no n-grams).
    """
    sets = stored(_set_rows(docs, key, text, n, percent), "ngram_signatures")
    first = checkpointed(sets.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("rows"), *[F.any_value(c).alias(c) for c in ("size", *SKETCH)]))

    members = sets.select("node", F.explode("signatures").alias("signature"))
    # Most signatures occur once.  Counting them moves half as many bytes as finding their sets, which only the others need.
    repeated = stored(members.groupBy("signature").agg(F.count("*").alias("n")).filter("n > 1").select("signature"), "repeated_signatures")
    members = stored(members.join(repeated, "signature").distinct(), "repeated_members")
    shared = members.groupBy("signature").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot <> last").drop("last")
    buckets = stored(members.join(shared, "signature").filter("node <> pivot"), "signature_buckets")

    described = first.select("node", "size", *SKETCH)
    pairs = (buckets.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
             .join(described.alias("x"), F.col("a") == F.col("x.node")).join(described.alias("y"), F.col("b") == F.col("y.node"))
             .filter(_may_link(percent)).select("a", "b"))
    pairs = checkpointed(_without_distant(pairs, sets, percent))
    # One pair of each set joins most copies; of the other pairs, those between components are left.
    links = checkpointed(_linked(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), docs, first, key, text, n, percent))
    known = checkpointed(components(links))
    for end in ("a", "b"):
        pairs = pairs.join(known.toDF(end, f"{end}_component"), end, "left")
    apart = pairs.filter(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b")
    links = checkpointed(links.union(_linked(checkpointed(apart), docs, first, key, text, n, percent)))
    known = components(links)

    # Buckets whose other members are still in several components.
    others = buckets.select("signature", "node").join(known.withColumnRenamed("id", "node"), "node", "left")
    others = others.withColumn("component", F.coalesce("component", "node"))
    mixed = others.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    rest = stored(others.join(mixed.select("signature"), "signature", "left_semi").join(described, "node"), "mixed_buckets")
    crossing = (rest.alias("x").join(rest.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.node") < F.col("y.node"))
                                     & (F.col("x.component") != F.col("y.component")) & _may_link(percent))
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    late = _linked(checkpointed(_without_distant(crossing, sets, percent)), docs, first, key, text, n, percent)
    final = components(links.union(late))

    # From set hashes back to documents; frequent sets and components are spread.
    grouped = checkpointed(first.select("node", "id", "rows").join(final.withColumnRenamed("id", "node"), "node", "left")
                           .withColumn("component", F.coalesce("component", "node")))
    names = checkpointed(grouped.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("nodes")))
    named = checkpointed(lookup_join(grouped, names, "component", "nodes").select("node", "component_id", "rows"))
    out = lookup_join(sets.select("id", "size", "node"), named, "node", "rows")
    return out.select("id", F.col("size").alias("n_shingles"),
                      F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of the source's documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return link_components(docs, n=3, percent=90).withColumnRenamed("id", "doc_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near duplicates, of repeated rows one; columns as they are."""
    found = link_components(docs, key, text)
    chosen = found.filter(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("_id")).distinct()
    rows = docs.select(F.struct("*").alias("_row"), F.col(key).cast("long").alias("_key"), F.xxhash64(text).alias("_text"))
    rows = rows.join(chosen, F.col("_key").eqNullSafe(F.col("_id")), "left_semi")
    return rows.dropDuplicates(["_key", "_text"]).select("_row.*")
