"""Lines that many documents share, looked up in a minimal perfect hash instead of a join.

Every line that occurs in at least two documents gets a slot of its own in a
minimal perfect hash.  The hash is built in shards, each by one task, from the
line hashes and document counts that Spark has added up.  Two arrays run beside
it: a 32-bit fingerprint of the line in each slot, which turns away lines that
have no slot, and the number of documents that hold the line, up to 65,535.
With the bits of the hash itself that is about seven bytes a line, whatever its
length.

Documents then look their lines up in the arrays, task by task, and nothing is
shuffled.  Workers hold at most ``index_bytes`` of arrays at a time: a larger
index is used in several passes over the documents, each with other shards.

A line is compared without ASCII white space at both ends and with A to Z in
lower case.  A line found in one document only is taken for a shared one with a
probability below 1 in 4 billion.

Defined cases: a null or empty text is one empty line, and an empty line is never
dropped; a text that loses all lines becomes empty, a null one stays null; each
row counts as a document, repeated ones too; an empty table gives no rows.
Columns of the input named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablegate.llm.common import checkpointed, read_table, stored

LINES_PER_SHARD = 1 << 18
BYTES_PER_LINE = 7
INDEX_BYTES = 256 << 20
MOST_DOCS = 65_535
# A level of the hash has this many bits for each line that has no slot yet.
BITS_PER_LINE = 2


def _mix(x: np.ndarray, level: int) -> np.ndarray:
    x = (x ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (_mix(hashes, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def build_shard(hashes: np.ndarray, docs: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct 64-bit ``hashes``: words per level, bits, and the two arrays in slot order.

    Each level has a bit for every place that exactly one of the remaining
    hashes falls on; the others go on to the next level.  A slot is the number
    of bits set before its own.
    """
    levels, bits, order = [], [], []
    left = np.arange(len(hashes))
    while len(left):
        words = len(left) * BITS_PER_LINE // 64 + 1
        place = (_mix(hashes[left], len(levels)) % np.uint64(64 * words)).astype(np.int64)
        alone = np.bincount(place, minlength=64 * words) == 1
        bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        levels.append(words)
        settled = alone[place]
        order.append(left[settled][np.argsort(place[settled])])
        left = left[~settled]
    slots = np.concatenate([np.empty(0, np.int64), *order])
    counts = np.minimum(docs[slots], MOST_DOCS).astype(np.uint16)
    return levels, np.concatenate([np.empty(0, "<u8"), *bits]), _fingerprints(hashes[slots]), counts


class LineIndex:
    """Some shards of the hash with their arrays, ready for lookups."""

    def __init__(self, rows: list, n_shards: int):
        self.n_shards = n_shards
        depth = max((len(r.levels) for r in rows), default=0)
        self.words = np.zeros((depth, n_shards), np.int64)
        self.starts = np.zeros((depth, n_shards), np.int64)
        start = 0
        for r in rows:
            for level, words in enumerate(r.levels):
                self.words[level, r.shard], self.starts[level, r.shard] = words, start
                start += words
        self.bits = np.frombuffer(b"".join(r.bits for r in rows), "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        self.fingerprints = np.frombuffer(b"".join(r.fingerprints for r in rows), "<u4")
        self.docs = np.frombuffer(b"".join(r.docs for r in rows), "<u2")

    def documents(self, hashes: np.ndarray) -> np.ndarray:
        """Number of documents with each line; 0 for lines that are not in these shards."""
        shard = hashes.view(np.int64) % self.n_shards
        found = np.zeros(len(hashes), np.int64)
        left = np.arange(len(hashes))
        for level, (words, starts) in enumerate(zip(self.words, self.starts, strict=True)):
            left = left[words[shard[left]] > 0]
            place = (_mix(hashes[left], level) % (64 * words[shard[left]]).astype(np.uint64)).astype(np.int64)
            word, bit = starts[shard[left]] + place // 64, (place % 64).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            word, bit, rows = word[hit], bit[hit], left[hit]
            slot = self.before[word] + np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            same = self.fingerprints[slot] == _fingerprints(hashes[rows])
            found[rows[same]] = self.docs[slot[same]]
            left = left[~hit]
        return found


def _line_hashes(text: bytes | None) -> list[int]:
    """A hash for each line of the text; 0 for lines without a character."""
    return [xxhash.xxh3_64_intdigest(k) if (k := line.strip()) else 0 for line in (text or b"").lower().split(b"\n")]


def line_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Hash of every distinct line (``line``) and the number of ``docs`` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [h for t in batch.column(0).cast(pa.binary()) for h in set(_line_hashes(t.as_py())) if h]
            hashes, docs = np.unique(np.array(lines, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(docs, pa.int64())], ["line", "docs"])

    return docs.select(text).mapInArrow(count, "line long, docs long").groupBy("line").agg(F.sum("docs").alias("docs"))


def build_index(counts: DataFrame, lines_per_shard: int = LINES_PER_SHARD) -> tuple[DataFrame, int]:
    """Stored shards of the index over the lines that occur in two documents or more, and the number of shards."""
    shared = checkpointed(counts.filter("docs > 1"))
    n_shards = shared.count() // lines_per_shard + 1

    def build(key: tuple, group: pa.Table) -> pa.Table:
        levels, bits, fingerprints, docs = build_shard(group["line"].to_numpy().view(np.uint64), group["docs"].to_numpy())
        row = {"shard": key[0].as_py(), "levels": levels, "bits": bits.tobytes(), "fingerprints": fingerprints.tobytes(), "docs": docs.tobytes()}
        return pa.Table.from_pylist([row], schema)

    schema = pa.schema({"shard": pa.int32(), "levels": pa.list_(pa.int64()), "bits": pa.binary(), "fingerprints": pa.binary(), "docs": pa.binary()})
    shards = shared.groupBy(F.pmod("line", F.lit(n_shards)).cast("int").alias("shard")).applyInArrow(
        build, "shard int, levels array<long>, bits binary, fingerprints binary, docs binary")
    return stored(shards, "line_index"), n_shards


def _without_lines(docs: DataFrame, index: LineIndex, text: str, min_docs: int) -> DataFrame:
    """Drop the lines that the index finds in ``min_docs`` documents, and add their number to ``n_dropped``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    at, counter = docs.columns.index(text), docs.columns.index("n_dropped")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            texts = columns[at].cast(pa.binary()).to_pylist()
            own = [_line_hashes(t) for t in texts]
            ends = np.cumsum([0, *map(len, own)])
            hashes = np.array([h for lines in own for h in lines], np.uint64)
            often = (shared.value.documents(hashes) >= min_docs) & (hashes != 0)
            dropped = np.diff(np.concatenate([[0], np.cumsum(often)])[ends])
            for row in np.flatnonzero(dropped):
                lines = texts[row].split(b"\n")
                texts[row] = b"\n".join([lines[k] for k in np.flatnonzero(~often[ends[row] : ends[row + 1]])])
            columns[at] = pa.array(texts, pa.binary()).cast(columns[at].type)
            columns[counter] = pa.array(columns[counter].to_numpy() + dropped, pa.int64())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(drop, docs.schema)


def drop_shared_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, index_bytes: int = INDEX_BYTES,
                      lines_per_shard: int = LINES_PER_SHARD) -> DataFrame:
    """``docs`` without the lines that occur in at least ``min_docs`` (2 to 65,535) of them.

    Adds ``n_lines``, the number of lines before, and ``n_dropped``.
    """
    if not 2 <= min_docs <= MOST_DOCS:
        raise ValueError(f"min_docs must lie between 2 and {MOST_DOCS}")
    shards, n_shards = build_index(line_counts(docs, text), lines_per_shard)
    breaks = F.length(text) - F.length(F.translate(F.col(text), "\n", ""))
    rows = docs.withColumns({"n_lines": (F.coalesce(breaks, F.lit(0)) + 1).cast("long"), "n_dropped": F.lit(0).cast("long")})
    step = max(1, index_bytes // (lines_per_shard * BYTES_PER_LINE))
    for first in range(0, n_shards, step):
        rows = stored(rows, "documents_between_passes") if first else rows
        index = LineIndex(shards.filter(F.col("shard").between(first, first + step - 1)).collect(), n_shards)
        rows = _without_lines(rows, index, text, min_docs)
    return rows


def clean_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of every document of the source without the lines that ten documents or more share."""
    rows = drop_shared_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
