"""Shards of near-equal size by histogram sort.

Documents are ordered by a key whose high bits come from the text and whose low
bits come from the id, so copies of a text stand together.  The boundaries of
shards are found without sorting: in each round every partition counts exactly
the bytes and rows below some candidate keys, and the next candidates narrow the
gap around each target until it is within tolerance.  Candidates lie between
texts; only where one text's copies weigh more than the tolerance do they fall
among its copies.  Then the rows are exchanged once, each into its place.

Defined cases: a null text has no bytes besides its row's overhead; repeated rows
each get a place of their own; an empty table gives no rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablegate.llm.common import checkpointed, read_table

N_SHARDS = 40
ROW_BYTES = 16
ROWS_PER_SLICE = 100_000
PROBES = 15
KEY_BITS, ID_BITS = 62, 24


class Cut(NamedTuple):
    """A key, and the bytes and rows of all keys below it."""

    key: int
    size: int
    rows: int


def sort_key(text: Column | str, key: Column | str) -> Column:
    """Order of the documents: equal texts are neighbours, and their copies differ by id."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + ID_BITS), ID_BITS) + F.pmod(
        F.xxhash64(key), F.lit(1 << ID_BITS))


def _probes(low: int, high: int) -> list[int]:
    """Candidate keys between two keys, between texts if the gap holds more than one."""
    step = 1 << ID_BITS if (high - 1) >> ID_BITS > low >> ID_BITS else 1
    cuts = {(low + (high - low) * k // (PROBES + 1)) // step * step for k in range(1, PROBES + 1)} | {(high - 1) // step * step}
    return [c for c in cuts if low < c < high]


def _position(keys: Column | str, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are not above the row's key."""
    edges = np.array(cuts, np.int64)

    @F.arrow_udf(LongType())
    def position(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(zero_copy_only=False), "right").astype(np.int64))

    return position(keys)


def find_cuts(rows: DataFrame, targets: list[int], tolerance: int) -> list[Cut]:
    """For each target the cut of ``rows`` (key, size) whose bytes come within ``tolerance`` of it, or else closest."""
    whole = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    gaps = {t: (Cut(0, 0, 0), Cut(1 << KEY_BITS, *whole)) for t in targets}
    done: dict[int, Cut] = {}
    while True:
        for target, ends in gaps.items():
            best = min(ends, key=lambda c: abs(c.size - target))
            if abs(best.size - target) <= tolerance or ends[1].rows - ends[0].rows <= 1 or not _probes(ends[0].key, ends[1].key):
                done.setdefault(target, best)
        cuts = sorted({p for t, (low, high) in gaps.items() if t not in done for p in _probes(low.key, high.key)})
        if not cuts:
            return [done[t] for t in targets]
        counted = {r.at: r for r in rows.groupBy(_position("key", cuts).alias("at")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
        size = n = 0
        known = []
        for k, cut in enumerate(cuts):
            if k in counted:
                size, n = size + counted[k].size, n + counted[k].rows
            known.append(Cut(cut, size, n))
        for t, (low, high) in gaps.items():
            if t not in done:
                inside = [c for c in known if low.key < c.key < high.key]
                gaps[t] = (max([low, *[c for c in inside if c.size <= t]]), min([high, *[c for c in inside if c.size > t]]))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = N_SHARDS, tolerance: float = 0.002) -> DataFrame:
    """Per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    Shards differ from an equal share by ``tolerance`` of it at either end, or by what one document weighs.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(key), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        sort_key(content, key).alias("key")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # Each shard is made in slices, so that no task holds a whole one.
    slices = max(1, -(-count // (shards * ROWS_PER_SLICE)))
    n = shards * slices
    cuts = find_cuts(rows, [total * k // n for k in range(1, n)], int(total / shards * tolerance))
    before = [0] + [c.rows for c in cuts]
    offsets = np.array([before[k] - before[k // slices * slices] for k in range(n)], np.int64)

    @F.arrow_udf(LongType())
    def offset(part: pa.Array) -> pa.Array:
        return pa.array(offsets[part.to_numpy(zero_copy_only=False)])

    sliced = rows.withColumn("_slice", _position("key", [c.key for c in cuts]))
    placed = sliced.withColumn("_rank", F.row_number().over(Window.partitionBy("_slice").orderBy("key", key, "size", "text_crc32")))
    return placed.select(key, "size", "text_crc32", F.floor(F.col("_slice") / slices).cast("int").alias("shard"),
                         (offset("_slice") + F.col("_rank") - 1).alias("slot"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put every document of the source into one of 40 shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
