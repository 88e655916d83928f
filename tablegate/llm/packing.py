"""Best-two-fit packing of tokenized documents into sequences of fixed length.

A sequence is filled greedily with the longest pieces that fit.  Then its
smallest piece is exchanged for two unpacked pieces that fill the larger gap
better.  Pieces of one length are interchangeable, so the plan is made on the
number of pieces of each length, which is as small for a hundred terabytes as
for one.  Every piece then takes the place that belongs to its rank among the
pieces of its length.

Defined cases: a null text counts as empty and gives a piece of one token, the
end of text; repeated rows are packed each; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablegate.llm.common import checkpointed, read_table, text_slices
from tablegate.llm.tokens import tokenizer_file, wordwise_tokenizer

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
ROWS_PER_RANKING = 50_000


def token_pieces(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH,
                 end: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces of at most ``length``; only the first may be shorter.

    Columns: the key, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` (32-bit little-endian).
    """
    names = [key, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = wordwise_tokenizer(path)
        last = np.array([end], "<u4").tobytes()
        for batch in text_slices(batches, 1, 1 << 22):
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokenizer.ids(value.as_py() or "") + last
                total = len(ids) // 4
                starts = sorted({0, *range(total % length, total, length)})
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(own), own)[: len(names)])
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names)
        tokenizer.forget_words()

    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(key, text).mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Contents of sequences and how often each is to be made, so that every piece is used exactly once."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []
    while left.any():
        spare, chosen, gap = left.copy(), [], length
        while gap and len(fits := np.flatnonzero(spare[: gap + 1])):
            chosen.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap and (pair := _best_two(spare, gap + chosen[-1], chosen[-1])):
            spare[chosen.pop()] += 1
            chosen += pair
        used = Counter(chosen)
        times = min(int(left[size]) // n for size, n in used.items())
        for size, n in used.items():
            left[size] -= n * times
        plan.append((tuple(chosen), times))
    return plan


def _best_two(spare: np.ndarray, gap: int, beat: int) -> list[int] | None:
    """The two unpacked sizes with the largest sum above ``beat`` that fit into ``gap``."""
    sizes = np.flatnonzero(spare[:gap])
    if not len(sizes):
        return None
    fitting = np.maximum.accumulate(np.where(spare[:gap] > 0, np.arange(gap), 0))
    partner = fitting[gap - sizes - (sizes == gap)]
    # A size is its own partner only if two pieces have it; otherwise the next smaller one is.
    alone = (partner == sizes) & (spare[sizes] < 2)
    partner = np.where(alone, fitting[sizes - 1], partner)
    total = np.where(partner > 0, sizes + partner, 0)
    best = int(total.argmax())
    return [int(sizes[best]), int(partner[best])] if total[best] > beat else None


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` and are read more than once."""
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, length)
    # For each piece length: first rank, first sequence and offset of every run of places, in rank order.
    runs: dict[int, list[tuple[int, int, int]]] = {size: [] for size in counts}
    given: Counter[int] = Counter()
    sequence = 0
    for sizes, times in plan:
        offset = 0
        for size in sizes:
            runs[size].append((given[size], sequence, offset))
            given[size] += times
            offset += size
        sequence += times
    places = {size: np.array(r, np.int64).T for size, r in runs.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(size)), np.int64)
        for one in np.unique(size):
            rows = np.flatnonzero(size == one)
            first, start, offset = shared.value[int(one)]
            run = np.searchsorted(first, rank[rows], "right") - 1
            out[:, rows] = start[run] + rank[rows] - first[run], offset[run]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "offset"])

    # Ranks within a length come from counts of parts of it, so that no common length meets in one task.
    parts = max(16, sum(counts.values()) // ROWS_PER_RANKING)
    rows = pieces.withColumn("_part", F.pmod(F.xxhash64(*pieces.columns[:3]), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("length", "_part").count()
               .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy("length", "_part").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = rows.withColumn("_rank", F.row_number().over(within)).join(offsets, ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank") - 1))
    return placed.select(*pieces.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids (``input_ids``) of every packed sequence, from pieces that carry their ``ids``."""
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("h")))), lambda x: x.h), "")

    @F.arrow_udf("array<int>")
    def numbers(data: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x.as_buffer(), "<u4").astype(np.int32) for x in data], pa.list_(pa.int32()))

    return packed.groupBy("sequence_id").agg(F.unhex(joined).alias("_ids")).select("sequence_id", numbers("_ids").alias("input_ids"))


def pack_texts(docs: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of all ``docs``, if asked for with their token ``ids``, and their places in as few sequences as best-two-fit finds."""
    return pack(checkpointed(token_pieces(docs, path or tokenizer_file(), with_ids=with_ids)))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document of the source into training sequences of 1024 tokens."""
    return pack_texts(read_table(spark, source_dir, "documents"))
