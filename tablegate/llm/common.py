"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.session import checkpoint_root, scratch_path

# Characters that separate words everywhere in this package: space and the ASCII controls 9 to 13.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a narrow table; its files go when the result is no longer used."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts have about ``size`` bytes at most, or one row if it is longer."""
    for batch in batches:
        bytes_before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = bytes_before[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(bytes_before, done + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def draw_number(key: str, text: str) -> Column:
    """Number by which rows are drawn at random: only repeated rows share it; texts without a word have none."""
    return F.when(F.col(text).rlike(r"\S"), F.xxhash64(F.col(key), F.col(text)))


def drawn(docs: DataFrame, n: int, key: str, text: str, numbers: DataFrame | None = None) -> DataFrame:
    """Key and text of ``n`` rows drawn at random, the same ones on every run; repeated rows count once.

    ``numbers`` has the draw numbers to choose from, if not those of all ``docs``.
    """
    numbers = docs.select(draw_number(key, text)) if numbers is None else numbers
    chosen = numbers.toDF("_draw").filter("_draw is not null").distinct().orderBy("_draw").limit(n)
    rows = docs.select(key, text, draw_number(key, text).alias("_draw")).join(F.broadcast(chosen), "_draw")
    return rows.dropDuplicates(["_draw"]).drop("_draw")


def may_be_in(number: Column, table: DataFrame, bits: int = 1 << 23) -> Column:
    """Whether ``number`` may be one of those in the only column of ``table``; true for all that are.

    It drops rows before a join moves them.  Every task gets ``bits`` marks, whatever
    the size of the table, so the more numbers it has, the fewer rows are dropped.
    """
    at = table.toDF("at").select((F.pmod("at", F.lit(bits)) + 1).alias("at"))
    found = at.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("marks"))
    marks = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in found.collect():
        marks[row.bucket - 1] = np.frombuffer(row.marks, np.uint8)
    shared = table.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        x = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[x >> 3] >> (x & 7)) & 1 == 1)

    return marked(F.pmod(number, F.lit(bits)))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are computed once per row; plain projections may be merged and repeat their work."""
    return rows.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))


def lookup_join(rows: DataFrame, table: DataFrame, key: str, count: str, share: int = 256) -> DataFrame:
    """Left join of ``rows`` with ``table`` (one row per key) that no frequent key can overload.

    ``count`` names the column of ``table`` with the number of rows of each key.
    Keys with more than 1/``share`` of all rows are fewer than ``share``, so they
    are broadcast; their rows are then spread evenly over the shuffled join
    that serves all other keys.  So are rows without a key, which find nothing.
    ``count`` is not returned.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    values = [c for c in table.columns if c not in (key, count)]
    value = F.struct(*values)
    hot = table.filter(F.col(count) * share > total).select(F.col(key).alias("_hot_key"), value.alias("_hot"))
    rest = table.filter(F.col(count) * share <= total).select(F.col(key).alias("_rest_key"), value.alias("_rest"))
    marked = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    spread = F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), F.struct(F.lit(-1).alias("s"), F.col(key).alias("k"))).otherwise(
        F.struct(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)).cast("int").alias("s"), F.lit(None).alias("k")))
    joined = marked.withColumn("_spread", spread).join(
        rest.withColumn("_spread", F.struct(F.lit(-1).alias("s"), F.col("_rest_key").alias("k"))), "_spread", "left")
    found = F.coalesce("_hot", "_rest")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[c].alias(c) for c in values])
