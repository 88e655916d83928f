"""Distributed running offsets: number records in file order without a global sort task.

To number the records of many files in (group, file order), only one number per
file is needed: the count of records in earlier files of its group.  Those
offsets are an exclusive running sum over the per-file counts, computed in two
levels so that no task ever holds a whole group:

1. the per-file counts are range-partitioned on (group, order) into
   ``partitions`` balanced slices and written aside, fixing the slicing;
2. each slice sums its counts per group (one small row per slice and group),
   and a running sum over those few rows gives each slice its starting offset;
3. within a slice a window adds the local running sum.

The table of slice offsets has at most ``partitions`` x groups rows, a bound
set by the caller, and is broadcast.  A record's ordinal is its file's offset
plus its number within the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def running_offsets(
    spark: SparkSession,
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    count_col: str = "n",
    *,
    partitions: int | None = None,
    offset_col: str = "offset",
) -> DataFrame:
    """Add ``offset_col``: the sum of ``count_col`` over earlier rows of the same group in ``order``.

    ``order`` must be unique within a group.
    """
    checkpoint_root(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    sliced = (
        counts.repartitionByRange(partitions, *[F.col(k) for k in keys])
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_totals = sliced.groupBy(*group, "_slice").agg(F.sum(count_col).alias("_slice_total"))
    by_slice = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_start = slice_totals.select(
        *group, "_slice", F.coalesce(F.sum("_slice_total").over(by_slice), F.lit(0)).alias("_slice_start")
    )
    within = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(count_col).over(within), F.lit(0)))
    out = local.join(F.broadcast(slice_start), [*group, "_slice"], "left")
    return out.withColumn(offset_col, (F.col("_slice_start") + F.col("_local")).cast("bigint")).drop(
        "_slice", "_local", "_slice_start"
    )
