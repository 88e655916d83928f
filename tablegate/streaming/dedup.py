"""Streaming removal of re-delivered records.

A record is identified by its landing position ``(src_file, src_row)``.  The
stream keeps every position it has seen in its state store (no watermark: a
re-delivery may come at any time), so a second arrival is dropped even in a
later micro-batch or after a restart.  The parquet sink commits each batch
exactly once through its metadata log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.raw import POSITION


def drop_redelivered(stream: DataFrame) -> DataFrame:
    """The stream with each record position kept once."""
    return stream.dropDuplicates(list(POSITION))


def write_once(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Write a stream to parquet at ``path`` over everything available now."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
