"""Running Structured Streaming queries to completion over the files present.

``availableNow`` processes everything in the source folder in one or more
micro-batches and stops, keeping progress in the checkpoint; run it again
later on the same checkpoint and only new files are read. This is how a
stream job is resumed after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with ``availableNow`` on ``checkpoint`` and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        if query.isActive:
            query.stop()


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append a stream to a file table; the file sink commits each batch exactly once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available_now(writer, checkpoint)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` for every micro-batch of ``stream``.

    ``fn`` must be idempotent per ``batch_id``: after a failure the last
    batch is replayed with the same id and the same rows.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn)
    run_available_now(writer, checkpoint)
