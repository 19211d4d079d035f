"""Sessions of a live stream whose files may come in any order.

Each batch merges its own occurrences into sessions and stores them as intervals
under its batch id; a replayed batch replaces its own. Reading merges the stored
intervals again, so an interval read late extends a session or joins two, and
no occurrence is ever too late. Nothing else is kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.text import space_tokens
from ripple.operators.ordered import Running, running
from ripple.session import new_work_dir
from ripple.streaming.jobs import source
from ripple.streaming.runner import for_each_batch
from ripple.streaming.state import read_batches, write_batch


def merge_intervals(intervals: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Merge intervals (``first``, ``last``, ``n``) of a key that lie at most ``gap`` apart."""
    # One interval per start, so that their order is the same in both scans.
    distinct = intervals.groupBy(*keys, "first").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    reached = running(distinct, keys, ["first"], [Running("_reach", "max", "last", inclusive=False)])
    opens = F.when(F.col("_reach").isNull() | (F.col("first") - F.col("_reach") > gap), 1).otherwise(0)
    numbered = running(reached.withColumn("_opens", opens), keys, ["first"], [Running("_session", "sum", "_opens")])
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("_session")


def run_word_sessions(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None,
                      gap_s: int = 10) -> DataFrame:
    """Occurrences of each word per burst; a burst ends ``gap_s`` seconds after its last one."""
    work = work or new_work_dir(spark, "word_sessions")
    gap = gap_s * 1_000_000
    shape = "word string, first bigint, last bigint, n bigint"

    def step(batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("received_at")
        words = batch.select(F.explode(space_tokens(F.col("line"))).alias("word"), at.alias("first"))
        counted = words.groupBy("word", "first").agg(F.count(F.lit(1)).alias("n")).withColumn("last", F.col("first"))
        write_batch(merge_intervals(counted, ["word"], gap), f"{work}/intervals", batch_id)

    for_each_batch(source(spark, base, "text_lines", folder), step, f"{work}/checkpoint")
    stored = read_batches(spark, f"{work}/intervals", shape)
    merged = merge_intervals(spark.createDataFrame([], shape) if stored is None else stored, ["word"], gap)
    return merged.select("word", F.timestamp_micros("first").alias("session_start"),
                         F.timestamp_micros(F.col("last") + gap).alias("session_end"), "n")
