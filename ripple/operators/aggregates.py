"""Aggregates beyond the built-ins: frequent items, per-task counts, group reducers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.session import ship_library, stage_table


def _misra_gries(column: str, capacity: int):
    """Per-task frequent-item summary with at most ``capacity`` counters.

    Each Arrow batch is counted, added to the summary, and when more than
    ``capacity`` counters remain all are lowered by the (capacity+1)-th
    largest count. Every estimate is at most the true count and at least the
    true count minus ``n / (capacity + 1)`` for the task's ``n`` items. The
    task's item total is emitted as a row with a null item.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            items = pdf[column].dropna()
            total += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": pd.Series(counts.index, dtype=object),
                            "n": counts.to_numpy(dtype="int64")})
        yield pd.DataFrame({"item": pd.Series([None], dtype=object), "n": [total]})
    return summarise


def heavy_hitters(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose count exceeds ``support * N``, with counts at most ``error * N`` low.

    One pass with bounded memory per task (Misra-Gries summaries of
    ``ceil(1 / error)`` counters); the summaries are merged by a distributed
    sum, which keeps the error bound. Every item above ``support * N`` is
    reported and none below ``(support - error) * N``.
    """
    ship_library(items.sparkSession)
    capacity = math.ceil(1.0 / error)
    summaries = items.select(column).mapInPandas(
        _misra_gries(column, capacity), f"item {items.schema[column].dataType.simpleString()}, n bigint")
    # The merged summaries are small and read twice: written once, so the items are scanned once.
    merged = stage_table(summaries.groupBy("item").agg(F.sum("n").alias("n")), "frequent-items")
    total = merged.where(F.col("item").isNull()).select(F.col("n").alias("_total"))
    found = merged.where(F.col("item").isNotNull()).crossJoin(F.broadcast(total))
    return (found.where(F.col("n") > F.lit(support - error) * F.col("_total"))
            .select(F.col("item").alias(column), "n"))


def records_per_task(df: DataFrame) -> DataFrame:
    """Rows read by each task (non-empty partitions only): ``task``, ``n``."""
    return (df.select(F.spark_partition_id().alias("task")).groupBy("task")
            .agg(F.count(F.lit(1)).alias("n")))
