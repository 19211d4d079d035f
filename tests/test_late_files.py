"""Streams over several files in any order, restarts over many batches, and calls with a time limit."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ripple.plans import income, text
from ripple.session import new_work_dir
from ripple.streaming.jobs import (run_over_threshold_stream,
                                   run_word_count_stream)
from tests.oracle import assert_same, data_dir, duck


def parts(spark, table: str, count: int, order: str | list[str]) -> list:
    """The table in ``count`` files, the latest rows first."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").toPandas().sort_values(order)
    size = -(-len(rows) // count)
    return [rows[k:k + size] for k in range(0, len(rows), size)][::-1]


def arrive(spark, frames: list, table: str) -> str:
    """A folder into which the frames were written one after the other."""
    folder = new_work_dir(spark, "arrivals").removeprefix("file:")
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").schema
    for k, frame in enumerate(frames):
        spark.createDataFrame(frame, schema).coalesce(1).write.mode("append").parquet(folder)
        newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")),
                     key=os.path.getmtime)
        os.utime(newest, (1_700_000_000 + k * 60,) * 2)
    return folder


def test_window_sums_keep_files_that_arrive_late(spark):
    folder = arrive(spark, parts(spark, "income_lines", 5, "received_at"), "income_lines")
    out = run_over_threshold_stream(spark, data_dir("sf0.001"), folder=folder)
    assert assert_same(out, duck(data_dir("sf0.001")), income.TUMBLING_SUM_OVER_THRESHOLD_SQL) > 0


def test_newest_totals_after_more_than_ten_batches(spark):
    text.word_length_split(spark, data_dir("sf0.001")).count()
    folder = arrive(spark, parts(spark, "text_lines", 12, "line_id"), "text_lines")
    out = run_word_count_stream(spark, data_dir("sf0.001"), folder=folder)
    assert assert_same(out, duck(data_dir("sf0.001")), text.STREAM_WORD_COUNT_SQL) > 0


def test_retractions_equal_the_total_before(spark):
    rows = income.store_total_changes(spark, data_dir("sf0.01")).orderBy("store_id", "seq", "change").collect()
    last = {}
    for row in rows:
        if row.is_add:
            last[row.store_id] = row.total
        else:
            assert row.total == last[row.store_id]
    assert any(not row.is_add for row in rows)


def test_frequent_words_are_counted_in_one_pass(spark):
    out = text.word_heavy_hitters(spark, data_dir("sf0.001"))
    assert "MapInPandas" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.where(F.col("n") > 0).count() > 0
