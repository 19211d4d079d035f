"""Reports and retractions from streams over several files, stopped and resumed."""

import pytest

from ripple.plans import history
from ripple.session import new_work_dir
from ripple.sources.tables import read_table
from ripple.streaming.classes import run_class_sizes
from ripple.streaming.jobs import run_tick_firings
from tests.oracle import assert_same, data_dir, duck
from tests.test_late_files import arrive, parts


def in_two_runs(spark, run, table, frames):
    """What ``run`` returns after a stop between the files; the last files arrive after it."""
    work, folder = new_work_dir(spark, "two_runs"), arrive(spark, frames[:2], table)
    run(spark, data_dir("sf0.001"), work, folder)
    schema = read_table(spark, data_dir("sf0.001"), table).schema
    for frame in frames[2:]:
        spark.createDataFrame(frame, schema).coalesce(1).write.mode("append").parquet(folder)
        out = run(spark, data_dir("sf0.001"), work, folder)
    return out, work


def test_each_size_is_taken_back_before_the_next(spark):
    frames = parts(spark, "student_changes", 4, ["received_at", "change_id"])[::-1]
    out, _ = in_two_runs(spark, run_class_sizes, "student_changes", frames)
    assert assert_same(out, duck(data_dir("sf0.001")), history.CLASS_SIZE_CHANGES_STREAM_SQL) > 0
    changes = read_table(spark, data_dir("sf0.001"), "student_changes")
    sent = out.join(changes.select("change_id", "received_at"), "change_id", "left").orderBy("received_at", "change_id", "is_add")
    sizes = {}
    for row in sent.collect():
        if row["is_add"]:
            assert row["class_id"] not in sizes
            sizes[row["class_id"]] = row["size"]
        else:
            assert sizes.pop(row["class_id"]) == row["size"]


def test_a_batch_hands_over_only_what_can_still_change(spark):
    folder, work = arrive(spark, parts(spark, "tick_lines", 5, "seq")[::-1], "tick_lines"), new_work_dir(spark, "firings")
    run_tick_firings(spark, data_dir("sf0.001"), work, folder)
    left = [spark.read.parquet(f"{work}/live/batch_id={batch}").count() for batch in range(5)]
    assert 0 < max(left) < read_table(spark, data_dir("sf0.001"), "tick_lines").count() / 5
