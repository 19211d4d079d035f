"""Students that change: their history, events seen through it, and two streams read in any order."""

import pytest

from ripple.plans import fruit, history
from ripple.sources.tables import read_table
from ripple.streaming.dimensions import run_student_changes
from ripple.streaming.sessions import run_word_sessions
from ripple.plans.text import WORD_SESSION_COUNT_STREAM_SQL
from ripple.session import new_work_dir
from tests.oracle import assert_same, data_dir, duck
from tests.test_late_files import arrive, parts


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_history_and_hourly_report(spark, sf):
    con = duck(data_dir(sf))
    assert assert_same(history.student_history(spark, data_dir(sf)), con, history.STUDENT_HISTORY_SQL) > 0
    assert assert_same(fruit.store_income_sales_hourly(spark, data_dir(sf)), con, fruit.STORE_INCOME_SALES_HOURLY_SQL) > 0


def test_changes_applied_twice_add_no_version(spark):
    base = data_dir("sf0.001")
    folder = new_work_dir(spark, "history")
    once = history.student_history(spark, base, folder).collect()
    assert sorted(once) == sorted(history.student_history(spark, base, folder).collect())
    changes = read_table(spark, base, "student_changes")
    again = changes.unionByName(changes.withColumn("change_id", changes["change_id"] + 10**9))
    assert history.versions(read_table(spark, base, "students"), again).count() == len(once)


@pytest.mark.parametrize("events_late", [True, False])
def test_either_stream_may_be_ahead(spark, events_late):
    base, work = data_dir("sf0.001"), new_work_dir(spark, "changing")
    events = parts(spark, "kv_lines", 3, "seq")
    changes = parts(spark, "student_changes", 3, "change_id")
    # First all of one stream and the latest rows of the other, then the rest after a stop.
    first = arrive(spark, events[:1] if events_late else events, "kv_lines")
    second = arrive(spark, changes if events_late else changes[:1], "student_changes")
    run_student_changes(spark, base, work, first, second)
    for frame in (events if events_late else changes)[1:]:
        table, folder = ("kv_lines", first) if events_late else ("student_changes", second)
        spark.createDataFrame(frame, read_table(spark, base, table).schema).coalesce(1).write.mode("append").parquet(folder)
    out = run_student_changes(spark, base, work, first, second)
    assert assert_same(out, duck(base), history.STUDENT_CHANGES_STREAM_SQL) > 0


def test_a_late_file_joins_sessions(spark):
    folder = arrive(spark, parts(spark, "text_lines", 5, "line_no"), "text_lines")
    out = run_word_sessions(spark, data_dir("sf0.001"), folder=folder)
    assert assert_same(out, duck(data_dir("sf0.001")), WORD_SESSION_COUNT_STREAM_SQL) > 0
