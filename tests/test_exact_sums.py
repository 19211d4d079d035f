"""Amounts with many digits, before or after the point, in the jobs that compare or retract sums."""

import datetime as dt

import pytest

from ripple.plans import events, income
from ripple.session import new_work_dir

BIG = "1" + "0" * 28


@pytest.fixture(scope="module")
def base(spark):
    folder = new_work_dir(spark, "amounts")
    at = dt.datetime(2025, 1, 1)
    lines = ["1:5.00000000001", "2:2.6", "2:2.4", f"3:{BIG}", f"3:{BIG}", "1:0.1", "4:-5", "4:10.0000000000001"]
    spark.createDataFrame([(k, line, at) for k, line in enumerate(lines)],
                          "seq long, line string, received_at timestamp").write.parquet(f"{folder}/income_lines.parquet")
    values = [("a", 50.00000000001), ("b", 25.3), ("b", 24.7), ("c", float(BIG)), ("d", None)]
    spark.createDataFrame([(user, v, at) for user, v in values],
                          "user_id string, value double, ts timestamp").write.parquet(f"{folder}/events.parquet")
    return folder


def test_windows_over_the_threshold(spark, base):
    found = {r.store_id: r.money for r in income.tumbling_sum_over_threshold_stream(spark, base).collect()}
    assert found == {1: pytest.approx(5.10000000001, abs=1e-13), 3: 2e28, 4: pytest.approx(5.0000000000001, abs=1e-14)}


def test_users_over_the_threshold(spark, base):
    found = {r.user_id: r.total for r in events.daily_user_over_threshold(spark, base).collect()}
    assert found == {"a": 50.00000000001, "c": 1e28}


def test_retractions_carry_the_total_before(spark, base):
    last = {}
    for row in income.store_total_changes(spark, base).orderBy("store_id", "seq", "change").collect():
        if row.is_add:
            last[row.store_id] = row.total
        else:
            assert row.total == last[row.store_id]
    assert last[3] == 2e28 and last[2] == 5.0
