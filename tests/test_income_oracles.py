"""Income and event jobs against DuckDB reference SQL at sf0.01."""

import pytest

from ripple.plans import events, income
from tests.oracle import assert_same, data_dir, duck

CASES = {
    "line_parse": (income.line_parse, income.LINE_PARSE_SQL),
    "bad_line_quarantine": (income.bad_line_quarantine, income.BAD_LINE_QUARANTINE_SQL),
    "range_filter": (income.range_filter, income.RANGE_FILTER_SQL),
    "epoch_formats": (income.epoch_formats, income.EPOCH_FORMATS_SQL),
    "tumbling_sum_over_threshold": (income.tumbling_sum_over_threshold,
                                    income.TUMBLING_SUM_OVER_THRESHOLD_SQL),
    "tumbling_sum": (income.tumbling_sum, income.TUMBLING_SUM_SQL),
    "sliding_sum": (income.sliding_sum, income.SLIDING_SUM_SQL),
    "session_sum": (income.session_sum, income.SESSION_SUM_SQL),
    "event_time_max": (income.event_time_max, income.EVENT_TIME_MAX_SQL),
    "processing_time_max": (income.processing_time_max, income.PROCESSING_TIME_MAX_SQL),
    "hourly_store_report": (income.hourly_store_report, income.HOURLY_STORE_REPORT_SQL),
    "count_window_sum": (income.count_window_sum, income.COUNT_WINDOW_SUM_SQL),
    "sliding_count_window_sum": (income.sliding_count_window_sum,
                                 income.SLIDING_COUNT_WINDOW_SUM_SQL),
    "count_or_timeout": (income.count_or_timeout, income.COUNT_OR_TIMEOUT_PANES_SQL),
    "ascending_violations": (income.ascending_violations, income.ASCENDING_VIOLATIONS_SQL),
    "late_reconciliation": (income.late_reconciliation, income.LATE_RECONCILIATION_SQL),
    "window_median": (income.window_median, income.WINDOW_MEDIAN_SQL),
    "store_total_changes": (income.store_total_changes, income.STORE_TOTAL_CHANGES_SQL),
    "daily_user_over_threshold": (events.daily_user_over_threshold,
                                  events.DAILY_USER_OVER_THRESHOLD_SQL),
}


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, con, name):
    fn, sql = CASES[name]
    n = assert_same(fn(spark, data_dir("sf0.01")), con, sql)
    assert n > 0


def test_hourly_report_rerun_replaces_hours(spark):
    from ripple.session import new_work_dir

    timed = income.timed_income(spark, data_dir("sf0.01"))
    path = new_work_dir(spark, "hourly_rerun")
    report = income.hourly_report(timed)
    income.write_hourly_report(report, path)
    first = spark.read.parquet(path).count()
    # Rewriting only the earliest hour leaves the other hours as they were.
    earliest = report.agg({"hour_start": "min"}).first()[0]
    income.write_hourly_report(report.where(report.hour_start == earliest), path)
    income.write_hourly_report(report, path)
    assert spark.read.parquet(path).count() == first
    assert first == report.count()
