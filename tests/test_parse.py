"""Line parsers on hand-built lines, including malformed ones."""

from pyspark.sql import functions as F

from ripple.functions.parse import parse_income, parse_kv, parse_tick, with_quarantine_reason

INCOME = [
    ("1:2.5", (True, 1, 2.5, None), "missing_field"),
    ("1:2.5:x", (True, 1, 2.5, None), "bad_time"),
    (" 7 :-3.25: 1740988799752\r", (True, 7, -3.25, 1740988799752), None),
    ("0:4:5:extra", (True, 0, 4.0, 5), None),
    ("", (False, 0, 0.0, None), "missing_field"),
    ("x:2:3", (False, 0, 0.0, None), "bad_store"),
    ("1:y:3", (False, 0, 0.0, None), "bad_money"),
    ("99999999999:1:3", (False, 0, 0.0, None), "bad_store"),
    ("1:5.:3", (False, 0, 0.0, None), "bad_money"),
    ("1;2;3", (False, 0, 0.0, None), "missing_field"),
    ("null", (False, 0, 0.0, None), "missing_field"),
    ("+5:1e3:3", (False, 0, 0.0, None), "bad_money"),
]


def test_income_lines(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(INCOME)],
                               "seq long, line string")
    parsed = {r.seq: (r.valid, r.store_id, r.money, r.time_ms)
              for r in parse_income(df).collect()}
    reasons = {r.seq: r.reason for r in with_quarantine_reason(df).collect()}
    for i, (_, want, reason) in enumerate(INCOME):
        assert parsed[i] == want
        assert reasons[i] == reason


def test_tick_lines_keep_names_exactly(spark):
    lines = ["gate-4:1000", " gate-4:2000", "GATE-4: 3000 ", "0:0", ":5", "gate-4", "gate-4:1.5",
             "gate-4:12:extra", "gate-4:x1"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.name, r.time_ms) for r in parse_tick(df).where(F.col("valid")).collect()}
    assert got == {0: ("gate-4", 1000), 1: (" gate-4", 2000), 2: ("GATE-4", 3000),
                   3: ("0", 0), 7: ("gate-4", 12)}


def test_kv_lines(spark):
    lines = ["5,7", " 5 , -7 ", "5,7,9", "5;7", "5,", "null,null", "5,7.5", "", "5,3000000000"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.id, r.value) for r in parse_kv(df).where(F.col("valid")).collect()}
    assert got == {0: (5, 7), 1: (5, -7), 2: (5, 7)}
