"""The chunked running scan equals a plain window, whatever the chunk size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ripple.operators.ordered import Running, balanced_chunks, running, shared_watermark
from ripple.operators.windows import (count_or_timeout_panes, number_rows, session_sums, sliding_count_window,
                                      tumbling_count_window, window_apply)


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    # A hot key holding most rows, a cold key, a null key and null values.
    data = [(rnd.choice(["hot", "hot", "hot", "cold", None]), i * 3 + rnd.randint(0, 2),
             rnd.choice([None, 1.0, 2.5, -3.0, 7.0, 0.0])) for i in range(400)]
    return spark.createDataFrame(data, "k string, seq long, v double")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_running_equals_plain_window(rows, descending, chunk):
    aggs = [Running("cnt", "count"), Running("s", "sum", "v"),
            Running("mx", "max", "v", inclusive=False), Running("lst", "last", "v", False),
            Running("mn", "min", "v")]
    got = running(rows, ["k"], ["seq"], aggs, descending=descending, rows_per_chunk=chunk,
                  key_count="total")
    order = F.col("seq").desc() if descending else F.col("seq")
    w = Window.partitionBy("k").orderBy(order)
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("seq", F.count(F.lit(1)).over(inc).alias("cnt"),
                       F.sum("v").over(inc).alias("s"), F.max("v").over(exc).alias("mx"),
                       F.last("v", True).over(exc).alias("lst"), F.min("v").over(inc).alias("mn"),
                       F.count(F.lit(1)).over(Window.partitionBy("k")).alias("total"))
    cols = ["seq", "cnt", "s", "mx", "lst", "mn", "total"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_an_outlier_leaves_the_chunks_balanced(spark):
    # All but one of the hot key's times lie within a second; the first is fifty years older.
    times = [0, *range(1_600_000_000_000, 1_600_000_000_999)]
    rows = spark.createDataFrame([("hot", t) for t in times], "k string, t long").withColumn("_key", F.struct("k"))
    sizes = [r["count"] for r in balanced_chunks(rows, [F.col("t").asc()], 8).groupBy("_chunk").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 1000 / 8


def test_shared_watermark_is_previous_max_minus_delay(rows, spark):
    got = shared_watermark(rows.withColumn("t", F.col("seq") % 97), "seq", "t", 5,
                           rows_per_chunk=11)
    data = sorted((r.seq, r.seq % 97) for r in rows.collect())
    best, want = None, {}
    for seq, t in data:
        want[seq] = None if best is None else best - 5
        best = t if best is None else max(best, t)
    assert {r.seq: r.wm for r in got.collect()} == want


def test_count_windows_on_recorded_input(spark):
    # Amounts of one store in arrival order, with the sums the windows give.
    amounts = [1, 2, 2, 1, 5, 1, 2, 2, 1, 1, 2]
    df = spark.createDataFrame([(1, i, float(m)) for i, m in enumerate(amounts)],
                               "store int, seq long, money double")
    tumbling = tumbling_count_window(df, ["store"], "seq", "money", 3, rows_per_chunk=2)
    assert [r.money for r in tumbling.orderBy("window_no").collect()] == [5, 7, 5]
    sliding = sliding_count_window(df, ["store"], "seq", "money", 3, 2, rows_per_chunk=2)
    assert [r.money for r in sliding.orderBy("r").collect()] == [3, 5, 7, 5, 4]
    panes = count_or_timeout_panes(df, ["store"], "seq", 3, rows_per_chunk=4)
    reasons = [(r.pane, r.reason) for r in panes.orderBy("seq").collect()]
    assert reasons == [(1, "count")] * 3 + [(2, "count")] * 3 + [(3, "count")] * 3 + \
        [(4, "timeout")] * 2
    numbered = number_rows(df, ["store"], ["seq"], "rn", key_count="n", rows_per_chunk=3)
    assert {(r.rn, r.n) for r in numbered.collect()} == {(i + 1, 11) for i in range(11)}


def test_window_apply_sees_whole_windows(spark):
    rows = [(k, w, i) for k in ("a", "b", None) for w in (0, 1) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, w int, i int").repartition(5)
    out = window_apply(df, ["k", "w"], lambda key, g: {"k": key[0], "w": key[1], "n": len(g),
                                                       "s": int(g["i"].sum())},
                       "k string, w int, n long, s long", partitions=3)
    got = sorted(((r.k or ""), r.w, r.n, r.s) for r in out.collect())
    assert got == sorted(((k or ""), w, 50, 1225) for k in ("a", "b", None) for w in (0, 1))


def test_window_apply_joins_the_pieces_of_long_windows(spark):
    rows = [(k, i) for k, size in (("a", 95), ("b", 1), (None, 40), ("d", 10), ("e", 5)) for i in range(size)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        out = window_apply(spark.createDataFrame(rows, "k string, i int"), ["k"], lambda key, g: {
            "k": key[0], "n": len(g), "s": int(g["i"].sum())}, "k string, n long, s long", partitions=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.k, r.n, r.s) for r in out} == {(k, n, n * (n - 1) // 2) for k, n in (("a", 95), ("b", 1), (None, 40), ("d", 10), ("e", 5))}
    assert len(out) == 5


def test_window_apply_whole_windows_form(spark):
    import pandas as pd

    rows = [(k, w, i) for k in ("a", "b") for w in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, w int, i int").repartition(4)

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby(["k", "w"]).agg(n=("i", "size"), s=("i", "sum")).reset_index()

    out = window_apply(df, ["k", "w"], sums, "k string, w int, n long, s long", partitions=2,
                       whole_windows=True)
    assert sorted((r.k, r.w, r.n, r.s) for r in out.collect()) == \
        sorted((k, w, 40, 780) for k in ("a", "b") for w in range(3))


def test_crowded_sessions_are_added_up_before_they_are_ordered(spark, monkeypatch):
    # Made-up times of one busy key: three bursts, two of them exactly a gap apart, some before 1970.
    times = [*range(-900, 100), *range(1099, 2099), *range(5000, 6000)]
    rows = spark.createDataFrame([("hot", t, 1.5) for t in times], "k string, t long, v double")

    def too_many(*_):
        raise AssertionError("the key's rows were put in order one by one")

    monkeypatch.setattr("ripple.operators.ordered.balanced_chunks", too_many)
    found = session_sums(rows, ["k"], "t", 1000, {"v": F.col("v"), "n": F.lit(1)}, rows_per_chunk=50)
    bounds = found.select(F.unix_millis("session_start"), F.unix_millis("session_end"), "v", "n")
    assert sorted(map(tuple, bounds.collect())) == [(-900, 3098, 3000.0, 2000), (5000, 6999, 1500.0, 1000)]
