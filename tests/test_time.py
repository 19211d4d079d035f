"""Times far from the present keep their windows."""

from pyspark.sql import functions as F

from ripple.functions.time import MAX_TS_MS, ms_to_ts


def test_times_beyond_year_9999_are_kept(spark):
    times = [0, 253402300800000, -62135596800001, MAX_TS_MS, -MAX_TS_MS, MAX_TS_MS + 1, None]
    rows = spark.createDataFrame([(t,) for t in times], "ms long")
    back = [r[0] for r in rows.select(F.unix_millis(ms_to_ts(F.col("ms")))).collect()]
    assert back == [*times[:5], None, None]
