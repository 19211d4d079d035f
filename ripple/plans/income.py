"""Store-income jobs over raw ``store:money[:time_ms]`` lines.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
``income_lines`` table, and returns a DataFrame. The parsing is shared
(``ripple.functions.parse.parse_income``); windows use event time
(``time_ms``) or processing time (``received_at``) as each job states.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.parse import parse_income, with_quarantine_reason
from ripple.functions.sums import exact_part, rest_part, whole
from ripple.functions.time import day_key, milli_text, ms_to_ts, second_text, window_start_ms
from ripple.operators.ordered import Running, change_log, running, shared_watermark
from ripple.operators.windows import (count_or_timeout_panes, session_sums,
                                      sliding_count_window, time_window_agg,
                                      tumbling_count_window, window_apply)
from ripple.session import new_work_dir
from ripple.sources.tables import read_table

# DuckDB text of the shared parse, as common table expressions over the
# ``income_lines`` view; used by the reference SQL of every job below.
INCOME_PARSED_CTE = r"""
income_fields AS (
  SELECT seq, line, received_at, string_split(line, ':') AS parts
  FROM income_lines
),
income_trimmed AS (
  SELECT seq, line, received_at, len(parts) AS nf,
         trim(parts[1], ' ' || chr(9) || chr(10) || chr(13)) AS f1,
         trim(parts[2], ' ' || chr(9) || chr(10) || chr(13)) AS f2,
         trim(parts[3], ' ' || chr(9) || chr(10) || chr(13)) AS f3
  FROM income_fields
),
income_typed AS (
  SELECT seq, line, received_at, nf,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS s,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f2 AS DOUBLE) END AS m,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS t
  FROM income_trimmed
),
income_parsed AS (
  SELECT seq, line, received_at, nf, s, m, t,
         (s IS NOT NULL AND m IS NOT NULL) AS valid,
         CASE WHEN s IS NOT NULL AND m IS NOT NULL THEN s ELSE 0 END AS store_id,
         CASE WHEN s IS NOT NULL AND m IS NOT NULL THEN m ELSE 0.0 END AS money,
         CASE WHEN s IS NOT NULL AND m IS NOT NULL THEN t END AS time_ms
  FROM income_typed
),
income_timed AS (
  SELECT * FROM income_parsed WHERE valid AND time_ms IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + INCOME_PARSED_CTE.strip() + "\n" + body


def income_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "income_lines")


def parsed_income(spark: SparkSession, base: str) -> DataFrame:
    return parse_income(income_lines(spark, base))


def timed_income(spark: SparkSession, base: str) -> DataFrame:
    """Valid records that carry an event time, with ``ts`` as a timestamp."""
    df = parsed_income(spark, base).where(F.col("valid") & F.col("has_time"))
    return df.withColumn("ts", ms_to_ts(F.col("time_ms")))


# --- parsing ---------------------------------------------------------------

def line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every line as a typed record with a validity flag; bad records become defaults."""
    return parsed_income(spark, base).select(
        "seq", "valid", "store_id", "money", "time_ms", "has_time")


LINE_PARSE_SQL = _with("""
SELECT seq, valid, store_id, money, time_ms, time_ms IS NOT NULL AS has_time
FROM income_parsed
""")


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into clean typed records and bad lines with a reason."""
    checked = with_quarantine_reason(lines)
    clean = checked.where(F.col("reason").isNull()).select(
        "seq", "store_id", "money", "time_ms", "received_at")
    bad = checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return clean, bad


def write_quarantine(lines: DataFrame, clean_path: str, bad_path: str) -> None:
    """Write clean records and quarantined lines to their own tables (overwrite)."""
    clean, bad = quarantine_split(lines)
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(bad_path)


def bad_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Validate lines for event-time ingest; return the quarantined lines with reasons.

    Clean records and the quarantine are written as two tables under the
    session's work folder; the result is the quarantine table read back.
    """
    out = new_work_dir(spark, "income_quarantine")
    write_quarantine(income_lines(spark, base), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


BAD_LINE_QUARANTINE_SQL = _with("""
SELECT seq, line,
       CASE WHEN coalesce(nf, 0) < 3 THEN 'missing_field'
            WHEN s IS NULL THEN 'bad_store'
            WHEN m IS NULL THEN 'bad_money'
            WHEN t IS NULL THEN 'bad_time' END AS reason
FROM income_parsed
WHERE coalesce(nf, 0) < 3 OR s IS NULL OR m IS NULL OR t IS NULL
""")


def range_filter(spark: SparkSession, base: str) -> DataFrame:
    """Valid records with a time, a non-zero store and 5 < money <= 100."""
    df = parsed_income(spark, base)
    cond = (F.col("valid") & (F.col("store_id") != 0) & (F.col("money") > 5)
            & (F.col("money") <= 100) & F.col("has_time"))
    return df.where(cond).select("seq", "store_id", "money", "time_ms")


RANGE_FILTER_SQL = _with("""
SELECT seq, store_id, money, time_ms FROM income_parsed
WHERE valid AND store_id <> 0 AND money > 5 AND money <= 100 AND time_ms IS NOT NULL
""")


def epoch_formats(spark: SparkSession, base: str) -> DataFrame:
    """Each timed record's epoch time as a day key and as second and millisecond text."""
    df = parsed_income(spark, base).where(F.col("valid") & F.col("has_time"))
    t = F.col("time_ms")
    return df.select("seq", "time_ms", day_key(t).alias("dt"), second_text(t).alias("ts_text"),
                     milli_text(t).alias("ts_ms_text"))


EPOCH_FORMATS_SQL = _with("""
SELECT seq, time_ms,
       strftime(make_timestamp(time_ms * 1000), '%Y%m%d') AS dt,
       strftime(make_timestamp(time_ms * 1000), '%Y-%m-%d %H:%M:%S') AS ts_text,
       strftime(make_timestamp(time_ms * 1000), '%Y-%m-%d %H:%M:%S') || ':' ||
         lpad(CAST(((time_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0') AS ts_ms_text
FROM income_timed
""")


# --- time windows ----------------------------------------------------------

def tumbling_sum_over_threshold(spark: SparkSession, base: str,
                                threshold: float = 5.0) -> DataFrame:
    """Processing-time 10 s windows per store whose income exceeds ``threshold``, as a batch.

    Bad lines count as store 0 with money 0.0, as the default-record parser
    makes them; the line's own time is ignored.
    """
    return over_threshold(parsed_income(spark, base), threshold)


def tumbling_sum_over_threshold_stream(spark: SparkSession, base: str) -> DataFrame:
    """The same windows computed by a stream over the line table; the passing windows."""
    from ripple.streaming.jobs import run_over_threshold_stream

    return run_over_threshold_stream(spark, base)


def over_threshold(parsed: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Window sums on ``received_at`` over a batch table, kept when above ``threshold``."""
    sums = time_window_agg(parsed, ["store_id"], "received_at", "10 seconds",
                           [F.sum("money").alias("money")])
    return sums.where(F.col("money") > threshold)


TUMBLING_SUM_OVER_THRESHOLD_SQL = _with("""
SELECT store_id,
       make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 10000) * 1000) AS window_end,
       sum(money) AS money
FROM (SELECT store_id, money,
             (epoch_us(received_at) // 10000000) * 10000 AS w FROM income_parsed)
GROUP BY store_id, w
HAVING sum(money) > 5
""")


def tumbling_sum(spark: SparkSession, base: str) -> DataFrame:
    """Income per store over 10 s event-time windows, late rows included."""
    return time_window_agg(timed_income(spark, base), ["store_id"], "ts", "10 seconds",
                           [F.sum("money").alias("money"), F.count(F.lit(1)).alias("n")])


TUMBLING_SUM_SQL = _with("""
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 10000) * 1000) AS window_end, sum(money) AS money, count(*) AS n
FROM (SELECT store_id, money, time_ms - (((time_ms % 10000) + 10000) % 10000) AS w
      FROM income_timed)
GROUP BY store_id, w
""")


def sliding_sum(spark: SparkSession, base: str) -> DataFrame:
    """Income per store over 10 s event-time windows starting every 5 s."""
    return time_window_agg(timed_income(spark, base), ["store_id"], "ts", "10 seconds",
                           [F.sum("money").alias("money"), F.count(F.lit(1)).alias("n")],
                           slide="5 seconds")


SLIDING_SUM_SQL = _with("""
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 10000) * 1000) AS window_end, sum(money) AS money, count(*) AS n
FROM (SELECT store_id, money, time_ms - (((time_ms % 5000) + 5000) % 5000) AS w FROM income_timed
      UNION ALL
      SELECT store_id, money, time_ms - (((time_ms % 5000) + 5000) % 5000) - 5000 AS w
      FROM income_timed)
GROUP BY store_id, w
""")


def session_sum(spark: SparkSession, base: str, gap_ms: int = 10_000) -> DataFrame:
    """Income per store and event-time session ending after a 10 s gap."""
    return session_sums(timed_income(spark, base), ["store_id"], "time_ms", gap_ms,
                        {"money": F.col("money"), "n": F.lit(1)})


SESSION_SUM_SQL = _with("""
, gaps AS (
  SELECT store_id, seq, time_ms, money,
         CASE WHEN lag(time_ms) OVER w IS NULL OR time_ms - lag(time_ms) OVER w > 10000
              THEN 1 ELSE 0 END AS starts
  FROM income_timed WINDOW w AS (PARTITION BY store_id ORDER BY time_ms, seq)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY store_id ORDER BY time_ms, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps
)
SELECT store_id, make_timestamp(min(time_ms) * 1000) AS session_start,
       make_timestamp((max(time_ms) + 10000) * 1000) AS session_end,
       sum(money) AS money, count(*) AS n
FROM numbered GROUP BY store_id, sid
""")


def event_time_max(spark: SparkSession, base: str) -> DataFrame:
    """Largest amount per store and 5 s event-time window; the time of the first-arrived row."""
    return time_window_agg(
        timed_income(spark, base), ["store_id"], "ts", "5 seconds",
        [F.max("money").alias("money"), F.min_by("time_ms", "seq").alias("time_ms"),
         F.min("seq").alias("first_seq")])


EVENT_TIME_MAX_SQL = _with("""
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 5000) * 1000) AS window_end, max(money) AS money,
       arg_min(time_ms, seq) AS time_ms, min(seq) AS first_seq
FROM (SELECT *, time_ms - (((time_ms % 5000) + 5000) % 5000) AS w FROM income_timed)
GROUP BY store_id, w
""")


def processing_time_max(spark: SparkSession, base: str) -> DataFrame:
    """Largest amount per store and 5 s window of arrival time."""
    df = parsed_income(spark, base).where(F.col("valid"))
    return time_window_agg(df, ["store_id"], "received_at", "5 seconds",
                           [F.max("money").alias("money"), F.count(F.lit(1)).alias("n")])


PROCESSING_TIME_MAX_SQL = _with("""
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 5000) * 1000) AS window_end, max(money) AS money, count(*) AS n
FROM (SELECT store_id, money, (epoch_us(received_at) // 5000000) * 5000 AS w
      FROM income_parsed WHERE valid)
GROUP BY store_id, w
""")


def hourly_report(timed: DataFrame) -> DataFrame:
    """Per store and hour of event time: rows, income, refunds, maximum and late arrivals."""
    hour_start = ms_to_ts(window_start_ms(F.col("time_ms"), 3_600_000))
    df = timed.withColumn("hour_start", hour_start)
    late = F.col("received_at") >= F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    return df.groupBy("store_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("money").alias("money"),
        F.count(F.when(F.col("money") < 0, 1)).alias("refunds"),
        F.max("money").alias("max_money"), F.count(F.when(late, 1)).alias("late_rows"))


def write_hourly_report(report: DataFrame, path: str) -> None:
    """Write the report partitioned by date and hour.

    Dynamic partition overwrite replaces exactly the hours present in
    ``report``; other hours already at ``path`` stay as they are.
    """
    spark = report.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (report.withColumn("date", F.date_format("hour_start", "yyyy-MM-dd"))
         .withColumn("hour", F.hour("hour_start"))
         .repartition("date", "hour")
         .write.mode("overwrite").partitionBy("date", "hour").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def hourly_store_report(spark: SparkSession, base: str) -> DataFrame:
    """Hourly report per store, written as a table partitioned by hour and read back."""
    path = new_work_dir(spark, "income_hourly_report")
    write_hourly_report(hourly_report(timed_income(spark, base)), path)
    return spark.read.parquet(path).select(
        "store_id", "hour_start", "n", "money", "refunds", "max_money", "late_rows")


HOURLY_STORE_REPORT_SQL = _with("""
SELECT store_id, make_timestamp(h * 1000) AS hour_start, count(*) AS n, sum(money) AS money,
       count(*) FILTER (WHERE money < 0) AS refunds, max(money) AS max_money,
       count(*) FILTER (WHERE epoch_us(received_at) >= (h + 3600000) * 1000) AS late_rows
FROM (SELECT *, time_ms - (((time_ms % 3600000) + 3600000) % 3600000) AS h FROM income_timed)
GROUP BY store_id, h
""")


# --- count windows ---------------------------------------------------------

def count_window_sum(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """Sum of each store's consecutive runs of three records in arrival order."""
    df = parsed_income(spark, base).select("seq", "store_id", "money")
    return tumbling_count_window(df, ["store_id"], "seq", "money", size)


COUNT_WINDOW_SUM_SQL = _with("""
SELECT store_id, CAST(wn AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(money) AS money
FROM (SELECT store_id, seq, money,
             (row_number() OVER (PARTITION BY store_id ORDER BY seq) - 1) // 3 + 1 AS wn
      FROM income_parsed)
GROUP BY store_id, wn HAVING count(*) = 3
""")


def sliding_count_window_sum(spark: SparkSession, base: str, size: int = 3,
                             slide: int = 2) -> DataFrame:
    """On every second record of a store, the sum of its last three amounts."""
    df = parsed_income(spark, base).select("seq", "store_id", "money")
    return sliding_count_window(df, ["store_id"], "seq", "money", size, slide)


SLIDING_COUNT_WINDOW_SUM_SQL = _with("""
, numbered AS (
  SELECT store_id, seq, money, row_number() OVER (PARTITION BY store_id ORDER BY seq) AS r,
         sum(money) OVER (PARTITION BY store_id ORDER BY seq
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         count(*) OVER (PARTITION BY store_id ORDER BY seq
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
  FROM income_parsed
)
SELECT store_id, r, seq AS last_seq, CAST(c3 AS INTEGER) AS n, s3 AS money
FROM numbered WHERE r % 2 = 0
""")


def count_or_timeout(spark: SparkSession, base: str, max_count: int = 3) -> DataFrame:
    """Records of each store's 10 s event-time window cut into panes of three."""
    df = timed_income(spark, base).withColumn(
        "window_start", ms_to_ts(window_start_ms(F.col("time_ms"), 10_000)))
    panes = count_or_timeout_panes(df, ["store_id", "window_start"], "seq", max_count)
    return panes.select("seq", "store_id", "window_start", "pane", "reason", "money")


COUNT_OR_TIMEOUT_PANES_SQL = _with("""
, numbered AS (
  SELECT seq, store_id, money, w,
         row_number() OVER (PARTITION BY store_id, w ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY store_id, w) AS total
  FROM (SELECT *, time_ms - (((time_ms % 10000) + 10000) % 10000) AS w FROM income_timed)
)
SELECT seq, store_id, make_timestamp(w * 1000) AS window_start,
       CAST((rn - 1) // 3 + 1 AS INTEGER) AS pane,
       CASE WHEN ((rn - 1) // 3 + 1) * 3 <= total THEN 'count' ELSE 'timeout' END AS reason,
       money
FROM numbered
""")


# --- watermark and lateness ------------------------------------------------

def ascending_violations(spark: SparkSession, base: str) -> DataFrame:
    """Timed records whose time is below the largest earlier time (zero-delay watermark)."""
    df = parsed_income(spark, base).where(F.col("valid") & F.col("has_time")).select(
        "seq", "store_id", "time_ms")
    scanned = running(df, [], ["seq"], [Running("max_before", "max", "time_ms", False)])
    return (scanned.where(F.col("time_ms") < F.col("max_before"))
            .select("seq", "store_id", "time_ms", "max_before",
                    (F.col("max_before") - F.col("time_ms")).alias("behind_ms")))


ASCENDING_VIOLATIONS_SQL = _with("""
, scanned AS (
  SELECT seq, store_id, time_ms,
         max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_before
  FROM income_timed
)
SELECT seq, store_id, time_ms, max_before, max_before - time_ms AS behind_ms
FROM scanned WHERE time_ms < max_before
""")


def classify_window_lateness(timed: DataFrame, delay_ms: int = 3_000,
                             size_ms: int = 10_000) -> DataFrame:
    """Mark rows that a ``delay_ms`` watermark drops as late for their window.

    ``wm`` is the largest earlier time (all stores) minus the delay; a row is
    late when ``wm >= window_start + size - 1``.
    """
    marked = shared_watermark(timed, "seq", "time_ms", delay_ms)
    wstart = window_start_ms(F.col("time_ms"), size_ms)
    late = F.col("wm").isNotNull() & (F.col("wm") >= wstart + F.lit(size_ms - 1))
    return marked.withColumn("window_start_ms", wstart).withColumn("is_late", late)


def late_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per store and 10 s window: what a 3 s watermark reported, what came late, the total."""
    timed = timed_income(spark, base).select("seq", "store_id", "money", "time_ms")
    marked = classify_window_lateness(timed)
    late = F.col("is_late")
    return marked.groupBy("store_id", "window_start_ms").agg(
        F.coalesce(F.sum(F.when(~late, F.col("money"))), F.lit(0.0)).alias("reported"),
        F.coalesce(F.sum(F.when(late, F.col("money"))), F.lit(0.0)).alias("late_money"),
        F.sum("money").alias("total"),
        F.count(F.when(late, 1)).alias("late_rows"),
    ).select("store_id", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
             "reported", "late_money", "total", "late_rows")


_WM_CTE = """
, marked AS (
  SELECT seq, store_id, money, time_ms,
         time_ms - (((time_ms % 10000) + 10000) % 10000) AS w,
         max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 3000 AS wm
  FROM income_timed
), classed AS (
  SELECT *, (wm IS NOT NULL AND wm >= w + 9999) AS is_late FROM marked
)
"""

LATE_RECONCILIATION_SQL = _with(_WM_CTE + """
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       coalesce(sum(money) FILTER (WHERE NOT is_late), 0.0) AS reported,
       coalesce(sum(money) FILTER (WHERE is_late), 0.0) AS late_money,
       sum(money) AS total, count(*) FILTER (WHERE is_late) AS late_rows
FROM classed GROUP BY store_id, w
""")


STREAM_WINDOW_TOTALS_SQL = _with(_WM_CTE + """
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 10000) * 1000) AS window_end, sum(money) AS money, count(*) AS n
FROM classed WHERE NOT is_late GROUP BY store_id, w
""")


# --- user window function --------------------------------------------------

def median_of_windows(records: pd.DataFrame) -> pd.DataFrame:
    """User window function over several complete store windows at once."""
    grouped = records.groupby(["store_id", "window_start_ms"], sort=False)
    out = grouped.agg(n=("money", "size"), median_money=("money", "median"),
                      first_seq=("seq", "min"), last_seq=("seq", "max")).reset_index()
    return out


def window_median(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """A user function receives each store's full 10 s window and returns the median amount.

    Only the key, the window and the two needed fields travel to Python.
    """
    timed = timed_income(spark, base).select(
        "store_id", "seq", "money",
        window_start_ms(F.col("time_ms"), size_ms).alias("window_start_ms"))
    schema = ("store_id int, window_start_ms bigint, n bigint, median_money double, "
              "first_seq bigint, last_seq bigint")
    out = window_apply(timed, ["store_id", "window_start_ms"], median_of_windows, schema,
                       whole_windows=True)
    return out.select("store_id", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
                      ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                      "n", "median_money", "first_seq", "last_seq")


WINDOW_MEDIAN_SQL = _with("""
SELECT store_id, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 10000) * 1000) AS window_end, count(*) AS n,
       median(money) AS median_money, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, time_ms - (((time_ms % 10000) + 10000) % 10000) AS w FROM income_timed)
GROUP BY store_id, w
""")


def resumable_store_totals(spark: SparkSession, base: str) -> DataFrame:
    """Income per store totalled by a stream that can stop and resume without double counting."""
    from ripple.streaming.jobs import run_resumable_totals

    return run_resumable_totals(spark, base)


RESUMABLE_STORE_TOTALS_SQL = _with("""
SELECT store_id, sum(money) AS money, count(*) AS n FROM income_parsed WHERE valid GROUP BY store_id
""")


def stream_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-store 10 s window totals from the line stream, each window emitted once when final."""
    from ripple.streaming.jobs import run_income_window_totals

    return run_income_window_totals(spark, base)


def count_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    """Store income from the line stream per run of 3 lines, per sliding run, and per run cut off after 10 s.

    ``kind`` says which; ``last_seq`` is the line that closed the window, or its last one.
    """
    from ripple.streaming.counting import run_income_count_windows

    return run_income_count_windows(spark, base)


COUNT_WINDOWS_STREAM_SQL = _with("""
, placed AS (
  SELECT seq, store_id, money, time_bucket(INTERVAL 10 seconds, received_at) AS period FROM income_parsed
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY seq) AS rn,
         row_number() OVER (PARTITION BY store_id, period ORDER BY seq) AS prn
  FROM placed
), slides AS (
  SELECT seq, store_id, rn, count(*) OVER w AS n, sum(money) OVER w AS money
  FROM numbered WINDOW w AS (PARTITION BY store_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT 'tumbling' AS kind, max(seq) AS last_seq, store_id, count(*) AS n, sum(money) AS money
FROM numbered GROUP BY store_id, (rn - 1) // 3 HAVING count(*) = 3
UNION ALL
SELECT 'sliding', seq, store_id, n, money FROM slides WHERE rn % 2 = 0
UNION ALL
SELECT 'timed', max(seq), store_id, count(*), sum(money) FROM numbered GROUP BY store_id, period, (prn - 1) // 3
""")


def store_total_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per-store running income as a retract stream: retract the old total, add the new one.

    Every valid line updates its store's total; consumers of an updating
    result (a keyed table, a dashboard) apply the retraction before the new
    value, ordered by ``(seq, change)``. Totals are summed exactly, so a
    retraction equals the total that was emitted before it.
    """
    df = parsed_income(spark, base).where(F.col("valid")).select(
        "seq", "store_id", exact_part(F.col("money")).alias("exact"), rest_part(F.col("money")).alias("rest"))
    changes = change_log(df, ["store_id"], ["seq"], ["exact", "rest"])
    return changes.select("seq", "change", "is_add", "store_id", whole(F.col("exact"), F.col("rest")).alias("total"))


STORE_TOTAL_CHANGES_SQL = _with("""
, totals AS (
  SELECT seq, store_id, money,
         sum(money) OVER (PARTITION BY store_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_total,
         row_number() OVER (PARTITION BY store_id ORDER BY seq) AS rn
  FROM income_parsed WHERE valid
)
SELECT seq, 0 AS change, false AS is_add, store_id, new_total - money AS total
FROM totals WHERE rn > 1
UNION ALL
SELECT seq, 1 AS change, true AS is_add, store_id, new_total AS total FROM totals
""")
