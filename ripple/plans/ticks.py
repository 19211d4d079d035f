"""Watermark and late-data jobs over ``name:time_ms`` tick lines.

All ticks share one bounded-delay watermark: the largest event time seen
among earlier lines (``seq`` order, all names) minus the delay. A row's class
against its 5 s window follows from that watermark alone, so the same rule
serves the batch jobs here and the stream job in ``ripple.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.parse import parse_tick
from ripple.functions.time import ms_to_ts, window_start_ms
from ripple.operators.ordered import shared_watermark
from ripple.operators.windows import number_rows
from ripple.sources.tables import read_table

DELAY_MS = 3_000
WINDOW_MS = 5_000
LATENESS_MS = 2_000

TICK_PARSED_CTE = r"""
tick_fields AS (
  SELECT seq, line, string_split(line, ':') AS parts FROM tick_lines
),
tick_parsed AS (
  SELECT seq, parts[1] AS name,
         CASE WHEN regexp_full_match(trim(parts[2], ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(parts[2], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS time_ms,
         len(parts) AS nf
  FROM tick_fields
),
tick_valid AS (
  SELECT seq, name, time_ms FROM tick_parsed
  WHERE nf >= 2 AND name <> '' AND time_ms IS NOT NULL
),
tick_marked AS (
  SELECT *, max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - 3000 AS wm,
         time_ms - (((time_ms % 5000) + 5000) % 5000) AS window_start
  FROM tick_valid
),
tick_classed AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_start + 4999 THEN 'on_time'
                 WHEN wm < window_start + 4999 + 2000 THEN 'allowed'
                 ELSE 'too_late' END AS class
  FROM tick_marked
)
"""


def _with(body: str) -> str:
    return "WITH " + TICK_PARSED_CTE.strip() + "\n" + body


def valid_ticks(lines: DataFrame) -> DataFrame:
    """Parsed valid ticks: ``seq``, ``name``, ``time_ms``."""
    return parse_tick(lines).where(F.col("valid")).select("seq", "name", "time_ms")


def line_parse_drop_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Parse ``name:time_ms`` lines, dropping those that do not parse."""
    return valid_ticks(read_table(spark, base, "tick_lines"))


LINE_PARSE_DROP_INVALID_SQL = _with("SELECT seq, name, time_ms FROM tick_valid")


def with_class(marked: DataFrame, window_ms: int = WINDOW_MS,
               lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Add ``window_start`` (epoch ms) and ``class`` to rows carrying their watermark ``wm``.

    ``on_time`` when the watermark has not reached the window's last
    millisecond, ``allowed`` within the allowed lateness after it, else
    ``too_late``.
    """
    ws = window_start_ms(F.col("time_ms"), window_ms)
    last = ws + F.lit(window_ms - 1)
    cls = (F.when(F.col("wm").isNull() | (F.col("wm") < last), F.lit("on_time"))
           .when(F.col("wm") < last + F.lit(lateness_ms), F.lit("allowed"))
           .otherwise(F.lit("too_late")))
    return marked.withColumn("window_start", ws).withColumn("class", cls)


def classify(ticks: DataFrame, delay_ms: int = DELAY_MS, window_ms: int = WINDOW_MS,
             lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Add ``wm``, ``window_start`` (epoch ms) and ``class`` to ticks."""
    marked = shared_watermark(ticks, "seq", "time_ms", delay_ms)
    return with_class(marked, window_ms, lateness_ms)


def lateness_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each valid tick with the shared watermark it met and its lateness class."""
    ticks = valid_ticks(read_table(spark, base, "tick_lines"))
    return classify(ticks).select("seq", "name", "time_ms", "wm", "window_start", "class")


LATENESS_CLASSES_SQL = _with("SELECT seq, name, time_ms, wm, window_start, class FROM tick_classed")


def _times_in_seq_order(seq: str = "seq", value: str = "time_ms"):
    ordered = F.array_sort(F.collect_list(F.struct(F.col(seq), F.col(value))))
    return F.transform(ordered, lambda s: s[value])


def window_collect(spark: SparkSession, base: str) -> DataFrame:
    """Per name and 5 s window, the event times of its on-time ticks in arrival order."""
    classed = classify(valid_ticks(read_table(spark, base, "tick_lines")))
    kept = classed.where(F.col("class") == "on_time")
    grouped = kept.groupBy("name", "window_start").agg(
        F.count(F.lit(1)).alias("n"), _times_in_seq_order().alias("times"))
    return grouped.select(
        "name", ms_to_ts(F.col("window_start")).alias("window_start"),
        ms_to_ts(F.col("window_start") + WINDOW_MS).alias("window_end"), "n", "times")


WINDOW_COLLECT_SQL = _with("""
SELECT name, make_timestamp(window_start * 1000) AS window_start,
       make_timestamp((window_start + 5000) * 1000) AS window_end,
       count(*) AS n, list(time_ms ORDER BY seq) AS times
FROM tick_classed WHERE class = 'on_time'
GROUP BY name, window_start
""")


def lateness_firings(classed: DataFrame) -> DataFrame:
    """Window firings under allowed lateness.

    Firing 1 holds a window's on-time rows. Each allowed row then refires
    the window with the on-time rows plus the allowed rows up to it, in
    arrival order. All on-time rows of a window arrive before its first
    allowed row (the watermark never falls), so each firing's contents are
    the on-time list followed by a prefix of the allowed list.
    """
    keys = ["name", "window_start"]
    on_time = (classed.where(F.col("class") == "on_time").groupBy(*keys)
               .agg(_times_in_seq_order().alias("on_times")))
    allowed = classed.where(F.col("class") == "allowed").select(*keys, "seq", "time_ms")
    allowed = number_rows(allowed, keys, ["seq"], "k")
    allowed_lists = allowed.groupBy(*keys).agg(_times_in_seq_order().alias("allowed_times"))
    refires = (allowed.join(allowed_lists, keys)
               .join(on_time, keys, "left")
               .select(*keys, "k", F.col("seq").alias("trigger_seq"),
                       F.coalesce("on_times", F.array().cast("array<bigint>")).alias("on_times"),
                       "allowed_times"))
    refires = refires.select(
        *keys,
        (F.col("k") + F.when(F.size("on_times") > 0, 1).otherwise(0)).cast("int").alias("firing"),
        "trigger_seq",
        F.concat("on_times", F.slice("allowed_times", 1, F.col("k").cast("int"))).alias("times"))
    first = on_time.select(*keys, F.lit(1).alias("firing"),
                           F.lit(None).cast("bigint").alias("trigger_seq"),
                           F.col("on_times").alias("times"))
    fired = first.unionByName(refires)
    return fired.select("name", ms_to_ts(F.col("window_start")).alias("window_start"), "firing",
                        F.size("times").cast("bigint").alias("n"), "trigger_seq", "times")


def allowed_lateness_firings(spark: SparkSession, base: str) -> DataFrame:
    """Firings of 5 s windows per name with 2 s of allowed lateness."""
    return lateness_firings(classify(valid_ticks(read_table(spark, base, "tick_lines"))))


ALLOWED_LATENESS_FIRINGS_SQL = _with("""
, ont AS (
  SELECT name, window_start, list(time_ms ORDER BY seq) AS on_times
  FROM tick_classed WHERE class = 'on_time' GROUP BY name, window_start
), alw AS (
  SELECT name, window_start, seq, time_ms,
         row_number() OVER (PARTITION BY name, window_start ORDER BY seq) AS k
  FROM tick_classed WHERE class = 'allowed'
), alw_upto AS (
  SELECT a.name, a.window_start, a.seq, a.k,
         (SELECT list(b.time_ms ORDER BY b.seq) FROM alw b
          WHERE b.name = a.name AND b.window_start = a.window_start AND b.k <= a.k) AS upto
  FROM alw a
)
SELECT name, make_timestamp(window_start * 1000) AS window_start, 1 AS firing,
       CAST(len(on_times) AS BIGINT) AS n, CAST(NULL AS BIGINT) AS trigger_seq, on_times AS times
FROM ont
UNION ALL
SELECT a.name, make_timestamp(a.window_start * 1000) AS window_start,
       CAST(a.k + CASE WHEN o.on_times IS NULL THEN 0 ELSE 1 END AS INTEGER) AS firing,
       CAST(len(coalesce(o.on_times, [])) + a.k AS BIGINT) AS n, a.seq AS trigger_seq,
       list_concat(coalesce(o.on_times, []), a.upto) AS times
FROM alw_upto a LEFT JOIN ont o ON a.name = o.name AND a.window_start = o.window_start
""")


def late_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Ticks whose window expired past watermark and allowed lateness."""
    classed = classify(valid_ticks(read_table(spark, base, "tick_lines")))
    return (classed.where(F.col("class") == "too_late")
            .select("seq", "name", "time_ms", "wm", "window_start"))


LATE_SIDE_OUTPUT_SQL = _with("""
SELECT seq, name, time_ms, wm, window_start FROM tick_classed WHERE class = 'too_late'
""")


def stream_lateness_routing(spark: SparkSession, base: str) -> DataFrame:
    """Ticks read as a stream and routed to their window or to the late output."""
    from ripple.streaming.jobs import run_tick_routing

    return run_tick_routing(spark, base)


STREAM_LATENESS_ROUTING_SQL = _with("""
SELECT seq, name, time_ms, window_start,
       CASE WHEN class = 'too_late' THEN 'late' ELSE 'window' END AS route
FROM tick_classed
""")


def allowed_lateness_stream(spark: SparkSession, base: str) -> DataFrame:
    """Window firings and refirings emitted by a stream as ticks arrive."""
    from ripple.streaming.jobs import run_tick_firings

    return run_tick_firings(spark, base)
