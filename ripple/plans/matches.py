"""Late flags, as-of differences and pattern matches over scored match events.

Events arrive in ``event_id`` order with an event time ``time_ms`` that may
be out of order. Patterns run per ``source_id`` in event-time order after
dropping events that a 2 ms watermark marks late, or in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.ordered import Running, running, shared_watermark
from ripple.operators.patterns import next_then_followed_by, one_or_more_within, times_greedy
from ripple.session import stage_table
from ripple.sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_events")


def late_flags(events: DataFrame, delay_ms: int = 2) -> DataFrame:
    """Add ``wm`` (largest earlier time minus ``delay_ms``) and ``is_late``."""
    marked = shared_watermark(events, "event_id", "time_ms", delay_ms)
    return marked.withColumn("is_late", F.col("wm").isNotNull() & (F.col("time_ms") <= F.col("wm")))


def event_late_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each event with the watermark it met (re-emitted per event, 2 ms delay) and its late flag."""
    return late_flags(_events(spark, base).select("event_id", "source_id", "time_ms")).select(
        "event_id", "source_id", "time_ms", "wm", "is_late")


_FLAGS_CTE = """
flags AS (
  SELECT *, max(time_ms) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - 2 AS wm
  FROM match_events
), kept AS (
  SELECT event_id, source_id, name, score, time_ms FROM flags
  WHERE NOT (wm IS NOT NULL AND time_ms <= wm)
)
"""

EVENT_LATE_FLAGS_SQL = "WITH " + _FLAGS_CTE + """
SELECT event_id, source_id, time_ms, wm, (wm IS NOT NULL AND time_ms <= wm) AS is_late FROM flags
"""


def on_time_events(spark: SparkSession, base: str) -> DataFrame:
    """Events the 2 ms watermark does not mark late, written as a stage table."""
    kept = late_flags(_events(spark, base)).where(~F.col("is_late")).drop("wm", "is_late")
    return stage_table(kept, "on_time_match_events")


def asof_score_diff(spark: SparkSession, base: str, tolerance_ms: int = 10_000,
                    miss: float = -999.0) -> DataFrame:
    """For each ``b`` event, the score difference from the source's latest earlier ``a``.

    The ``a`` must be less than ``tolerance_ms`` older; otherwise ``diff``
    is ``miss``. An as-of join done as one ordered scan per source.
    """
    ab = _events(spark, base).where(F.col("name").isin("a", "b"))
    ab = ab.withColumn("_a", F.when(F.col("name") == "a",
                                    F.struct("event_id", "score", "time_ms")))
    scanned = running(ab, ["source_id"], ["time_ms", "event_id"],
                      [Running("_last_a", "last", "_a", False)])
    hit = (F.col("_last_a").isNotNull()
           & (F.col("time_ms") - F.col("_last_a.time_ms") < tolerance_ms))
    return scanned.where(F.col("name") == "b").select(
        "event_id", "source_id",
        F.when(hit, F.col("_last_a.event_id")).alias("a_event_id"),
        F.when(hit, F.abs(F.col("score") - F.col("_last_a.score")))
        .otherwise(F.lit(miss)).alias("diff"))


ASOF_SCORE_DIFF_SQL = """
WITH ab AS (
  SELECT * FROM match_events WHERE name IN ('a', 'b')
), scanned AS (
  SELECT *,
         last(CASE WHEN name = 'a' THEN event_id END IGNORE NULLS) OVER w AS a_id,
         last(CASE WHEN name = 'a' THEN score END IGNORE NULLS) OVER w AS a_score_raw,
         last(CASE WHEN name = 'a' THEN time_ms END IGNORE NULLS) OVER w AS a_time
  FROM ab
  WINDOW w AS (PARTITION BY source_id ORDER BY time_ms, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fixed AS (
  SELECT s.*, a.score AS a_score FROM scanned s LEFT JOIN match_events a ON a.event_id = s.a_id
)
SELECT event_id, source_id,
       CASE WHEN a_id IS NOT NULL AND time_ms - a_time < 10000 THEN a_id END AS a_event_id,
       CASE WHEN a_id IS NOT NULL AND time_ms - a_time < 10000 THEN abs(score - a_score)
            ELSE -999.0 END AS diff
FROM fixed WHERE name = 'b'
"""


def next_followed_by(spark: SparkSession, base: str) -> DataFrame:
    """Per source in event time: an ``a``, the very next event scoring >= 3, then the first >= 5."""
    events = on_time_events(spark, base)
    return next_then_followed_by(
        events, ["source_id"], ["time_ms", "event_id"], "event_id",
        start=F.col("name") == "a", middle=F.col("score") >= 3, end=F.col("score") >= 5)


PATTERN_NEXT_FOLLOWED_BY_SQL = "WITH " + _FLAGS_CTE + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY time_ms, event_id) AS rn FROM kept
), starts AS (
  SELECT s.source_id, s.event_id AS start_id, m.event_id AS middle_id, m.rn AS mrn
  FROM ordered s JOIN ordered m ON m.source_id = s.source_id AND m.rn = s.rn + 1
  WHERE s.name = 'a' AND m.score >= 3
)
SELECT st.source_id, st.start_id, st.middle_id,
       (SELECT e.event_id FROM ordered e
        WHERE e.source_id = st.source_id AND e.rn > st.mrn AND e.score >= 5
        ORDER BY e.rn LIMIT 1) AS end_id
FROM starts st
WHERE EXISTS (SELECT 1 FROM ordered e
              WHERE e.source_id = st.source_id AND e.rn > st.mrn AND e.score >= 5)
"""


def one_or_more(spark: SparkSession, base: str, within_ms: int = 10_000) -> DataFrame:
    """Per source: an ``a``, one or more events scoring >= 3, then one scoring >= 5, within 10 s."""
    events = on_time_events(spark, base)
    matches = one_or_more_within(
        events, ["source_id"], "time_ms", "event_id",
        start=F.col("name") == "a", middle=F.col("score") >= 3, end=F.col("score") >= 5,
        within_ms=within_ms)
    return matches.select("source_id", "start_id", "middle_ids", "end_id")


PATTERN_ONE_OR_MORE_SQL = "WITH " + _FLAGS_CTE + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY time_ms, event_id) AS rn FROM kept
), q AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY rn) AS qrn
  FROM ordered WHERE score >= 3
), qe AS (
  SELECT q.*,
         (SELECT e.event_id FROM ordered e WHERE e.source_id = q.source_id AND e.rn > q.rn
            AND e.score >= 5 ORDER BY e.rn LIMIT 1) AS end_id,
         (SELECT e.time_ms FROM ordered e WHERE e.source_id = q.source_id AND e.rn > q.rn
            AND e.score >= 5 ORDER BY e.rn LIMIT 1) AS end_time
  FROM q
), starts AS (
  SELECT s.source_id, s.event_id AS start_id, s.time_ms AS s_time, m1.qrn AS j1
  FROM ordered s JOIN q m1 ON m1.source_id = s.source_id AND m1.rn = s.rn + 1
  WHERE s.name = 'a'
)
SELECT st.source_id, st.start_id,
       (SELECT list(q2.event_id ORDER BY q2.qrn) FROM q q2
        WHERE q2.source_id = st.source_id AND q2.qrn BETWEEN st.j1 AND qe.qrn) AS middle_ids,
       qe.end_id
FROM starts st JOIN qe ON qe.source_id = st.source_id AND qe.qrn >= st.j1
WHERE qe.end_id IS NOT NULL AND qe.end_time - st.s_time < 10000
"""


def times_greedy_match(spark: SparkSession, base: str, max_repeat: int = 3) -> DataFrame:
    """Per source in arrival order: an ``a``, 1 to 3 greedy events scoring >= 3, then one >= 5.

    The first repetition is the very next event; further ones are the next
    events scoring >= 3. Greedy: the longest repetition followed by an end
    event wins, one match per start.
    """
    events = _events(spark, base)
    return times_greedy(events, ["source_id"], ["event_id"], "time_ms", "event_id",
                        start=F.col("name") == "a", middle=F.col("score") >= 3,
                        end=F.col("score") >= 5, max_repeat=max_repeat)


def patterns_stream(spark: SparkSession, base: str) -> DataFrame:
    """Both patterns above, matched on the live event stream: ``single`` and ``repeated``."""
    from ripple.streaming.patterns import run_match_patterns

    return run_match_patterns(spark, base)


PATTERNS_STREAM_SQL = f"""
SELECT 'single' AS pattern, source_id, start_id, [middle_id] AS middle_ids, end_id FROM ({PATTERN_NEXT_FOLLOWED_BY_SQL})
UNION ALL
SELECT 'repeated', source_id, start_id, middle_ids, end_id FROM ({PATTERN_ONE_OR_MORE_SQL})
"""
