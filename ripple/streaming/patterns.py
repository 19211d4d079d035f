"""Pattern matching over the live event stream, each match reported once.

Events are matched in event-time order, but arrive slightly out of it. An event is
settled once no event still to come can be placed before it; a match is
reported in the batch that settles its last event, and can't change any more.

The next batch takes over only the events that an unfinished match may need: those
within the time bound of the settled end, and the first two events of each match
that has waited longer for its last one. Unfinished matches share these events
instead of keeping copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.patterns import next_row_and_matching, next_then_followed_by, one_or_more_within
from ripple.session import new_work_dir, stage_table
from ripple.streaming.jobs import seeded_watermark, source
from ripple.streaming.runner import for_each_batch
from ripple.streaming.state import Carried, CarriedMax, read_batches, write_batch

EVENT = "event_id bigint, source_id int, name string, score double, time_ms bigint"
MATCH = "pattern string, source_id int, start_id bigint, middle_ids array<bigint>, end_id bigint"
KEYS, ORDER = ["source_id"], ["time_ms", "event_id"]


def stages() -> tuple[Column, Column, Column]:
    """An ``a`` event, one or more scoring at least 3, one scoring at least 5."""
    return F.col("name") == "a", F.col("score") >= 3, F.col("score") >= 5


def find_matches(events: DataFrame, within_ms: int) -> DataFrame:
    """All matches among ``events``, with the time of their last event (``end_time``)."""
    single = next_then_followed_by(events, KEYS, ORDER, "event_id", *stages())
    repeated = one_or_more_within(events, KEYS, "time_ms", "event_id", *stages(), within_ms=within_ms)
    both = single.select(F.lit("single").alias("pattern"), *KEYS, "start_id", F.array("middle_id").alias("middle_ids"),
                         "end_id").unionByName(repeated.select(F.lit("repeated").alias("pattern"), *KEYS, "start_id", "middle_ids", "end_id"))
    return both.join(events.select(F.col("event_id").alias("end_id"), F.col("time_ms").alias("end_time")), "end_id")


def still_needed(events: DataFrame, matches: DataFrame, settled: int, within_ms: int) -> DataFrame:
    """The events that a match ending after ``settled`` may hold.

    An older event that no longer starts a match loses its name: the events after it are gone.
    """
    start, middle, end = stages()
    scanned = next_row_and_matching(events.withColumn("_is_mid", F.coalesce(middle, F.lit(False))), KEYS, ORDER,
                                    ["event_id", "time_ms", "_is_mid"], "_next", end, ["event_id"], "_end")
    failed = F.coalesce((F.col("_next.time_ms") <= settled) & ~F.col("_next._is_mid"), F.lit(False))
    finished = matches.where((F.col("pattern") == "single") & (F.col("end_time") <= settled)).select(
        F.col("start_id").alias("event_id"))
    recent = F.col("time_ms") > settled - within_ms
    waiting = scanned.where(start & ~failed & ~recent).join(finished, "event_id", "left_anti").select(
        F.inline(F.array(F.struct("event_id", F.lit(True).alias("_starts")),
                         F.struct(F.col("_next.event_id").alias("event_id"), F.lit(False).alias("_starts")))))
    roles = waiting.where("event_id is not null").groupBy("event_id").agg(F.max("_starts").alias("_starts"))
    kept = events.join(roles, "event_id", "left").where(recent | F.col("_starts").isNotNull())
    return kept.select("event_id", "source_id", F.when(recent | F.col("_starts"), F.col("name")).alias("name"), "score", "time_ms")


def run_match_patterns(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None,
                       delay_ms: int = 2, within_ms: int = 10_000) -> DataFrame:
    """Match both patterns per source on the event stream; late events are dropped first."""
    work = work or new_work_dir(spark, "match_patterns")
    newest = CarriedMax(f"{work}/progress")
    unfinished = Carried(f"{work}/unfinished", EVENT)

    def settled_by(time_ms: int | None) -> int | None:
        # An event not later than this stays before every event that is still to come and not late.
        return None if time_ms is None else time_ms - delay_ms + 1

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = batch.select("event_id", F.col("source_id").cast("int"), "name", "score", "time_ms").persist()
        before = newest.before(session, batch_id)
        times = [t for t in (before, events.agg(F.max("time_ms")).first()[0]) if t is not None]
        now = max(times) if times else None
        newest.record(session, batch_id, now)
        if now is None:
            unfinished.leave(unfinished.before(session, batch_id), batch_id)
            return
        marked = seeded_watermark(events, "event_id", "time_ms", delay_ms, before)
        kept = marked.where(F.col("wm").isNull() | (F.col("time_ms") > F.col("wm"))).drop("wm")
        known = stage_table(unfinished.before(session, batch_id).unionByName(kept), "match_events")
        matches = find_matches(known, within_ms).persist()
        fresh = F.col("end_time") <= settled_by(now)
        if before is not None:
            fresh = fresh & (F.col("end_time") > settled_by(before))
        write_batch(matches.where(fresh).drop("end_time"), f"{work}/matches", batch_id)
        unfinished.leave(still_needed(known, matches, settled_by(now), within_ms), batch_id)
        matches.unpersist()
        events.unpersist()

    for_each_batch(source(spark, base, "match_events", folder), step, f"{work}/checkpoint")
    reported = read_batches(spark, f"{work}/matches", MATCH)
    rest = find_matches(unfinished.last(spark), within_ms)
    progress = read_batches(spark, f"{work}/progress", "max_value bigint")
    last = None if progress is None else progress.agg(F.max("max_value")).first()[0]
    if last is not None:  # the input has ended, so everything is settled
        rest = rest.where(F.col("end_time") > settled_by(last))
    rest = rest.select("pattern", "source_id", "start_id", "middle_ids", "end_id")
    return rest if reported is None else reported.drop("batch_id").unionByName(rest)
