"""Stream jobs over the line and message tables.

Each job reads its table's files as a stream, so the same code runs on a
folder that receives new files over time; its checkpoint records which
files were consumed and the operator state. Every ``run_*`` function runs
the stream over what is present (``availableNow``) and returns its sink read
back. Called again with the same ``work`` folder it resumes: only new files
are read, and nothing is counted twice.

Micro-batches follow the order in which files arrive; jobs that depend on
arrival order assume a later file holds later ``seq`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.parse import parse_income, parse_tick
from ripple.functions.sums import PARTS, exact_part, rest_part, whole
from ripple.functions.text import word_tokens
from ripple.functions.time import ms_to_ts, window_start_ms
from ripple.operators.ordered import Running, running
from ripple.session import new_work_dir
from ripple.sources.tables import read_table, stream_files, stream_table
from ripple.streaming.runner import append_files, for_each_batch
from ripple.streaming.state import (Carried, CarriedMax, read_batches, read_upsert_log,
                                    write_batch)


def source(spark: SparkSession, base: str, table: str, folder: str | None) -> DataFrame:
    """The stream of ``table``: its file in ``base``, or every file of ``folder``."""
    if folder is None:
        return stream_table(spark, base, table)
    schema = read_table(spark, base, table).schema
    return stream_files(spark, folder, schema, max_files_per_trigger=1)


def _upsert_log_sink(root: str, keys: list[str]):
    """A ``foreachBatch`` function writing each batch's changed rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
    return write


# --- enrichment ------------------------------------------------------------

def enrich_stream(events: DataFrame, students: DataFrame) -> DataFrame:
    """Stream-static enrichment: each micro-batch joins the complete student table."""
    from ripple.plans.kv import enrich, kept_kv

    return enrich(kept_kv(events), students)


def run_enrich_stream(spark: SparkSession, base: str, work: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """Enrich the ``kv_lines`` stream with students and return the sink's content."""
    from ripple.plans.kv import students_dim

    work = work or new_work_dir(spark, "kv_student_enrich")
    out = enrich_stream(source(spark, base, "kv_lines", folder), students_dim(spark, base))
    append_files(out, f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(out.schema).parquet(f"{work}/out")


# --- running aggregates with an upsert sink --------------------------------

def run_word_count_stream(spark: SparkSession, base: str, work: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Running counts of word tokens over a line stream; the final count per word.

    The counts live in the stream's state; each micro-batch emits the words
    whose total changed (update mode) into an upsert log keyed by batch id.
    """
    work = work or new_work_dir(spark, "stream_word_count")
    lines = source(spark, base, "text_lines", folder)
    counts = (lines.select(F.explode(word_tokens(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    for_each_batch(counts, _upsert_log_sink(f"{work}/log", ["word"]), f"{work}/checkpoint",
                   output_mode="update")
    return read_upsert_log(spark, f"{work}/log", ["word"]).select("word", "n")


def run_resumable_totals(spark: SparkSession, base: str, work: str | None = None,
                         folder: str | None = None) -> DataFrame:
    """Income per store totalled incrementally; stops and restarts never double count."""
    work = work or new_work_dir(spark, "income_store_totals")
    parsed = parse_income(source(spark, base, "income_lines", folder)).where(F.col("valid"))
    totals = parsed.groupBy("store_id").agg(F.sum("money").alias("money"),
                                             F.count(F.lit(1)).alias("n"))
    for_each_batch(totals, _upsert_log_sink(f"{work}/log", ["store_id"]), f"{work}/checkpoint",
                   output_mode="update")
    return read_upsert_log(spark, f"{work}/log", ["store_id"]).select("store_id", "money", "n")


def run_latest_by_id(spark: SparkSession, base: str, work: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Latest decoded message per id, merged as micro-batches arrive; the final table."""
    from ripple.plans.kafka import decode_messages, latest_by_id

    work = work or new_work_dir(spark, "kafka_latest_by_id")
    latest = latest_by_id(decode_messages(source(spark, base, "kafka_records", folder)))
    for_each_batch(latest, _upsert_log_sink(f"{work}/log", ["id"]), f"{work}/checkpoint",
                   output_mode="update")
    return read_upsert_log(spark, f"{work}/log", ["id"]).select(
        "id", "data", "time_ms", "topic", "partition", "offset")


# --- files partitioned by key ----------------------------------------------

def run_partitioned_files(spark: SparkSession, base: str, work: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Decoded messages into folders by topic and event date, each message once.

    A redelivered message is dropped by comparing the batch with what earlier
    batches wrote for the same topic and date, however long ago: no state
    expires, so no late first delivery is lost, and other dates are not read. Every batch
    writes folders of its own, which a replay replaces. Corrupt messages go to a
    quarantine table by the date on which the broker took them.
    """
    from ripple.plans.kafka import MESSAGE_KEY, decode_messages, event_date

    work = work or new_work_dir(spark, "kafka_partitioned_files")
    places = {
        "messages": (["id", "data", "time_ms", "status", "dt"], "status <> 'corrupt'", ["topic", "dt"]),
        "quarantine": (["key", "value", "dt"], "status = 'corrupt'", ["topic", "dt"]),
    }
    schemas = {}

    def place(batch: DataFrame, batch_id: int) -> None:
        taken = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit("__none__"))
        decoded = decode_messages(batch.dropDuplicates(MESSAGE_KEY)).withColumn(
            "dt", F.when(F.col("status") == "corrupt", taken).otherwise(event_date(F.col("time_ms"))))
        days = [row["dt"] for row in decoded.select("dt").distinct().collect()]
        for name, (columns, condition, folders) in places.items():
            rows = decoded.where(condition).select(*MESSAGE_KEY, *columns)
            earlier = read_batches(spark, f"{work}/{name}", schemas[name], before=batch_id)
            if earlier is not None:
                earlier = earlier.where(F.col("dt").isin(days))
                rows = rows.join(earlier.select(*{*MESSAGE_KEY, *folders}), [*{*MESSAGE_KEY, *folders}], "left_anti")
            (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "batch_id")
             .parquet(f"{work}/{name}"))

    records = source(spark, base, "kafka_records", folder)
    shape = decode_messages(records).withColumn("dt", F.lit(""))
    for name, (columns, _, _) in places.items():
        schemas[name] = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                  for f in shape.select(*MESSAGE_KEY, *columns).schema)
    for_each_batch(records, place, f"{work}/checkpoint")
    out = read_batches(spark, f"{work}/messages", schemas["messages"])
    if out is None:
        out = spark.createDataFrame([], schemas["messages"])
    return out.select("topic", "partition", "offset", "id", "data", "time_ms", "dt")


# --- SQL over a stream -----------------------------------------------------

def run_student_sql_stream(spark: SparkSession, base: str, work: str | None = None,
                           folder: str | None = None,
                           view: str = "student_stream") -> DataFrame:
    """SQL over students read as a stream, emitted as an append and a retract stream.

    The query result is insert-only, so the retract stream carries each row
    once with ``is_add`` true. Returns the retract stream's sink.
    """
    from ripple.plans.students import AGE_22_QUERY, register_students, retract_flags

    work = work or new_work_dir(spark, "student_stream_sql")
    register_students(source(spark, base, "students", folder), view)
    result = spark.sql(AGE_22_QUERY.format(view=view))
    append_files(result, f"{work}/append", f"{work}/checkpoint_append")
    append_files(retract_flags(result), f"{work}/retract", f"{work}/checkpoint_retract")
    return spark.read.parquet(f"{work}/retract").select("is_add", "id", "name", "gender", "age")


# --- a watermark shared by all keys, carried across micro-batches ----------

def seeded_watermark(batch: DataFrame, seq: str, time_col: str, delay_ms: int,
                     carried) -> DataFrame:
    """``wm``: largest ``time_col`` among earlier rows (this batch and ``carried``) minus delay."""
    scanned = running(batch, [], [seq], [Running("_maxb", "max", time_col, False)])
    prev = F.col("_maxb") if carried is None else F.greatest(F.col("_maxb"), F.lit(carried))
    return scanned.withColumn("wm", prev - F.lit(delay_ms)).drop("_maxb")


def reached(time: Column, newest: int | None, delay: int) -> Column:
    """Whether the watermark, ``delay`` behind the newest time, has passed ``time``."""
    return F.lit(False) if newest is None else time <= F.lit(newest - delay)


def emitted_and(spark: SparkSession, path: str, shape: str, rest: DataFrame) -> DataFrame:
    """What the batches emitted, and the ``rest`` that the end of the input makes final."""
    emitted = read_batches(spark, path, shape)
    return rest if emitted is None else emitted.drop("batch_id").unionByName(rest)


def run_tick_routing(spark: SparkSession, base: str, work: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Route each tick to its window or to the late output, the same across batches.

    Each micro-batch classifies its rows against the largest event time of
    all earlier batches (kept per batch id) and of earlier rows in the batch,
    then writes window rows and late rows to their own sinks under its batch
    id, so a replayed batch overwrites its own output.
    """
    from ripple.plans.ticks import DELAY_MS, LATENESS_MS, WINDOW_MS

    work = work or new_work_dir(spark, "tick_routing")
    carried_max = CarriedMax(f"{work}/progress")

    def route(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ticks = parse_tick(batch).where(F.col("valid")).select("seq", "name", "time_ms")
        ticks = ticks.persist()
        carried = carried_max.before(session, batch_id)
        marked = seeded_watermark(ticks, "seq", "time_ms", DELAY_MS, carried)
        ws = window_start_ms(F.col("time_ms"), WINDOW_MS)
        too_late = F.col("wm").isNotNull() & (F.col("wm") >= ws + F.lit(WINDOW_MS - 1 + LATENESS_MS))
        routed = marked.select("seq", "name", "time_ms", ws.alias("window_start"),
                               F.when(too_late, "late").otherwise("window").alias("route"))
        routed = routed.persist()
        write_batch(routed.where(F.col("route") == "window"), f"{work}/window", batch_id)
        write_batch(routed.where(F.col("route") == "late"), f"{work}/late", batch_id)
        carried_max.record(session, batch_id, carried, ticks.agg(F.max("time_ms")).first()[0])
        routed.unpersist()
        ticks.unpersist()

    for_each_batch(source(spark, base, "tick_lines", folder), route, f"{work}/checkpoint")
    schema = "seq bigint, name string, time_ms bigint, window_start bigint, route string"
    parts = [read_batches(spark, f"{work}/{name}", schema) for name in ("window", "late")]
    parts = [p for p in parts if p is not None]
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("seq", "name", "time_ms", "window_start", "route")


def run_income_window_totals(spark: SparkSession, base: str, work: str | None = None,
                             folder: str | None = None, delay_ms: int = 3_000,
                             size_ms: int = 10_000) -> DataFrame:
    """Per-store 10 s event-time totals, each window emitted once when final.

    Every micro-batch drops rows that the carried watermark makes late, adds the
    others to the windows that the batch before left open, and appends the
    windows whose end the watermark has passed. Only the sums of open windows
    go on to the next batch. When the input ends, they are emitted too.
    """
    work = work or new_work_dir(spark, "income_window_totals")
    carried_max = CarriedMax(f"{work}/progress")
    sums = "store_id int, window_start_ms bigint, money double, n bigint"
    open_windows = Carried(f"{work}/open", sums)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = parse_income(batch).where(F.col("valid") & F.col("has_time")).select(
            "seq", "store_id", "money", "time_ms").persist()
        carried = carried_max.before(session, batch_id)
        newest = carried_max.record(session, batch_id, carried, rows.agg(F.max("time_ms")).first()[0])
        marked = seeded_watermark(rows, "seq", "time_ms", delay_ms, carried)
        ws = window_start_ms(F.col("time_ms"), size_ms)
        late = F.col("wm").isNotNull() & (F.col("wm") >= ws + F.lit(size_ms - 1))
        kept = marked.where(~late).select("store_id", ws.alias("window_start_ms"), "money", F.lit(1).cast("bigint").alias("n"))
        totals = open_windows.before(session, batch_id).unionByName(kept).groupBy("store_id", "window_start_ms").agg(
            F.sum("money").alias("money"), F.sum("n").alias("n")).persist()
        final = reached(F.col("window_start_ms") + F.lit(size_ms - 1), newest, delay_ms)
        write_batch(totals.where(final), f"{work}/emitted", batch_id)
        open_windows.leave(totals.where(~final), batch_id)
        totals.unpersist()
        rows.unpersist()

    for_each_batch(source(spark, base, "income_lines", folder), step, f"{work}/checkpoint")
    out = emitted_and(spark, f"{work}/emitted", sums, open_windows.last(spark))
    return out.select("store_id", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
                      ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                      "money", "n")


def run_login_alerts(spark: SparkSession, base: str, work: str | None = None,
                     folder: str | None = None, delay_s: int = 10,
                     within_ms: int = 1_000) -> DataFrame:
    """Alerts for two failed logins of a user within 1 s, from the login stream.

    Each micro-batch drops attempts at or below the watermark (largest
    earlier event time of all users minus ``delay_s``) and emits the alerts whose
    begin is final: once the watermark has passed ``begin + within``, no attempt
    still to come can fall between a begin and its partner, so the match cannot
    change. Only failures that are not final go on to the next batch. Those left
    when the input ends are matched and emitted last.
    """
    from ripple.plans.logins import fail_pairs

    work = work or new_work_dir(spark, "login_alerts")
    carried_max = CarriedMax(f"{work}/progress")
    pending = Carried(f"{work}/pending", "login_id bigint, user_id string, ip string, outcome string, ts timestamp")
    shape = "begin_id bigint, login_id bigint, user_id string, ip string, outcome string"
    delay_us = delay_s * 1_000_000

    def alerts(fails: DataFrame) -> DataFrame:
        return fail_pairs(fails, ["user_id"], within_ms).select("begin_id", "login_id", "user_id", "ip", "outcome")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select("login_id", "user_id", "ip", "outcome", "ts",
                            F.unix_micros("ts").alias("_us")).persist()
        carried = carried_max.before(session, batch_id)
        newest = carried_max.record(session, batch_id, carried, rows.agg(F.max("_us")).first()[0])
        marked = seeded_watermark(rows, "login_id", "_us", delay_us, carried)
        late = F.col("wm").isNotNull() & (F.col("_us") <= F.col("wm"))
        fails = pending.before(session, batch_id).unionByName(
            marked.where(~late & (F.col("outcome") == "fail")).select("login_id", "user_id", "ip", "outcome", "ts")).persist()
        final = reached(F.unix_micros("ts") + F.lit(within_ms * 1_000), newest, delay_us)
        begins = fails.where(final).select(F.col("login_id").alias("begin_id"))
        write_batch(alerts(fails).join(begins, "begin_id", "left_semi"), f"{work}/alerts", batch_id)
        pending.leave(fails.where(~final), batch_id)
        fails.unpersist()
        rows.unpersist()

    for_each_batch(source(spark, base, "logins", folder), step, f"{work}/checkpoint")
    return emitted_and(spark, f"{work}/alerts", shape, alerts(pending.last(spark)))


def run_over_threshold_stream(spark: SparkSession, base: str, work: str | None = None,
                              folder: str | None = None, threshold: float = 5.0) -> DataFrame:
    """Store income per 10 s window of arrival time, from the line stream; windows over the threshold.

    Bad lines count as store 0 with money 0.0. Every micro-batch writes its
    own sums per window under its batch id, and reading adds them up: a file
    may arrive however late, a replayed batch replaces its sums, and the
    stream keeps no state. Sums are exact, so neither the order of addition
    nor the cut of the batches can move a window over the threshold.
    """
    work = work or new_work_dir(spark, "income_over_threshold")
    parsed = parse_income(source(spark, base, "income_lines", folder))
    lines = parsed.select("store_id", "received_at", exact_part(F.col("money")).alias("exact"),
                         rest_part(F.col("money")).alias("rest"))

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.groupBy("store_id", F.window("received_at", "10 seconds").alias("_w"))
                .agg(F.sum("exact").alias("exact"), F.sum("rest").alias("rest"))
                .select("store_id", F.col("_w.start").alias("window_start"),
                        F.col("_w.end").alias("window_end"), "exact", "rest"))
        write_batch(sums, f"{work}/sums", batch_id)

    for_each_batch(lines, add, f"{work}/checkpoint")
    store = parsed.schema["store_id"].dataType.simpleString()
    schema = f"store_id {store}, window_start timestamp, window_end timestamp, {PARTS}"
    sums = read_batches(spark, f"{work}/sums", schema)
    if sums is None:
        sums = spark.createDataFrame([], schema)
    final = sums.groupBy("store_id", "window_start", "window_end").agg(
        whole(F.sum("exact"), F.sum("rest")).alias("money"))
    return final.where(F.col("money") > F.lit(threshold))


# --- windows and timers that close as the clock moves on ----------------------

def run_tick_firings(spark: SparkSession, base: str, work: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Allowed-lateness firings emitted by a stream, the same whatever the batch boundaries.

    Each micro-batch classifies its ticks against the carried watermark. It then
    emits the firings it triggered: the first firing of every window whose last
    millisecond the watermark passed during the batch, and one refiring per
    allowed row of the batch. Only the rows of windows that can still fire go on
    to the next batch. Windows still open when the input ends fire last.
    """
    from ripple.plans.ticks import DELAY_MS, LATENESS_MS, WINDOW_MS, lateness_firings, with_class

    work = work or new_work_dir(spark, "tick_firings")
    carried_max = CarriedMax(f"{work}/progress")
    live = Carried(f"{work}/live", "seq long, name string, time_ms long, window_start long, class string")
    shape = "name string, window_start timestamp, firing int, n long, trigger_seq long, times array<long>"
    last = F.col("window_start") + F.lit(WINDOW_MS - 1)

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ticks = parse_tick(batch).where(F.col("valid")).select("seq", "name", "time_ms").persist()
        carried = carried_max.before(session, batch_id)
        newest = carried_max.record(session, batch_id, carried, ticks.agg(F.max("time_ms")).first()[0])
        classed = with_class(seeded_watermark(ticks, "seq", "time_ms", DELAY_MS, carried)).where("class <> 'too_late'").select(
            "seq", "name", "time_ms", "window_start", "class").persist()
        rows = live.before(session, batch_id).unionByName(classed).persist()
        closed = rows.where(reached(last, newest, DELAY_MS) & ~reached(last, carried, DELAY_MS)).select(
            "name", F.timestamp_millis("window_start").alias("window_start")).distinct()
        fired = lateness_firings(rows)
        firsts = fired.where("trigger_seq is null").join(closed, ["name", "window_start"], "left_semi")
        allowed = classed.where("class = 'allowed'").select(F.col("seq").alias("trigger_seq"))
        refires = fired.join(allowed, "trigger_seq", "left_semi").select(*firsts.columns)
        write_batch(firsts.unionByName(refires), f"{work}/firings", batch_id)
        live.leave(rows.where(~reached(last + F.lit(LATENESS_MS), newest, DELAY_MS)), batch_id)
        for frame in (rows, classed, ticks):
            frame.unpersist()

    for_each_batch(source(spark, base, "tick_lines", folder), step, f"{work}/checkpoint")
    still_open = live.last(spark).where(~reached(last, carried_max.last(spark), DELAY_MS))
    return emitted_and(spark, f"{work}/firings", shape, lateness_firings(still_open).where("trigger_seq is null"))


def run_timer_expiry_stream(spark: SparkSession, base: str, work: str | None = None,
                            folder: str | None = None, timeout_s: int = 10) -> DataFrame:
    """Validity intervals of keyed writes under a 10 s timer, emitted by a stream.

    Arrival time (``received_at``) is the clock. A write's interval is final
    once the key's next write has arrived or the clock has passed the write
    plus ``timeout_s``; it is emitted in the batch where that happens. Only
    writes whose interval is open go on to the next batch. Those left when the
    input ends are closed by their timers.
    """
    from ripple.plans.kv import kept_kv

    work = work or new_work_dir(spark, "kv_timer_expiry_stream")
    carried_max = CarriedMax(f"{work}/progress")
    writes = ["seq", "id", "value", "received_at"]
    waiting = Carried(f"{work}/waiting", "seq long, id long, value int, received_at timestamp")
    shape = "seq long, id long, value int, valid_from timestamp, valid_to timestamp, expired boolean"
    bound = F.col("received_at") + F.make_dt_interval(secs=F.lit(timeout_s))

    def intervals(rows: DataFrame) -> DataFrame:
        expired = F.col("_next").isNull() | (bound < F.col("_next"))
        return rows.select("seq", "id", "value", F.col("received_at").alias("valid_from"),
                           F.when(expired, bound).otherwise(F.col("_next")).alias("valid_to"), expired.alias("expired"))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = kept_kv(batch).select(*writes).persist()
        carried = carried_max.before(session, batch_id)
        clock = carried_max.record(session, batch_id, carried, rows.agg(F.max(F.unix_micros("received_at"))).first()[0])
        known = waiting.before(session, batch_id).unionByName(rows).withColumn("_at", F.col("received_at"))
        known = running(known, ["id"], ["received_at", "seq"], [Running("_next", "last", "_at", False)], descending=True).persist()
        final = F.col("_next").isNotNull() | (F.unix_micros(bound) < F.lit(clock))
        write_batch(intervals(known.where(final)), f"{work}/out", batch_id)
        waiting.leave(known.where(~final).select(*writes), batch_id)
        known.unpersist()
        rows.unpersist()

    for_each_batch(source(spark, base, "kv_lines", folder), step, f"{work}/checkpoint")
    rest = waiting.last(spark).withColumn("_next", F.lit(None).cast("timestamp"))
    return emitted_and(spark, f"{work}/out", shape, intervals(rest))
