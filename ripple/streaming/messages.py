"""Streams over messages from topics: decoding with a quarantine, and a report that redeliveries never change.

The functions take any stream with the columns of consumed messages, from topics
(``sources.kafka.kafka_stream``) or from files. What was consumed is kept in the checkpoint in
the job's work folder, next to its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.time import ms_to_ts, window_start_ms
from ripple.plans.kafka import MESSAGE_KEY, decode_messages, event_date
from ripple.session import new_work_dir
from ripple.sources.tables import read_table
from ripple.streaming.jobs import source
from ripple.streaming.runner import for_each_batch
from ripple.streaming.state import batch_path, read_batches, write_batch

_KEYS = "topic string, partition int, offset bigint"
DECODED = f"{_KEYS}, status string, id int, data string, time_ms bigint"
QUARANTINE = f"{_KEYS}, key binary, value binary, timestamp timestamp"
SEEN = f"{_KEYS}, id int, window_ms bigint, dt string"
REPORT = "vender_id int, window_ms bigint, n bigint, active_students bigint"
MINUTE_MS = 60_000


def _all(spark: SparkSession, path: str, shape: str) -> DataFrame:
    found = read_batches(spark, path, shape)
    return spark.createDataFrame([], shape) if found is None else found.drop("batch_id")


def _quarantine(decoded: DataFrame, work: str, batch_id: int) -> None:
    """Keep the corrupt messages as they were read, for repair."""
    corrupt = decoded.where("status = 'corrupt'").select(*MESSAGE_KEY, "key", "value", "timestamp")
    write_batch(corrupt, f"{work}/quarantine", batch_id)


def quarantined(spark: SparkSession, work: str) -> DataFrame:
    """The corrupt messages that the job with this work folder has set aside."""
    return _all(spark, f"{work}/quarantine", QUARANTINE)


def decode_stream(messages: DataFrame, work: str) -> DataFrame:
    """Decode every message of a stream into a table; corrupt ones also go to the quarantine."""
    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch)
        write_batch(decoded.select(*MESSAGE_KEY, "status", "id", "data", "time_ms"), f"{work}/decoded", batch_id)
        _quarantine(decoded, work, batch_id)

    for_each_batch(messages, step, f"{work}/checkpoint")
    return _all(messages.sparkSession, f"{work}/decoded", DECODED)


def run_json_decode(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None) -> DataFrame:
    """Every consumed message, decoded, with its status."""
    return decode_stream(source(spark, base, "kafka_records", folder), work or new_work_dir(spark, "kafka_json_decode"))


def minute_counts(seen: DataFrame, students: DataFrame) -> DataFrame:
    """Messages and distinct students per vender and minute; messages without a student are dropped."""
    # One row per student and minute first, so that a busy vender's minute is counted by many tasks.
    per_student = seen.dropDuplicates(MESSAGE_KEY).groupBy("id", "window_ms").agg(F.count(F.lit(1)).alias("n"))
    return per_student.join(students.select("id", "vender_id"), "id").groupBy("vender_id", "window_ms").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("active_students"))


def run_vender_report(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None) -> DataFrame:
    """Messages and active students per vender and minute, kept up to date while messages arrive.

    A batch stores its messages' keys by day and counts the minutes it touches anew,
    reading only the days it touches. A redelivered message has the time of its first
    delivery, so it meets it there, however much later it comes. A minute's newest
    count replaces the earlier ones.
    """
    work = work or new_work_dir(spark, "message_report")
    students = read_table(spark, base, "students")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        decoded = decode_messages(batch)
        _quarantine(decoded, work, batch_id)
        own = decoded.where("id is not null and time_ms is not null").select(
            *MESSAGE_KEY, "id", window_start_ms(F.col("time_ms"), MINUTE_MS).alias("window_ms"),
            event_date(F.col("time_ms")).alias("dt"))
        own.write.mode("overwrite").partitionBy("dt").parquet(batch_path(f"{work}/seen", batch_id))
        seen = read_batches(session, f"{work}/seen", SEEN, before=batch_id + 1)
        touched = seen.where(F.col("batch_id") == batch_id).select("dt", "window_ms").distinct()
        days = [row["dt"] for row in touched.select("dt").distinct().collect()]
        counted = minute_counts(seen.where(F.col("dt").isin(days)).join(touched, ["dt", "window_ms"], "left_semi"), students)
        write_batch(counted, f"{work}/report", batch_id)

    for_each_batch(source(spark, base, "kafka_records", folder), step, f"{work}/checkpoint")
    log = read_batches(spark, f"{work}/report", REPORT)
    if log is None:
        log = spark.createDataFrame([], f"{REPORT}, batch_id bigint")
    newest = log.groupBy("window_ms").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["window_ms", "batch_id"]).select(
        "vender_id", ms_to_ts(F.col("window_ms")).alias("window_start"), "n", "active_students")
