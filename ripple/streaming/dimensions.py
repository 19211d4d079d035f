"""Enriching a live stream from a dimension that changes while the stream runs.

Events and changes arrive as two streams, and either may be ahead. An event sees the
newest change received at or before it. If that change is only read after the
event, the event is enriched again and its new row replaces the old one, so the
result depends on the times alone.

A batch looks at its own events and at the stored ones that its changes concern:
those of the same students that arrived after the batch's earliest change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.parse import age_as_int
from ripple.operators.ordered import Running, running
from ripple.session import new_work_dir
from ripple.sources.tables import read_table
from ripple.streaming.jobs import source
from ripple.streaming.runner import for_each_batch
from ripple.streaming.state import read_batches, read_upsert_log, write_batch

EVENT = "seq bigint, id bigint, value int, received_at timestamp"
CHANGE = "change_id bigint, id bigint, name string, age string, received_at timestamp"


def as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Each event with the newest version of its id received at or before it; without one it is dropped.

    A version without a time comes before all others. One ordered scan per id, split for a hot one.
    """
    record = F.struct("change_id", "name", "age")
    both = versions.select("id", "received_at", "change_id", F.lit(None).cast("bigint").alias("seq"),
                           F.lit(None).cast("int").alias("value"), record.alias("_version")).unionByName(
        events.select("id", "received_at", F.lit(None).cast("bigint").alias("change_id"), "seq", "value",
                      F.lit(None).cast("struct<change_id:bigint,name:string,age:string>").alias("_version")))
    # Of equal times, versions come first, then events.
    both = both.withColumn("_event", F.col("seq").isNotNull().cast("int"))
    scanned = running(both, ["id"], ["received_at", "_event", "change_id", "seq"], [Running("_seen", "last", "_version")])
    return scanned.where("seq is not null and _seen is not null").select("seq", "id", "value", "_seen.*")


def run_student_changes(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None,
                        changes_folder: str | None = None) -> DataFrame:
    """``id,value`` events with the student's name and age as of their arrival."""
    from ripple.plans.kv import kept_kv

    work = work or new_work_dir(spark, "student_changes")
    students = read_table(spark, base, "students").select(
        F.lit(None).cast("bigint").alias("change_id"), "id", "name", "age", F.lit(None).cast("timestamp").alias("received_at"))
    events = kept_kv(source(spark, base, "kv_lines", folder)).select("seq", "id", "value", "received_at")
    changes = source(spark, base, "student_changes", changes_folder).select("change_id", "id", "name", "age", "received_at")
    shape = "seq bigint, id bigint, value int, change_id bigint, name string, age string"

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        write_batch(batch.where("seq is null").select(*changes.columns), f"{work}/changes", batch_id)
        write_batch(batch.where("seq is not null").select(*events.columns), f"{work}/events", batch_id)
        concerned = batch.where("seq is not null").select(*events.columns)
        fresh = batch.where("seq is null").groupBy("id").agg(F.min("received_at").alias("_since"))
        first = fresh.agg(F.min("_since")).first()[0]
        earlier = read_batches(session, f"{work}/events", EVENT, before=batch_id)
        if earlier is not None and first is not None:
            earlier = earlier.where(F.col("received_at") >= F.lit(first)).join(fresh, "id")
            concerned = concerned.unionByName(earlier.where("received_at >= _since").select(*events.columns))
        known = read_batches(session, f"{work}/changes", CHANGE, before=batch_id + 1).drop("batch_id")
        versions = students.unionByName(known).join(concerned.select("id").distinct(), "id", "left_semi")
        write_batch(as_of(concerned, versions), f"{work}/out", batch_id)
        batch.unpersist()

    for_each_batch(events.unionByName(changes, allowMissingColumns=True), step, f"{work}/checkpoint")
    if read_batches(spark, f"{work}/out", shape) is None:
        enriched = spark.createDataFrame([], shape)
    else:
        enriched = read_upsert_log(spark, f"{work}/out", ["seq"])
    return enriched.select("seq", "id", "name", age_as_int(F.col("age")).alias("age"), "value", "change_id")
