"""Class sizes that follow a stream of student changes, as insertions and retractions.

Update mode gives the new value of a key but not the one it replaces. So the
present class of each student and the size of each class are handed from batch to
batch, and every outdated size is taken back before the new one is sent.
Changes must arrive in the order of ``received_at`` and ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.ordered import Running, running
from ripple.session import new_work_dir
from ripple.sources.tables import read_table
from ripple.streaming.jobs import source
from ripple.streaming.runner import for_each_batch
from ripple.streaming.state import Carried, read_batches, write_batch

ORDER = ["received_at", "change_id"]
PLACED = "id bigint, class_id int"
SIZES = "class_id int, size bigint"
MESSAGES = "change_id bigint, class_id int, is_add boolean, size bigint"


def _sizes(placed: DataFrame) -> DataFrame:
    return placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("size"))


def moves(placed: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per change and class it alters: ``step`` is 1 for the class joined, -1 for the one left.

    ``placed`` holds each known student's class before the changes.
    """
    before = placed.select("id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("change_id"),
                           F.struct("class_id").alias("_class"))
    after = changes.select("id", *ORDER, F.struct("class_id").alias("_class"))
    scanned = running(before.unionByName(after), ["id"], ORDER, [Running("_old", "last", "_class", inclusive=False)])
    moved = scanned.where("change_id is not null and not (_class <=> _old)")
    both = F.array(F.struct(F.col("_class.class_id").alias("class_id"), F.lit(1).alias("step"), F.lit(True).alias("_real")),
                   F.struct(F.col("_old.class_id").alias("class_id"), F.lit(-1).alias("step"), F.col("_old").isNotNull().alias("_real")))
    return moved.select(*ORDER, F.inline(both)).where("_real").drop("_real")


def size_changes(sizes: DataFrame, moved: DataFrame) -> DataFrame:
    """The retraction and the insertion that each move causes; empty classes have neither."""
    start = sizes.select(F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("change_id"),
                         "class_id", F.col("size").alias("step"))
    scanned = running(start.unionByName(moved), ["class_id"], ORDER, [Running("_size", "sum", "step")])
    both = F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_size") - F.col("step")).alias("size")),
                   F.struct(F.lit(True).alias("is_add"), F.col("_size").alias("size")))
    return scanned.where("change_id is not null").select(*ORDER, "class_id", F.inline(both)).where("size > 0")


def run_class_sizes(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None) -> DataFrame:
    """Every insertion and retraction of a class size, from the first state on."""
    work = work or new_work_dir(spark, "class_sizes")
    placed_state, size_state = Carried(f"{work}/placed", PLACED), Carried(f"{work}/sizes", SIZES)
    students = read_table(spark, base, "students").select("id", "class_id")
    opening = _sizes(students).select(F.lit(None).cast("bigint").alias("change_id"), "class_id", F.lit(True).alias("is_add"), "size")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id == 0:
            placed, sizes = students, _sizes(students)
            write_batch(opening, f"{work}/opening", 0)
        else:
            placed, sizes = placed_state.before(session, batch_id), size_state.before(session, batch_id)
        write_batch(moves(placed, batch), f"{work}/moves", batch_id)
        moved = read_batches(session, f"{work}/moves", "received_at timestamp, change_id bigint, class_id int, step int").where(
            F.col("batch_id") == batch_id).drop("batch_id")
        sent = size_changes(sizes, moved).orderBy(*ORDER, "is_add").select("change_id", "class_id", "is_add", "size")
        write_batch(sent, f"{work}/out", batch_id)
        newest = batch.groupBy("id").agg(F.max_by("class_id", F.struct(*ORDER)).alias("class_id"))
        placed_state.leave(placed.join(newest, "id", "left_anti").unionByName(newest), batch_id)
        steps = sizes.unionByName(moved.select("class_id", F.col("step").cast("bigint").alias("size")))
        size_state.leave(steps.groupBy("class_id").agg(F.sum("size").alias("size")).where("size > 0"), batch_id)

    for_each_batch(source(spark, base, "student_changes", folder).select("id", "class_id", *ORDER), step, f"{work}/checkpoint")
    first = read_batches(spark, f"{work}/opening", MESSAGES)
    if first is None:
        return opening
    return first.unionByName(read_batches(spark, f"{work}/out", MESSAGES)).drop("batch_id")
