"""The history of the student table: every version of a record, and the events seen through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.operators.ordered import Running, running
from ripple.plans.kv import KV_PARSED_CTE
from ripple.plans.students import AGE_SQL
from ripple.session import new_work_dir
from ripple.sources.tables import read_table

RECORD = ("class_id", "name", "age")


def versions(students: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each student's record with its period of validity.

    ``students`` is the state before the first change. Of several changes at the
    same time the last one counts, and only if it alters the record. So changes
    that are applied twice, or again under new ids, add no version.
    """
    start = students.select("id", F.lit(None).cast("timestamp").alias("valid_from"), F.struct(*RECORD).alias("record"))
    counted = changes.groupBy("id", F.col("received_at").alias("valid_from")).agg(
        F.max_by(F.struct(*RECORD), "change_id").alias("record"))
    scanned = running(start.unionByName(counted), ["id"], ["valid_from"], [Running("_before", "last", "record", inclusive=False)])
    altered = scanned.where(F.col("_before").isNull() | ~F.col("record").eqNullSafe(F.col("_before"))).drop("_before")
    numbered = running(altered, ["id"], ["valid_from"], [Running("version", "count")])
    following = numbered.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, ["id", "version"], "left").select(
        "id", F.col("version").cast("int").alias("version"), "record.*", "valid_from", "valid_to")


def student_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the history as a table to ``folder`` (by default a new one) and return it.

    Another run on the same folder replaces the table.
    """
    folder = folder or new_work_dir(spark, "student_history")
    history = versions(read_table(spark, base, "students"), read_table(spark, base, "student_changes"))
    history.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


STUDENT_HISTORY_SQL = """
WITH counted AS (
  SELECT id, received_at AS valid_from, arg_max({'c': class_id, 'n': name, 'a': age}, change_id) AS record
  FROM student_changes GROUP BY id, received_at
  UNION ALL SELECT id, NULL, {'c': class_id, 'n': name, 'a': age} FROM students
), compared AS (
  SELECT *, lag(record) OVER w AS before, row_number() OVER w AS place
  FROM counted WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
), altered AS (
  SELECT * FROM compared WHERE place = 1 OR record.c IS DISTINCT FROM before.c
    OR record.n IS DISTINCT FROM before.n OR record.a IS DISTINCT FROM before.a
)
SELECT id, row_number() OVER w AS version, record.c AS class_id, record.n AS name, record.a AS age, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM altered WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""


def student_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live events with each student's name and age as they stood when the event arrived."""
    from ripple.streaming.dimensions import run_student_changes

    return run_student_changes(spark, base)


STUDENT_CHANGES_STREAM_SQL = "WITH " + KV_PARSED_CTE.strip() + f"""
, known AS (
  SELECT id, received_at, max(change_id) AS change_id FROM student_changes GROUP BY id, received_at
), seen AS (
  SELECT e.seq, e.id, e.value, k.change_id FROM kv_kept e ASOF LEFT JOIN known k
    ON e.id = k.id AND e.received_at >= k.received_at
)
SELECT e.seq, e.id, CASE WHEN e.change_id IS NULL THEN s.name ELSE c.name END AS name,
       CASE WHEN e.change_id IS NULL THEN s.age ELSE c.age END AS age, e.value, e.change_id
FROM seen e LEFT JOIN (SELECT change_id, name, {AGE_SQL} AS age FROM student_changes) c ON c.change_id = e.change_id
            LEFT JOIN (SELECT id, name, {AGE_SQL} AS age FROM students) s ON s.id = e.id
WHERE e.change_id IS NOT NULL OR s.id IS NOT NULL
"""


def class_size_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    """The size of each class while student changes stream in, each outdated size taken back first."""
    from ripple.streaming.classes import run_class_sizes

    return run_class_sizes(spark, base)


CLASS_SIZE_CHANGES_STREAM_SQL = """
WITH states AS (
  SELECT id, class_id, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS change_id FROM students
  UNION ALL SELECT id, class_id, received_at, change_id FROM student_changes
), compared AS (
  SELECT *, lag(class_id) OVER w AS old, row_number() OVER w AS place
  FROM states WINDOW w AS (PARTITION BY id ORDER BY received_at NULLS FIRST, change_id)
), moved AS (
  SELECT * FROM compared WHERE place = 1 OR class_id IS DISTINCT FROM old
), steps AS (
  SELECT received_at, change_id, class_id, 1 AS step FROM moved
  UNION ALL SELECT received_at, change_id, old, -1 FROM moved WHERE place > 1
), summed AS (
  SELECT received_at, change_id, class_id, sum(step) AS step FROM steps GROUP BY ALL
), sized AS (
  SELECT *, sum(step) OVER (PARTITION BY class_id ORDER BY received_at NULLS FIRST, change_id) AS size FROM summed
)
SELECT change_id, class_id, true AS is_add, size FROM sized WHERE size > 0
UNION ALL SELECT change_id, class_id, false, size - step FROM sized WHERE change_id IS NOT NULL AND size - step > 0
"""
