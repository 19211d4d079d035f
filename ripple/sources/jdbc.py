"""Relational databases over JDBC: partitioned scans, pushed-down queries, checked inserts.

The caller supplies the URL and connection properties (user, password,
driver). Reads run in parallel when a numeric partition column and its
bounds are given; queries are sent to the database as written, so filters
and limits run there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.functions.parse import age_as_int


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              columns: list[str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table once, split over ``partitions`` range queries on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or 1)))
    df = reader.load()
    return df.select(*columns) if columns else df


def query_scan(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Run ``query`` inside the database (aliases, filters and limits included) and read it."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def student_rows(df: DataFrame) -> DataFrame:
    """Students as ``id, class_id, name, age`` with the stored age text converted; nulls stay."""
    return df.select(F.col("id").cast("bigint"), F.col("class_id").cast("int"), "name",
                     age_as_int(F.col("age").cast("string")).alias("age"))


def insert_new(rows: DataFrame, url: str, table: str, key: str, properties: dict[str, str],
               required: list[str] | None = None) -> DataFrame:
    """Insert rows whose key is not yet in ``table``; return the rejected rows with a reason.

    A row missing any ``required`` field is rejected as ``bad_<field>``;
    one whose key already exists (or repeats within ``rows``) as
    ``duplicate``. Accepted rows are appended in one batched write per
    partition; any other database error fails the job. The existing keys are
    read once and anti-joined, so rows are never inserted one by one.
    """
    spark = rows.sparkSession
    existing = jdbc_scan(spark, url, f"(SELECT {key} FROM {table}) existing_keys", properties)
    reason = F.lit(None).cast("string")
    for field in reversed(required or []):
        reason = F.when(F.col(field).isNull(), F.lit(f"bad_{field}")).otherwise(reason)
    checked = rows.withColumn("_reason", reason)
    seen = existing.select(F.col(key).alias("_k"), F.lit(True).alias("_present"))
    checked = checked.join(seen, checked[key] == seen["_k"], "left").drop("_k")
    first = F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1)))
    checked = checked.withColumn("_first", first == 1)
    checked = checked.withColumn("_reason", F.coalesce(
        F.col("_reason"),
        F.when(F.col("_present") | ~F.col("_first"), F.lit("duplicate"))))
    checked = checked.persist()
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason", "_present", "_first")
    writer = accepted.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
    return checked.where(F.col("_reason").isNotNull()).select(key, F.col("_reason").alias("reason"))
