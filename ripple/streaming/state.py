"""Small durable state kept next to a stream's checkpoint, keyed by batch id.

``foreachBatch`` functions that need a value from earlier batches (the
largest event time seen so far, for a watermark shared by all keys) store it
per ``batch_id``. A replayed batch overwrites its own entry, so the stored
value never counts a batch twice. An upsert log keeps the rows each batch
changed, partitioned by batch id; reading it back takes the newest row per
key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows under ``root``, replacing that batch's earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All committed batches under ``root`` (optionally only ids below ``before``)."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    try:
        df = reader.parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


class Carried:
    """A table that every batch takes over from the batch before and leaves for the next one.

    It holds what a stream still needs from its past, so a batch never reads
    the history again. A replayed batch starts from the same table.
    """

    def __init__(self, root: str, schema: str):
        self.root = root
        self.schema = schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; empty for the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(batch_path(self.root, batch_id - 1))

    def leave(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.root, batch_id)

    def last(self, spark: SparkSession) -> DataFrame:
        """What the newest batch left."""
        known = read_batches(spark, self.root, self.schema)
        newest = None if known is None else known.agg(F.max("batch_id")).first()[0]
        return self.before(spark, 0 if newest is None else newest + 1)


class CarriedMax:
    """The largest value of a column over all earlier batches of a stream."""

    def __init__(self, root: str):
        self.table = Carried(root, "max_value bigint")

    def before(self, spark: SparkSession, batch_id: int) -> int | None:
        """Largest value seen in batches before ``batch_id``, or None."""
        return self.table.before(spark, batch_id).agg(F.max("max_value")).first()[0]

    def record(self, spark: SparkSession, batch_id: int, *values: int | None) -> int | None:
        """Store the largest of ``values`` for the next batch and return it."""
        newest = max((v for v in values if v is not None), default=None)
        self.table.leave(spark.createDataFrame([(newest,)], "max_value bigint").coalesce(1), batch_id)
        return newest

    def last(self, spark: SparkSession) -> int | None:
        return self.table.last(spark).agg(F.max("max_value")).first()[0]


def read_upsert_log(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest row per key across all batches of an upsert log (map-side combined)."""
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    # Folder names may be read as text, where batch 9 would follow batch 11.
    newest = F.max_by(F.struct(*values), F.col("batch_id").cast("bigint")).alias("_row")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c)
                                                          for c in values])
