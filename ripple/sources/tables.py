"""Reading the input tables.

Every job reads its inputs as Parquet tables named ``<name>.parquet`` under a
folder given by the caller, so Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ripple.session import apply_defaults


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of one table, in the splits that it is stored in.

    The session gets the library's defaults first (UTC clock, adaptive
    execution), since every job renders and windows times in UTC.
    """
    apply_defaults(spark)
    return spark.read.parquet(table_path(base, name))


def stream_files(spark: SparkSession, folder: str, schema: StructType,
                 glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` as they appear.

    Each new file becomes part of a micro-batch; which files were consumed is
    recorded in the query's checkpoint, so a restarted query reads only new
    files.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table stored as ``<name>.parquet`` in ``base``: a file, or a folder of files."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    if _is_folder(spark, path):
        return stream_files(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_files(spark, base, schema, glob=f"{name}.parquet",
                        max_files_per_trigger=max_files_per_trigger)
