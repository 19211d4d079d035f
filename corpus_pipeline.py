"""Preparing a text corpus for training, stage by stage.

Every stage takes (spark, docs, base), where ``docs`` has the columns of the
documents table and ``base`` is the folder of the side tables, and works on
all documents that the stage before it kept. Between stages the documents are
written to the shared work folder and read again.
"""

from pyspark.sql import DataFrame, SparkSession

from ripple.llm import bpe, leaks, nearcopies, personal, quality
from ripple.session import stage_table


def quality_filter(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that do not resemble labelled good text."""
    return quality.resample(docs, spark.read.parquet(f"{base}/labels.parquet")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return nearcopies.keep_one(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return leaks.remove(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    return personal.mask(docs, personal.train(docs))


def tokenisation(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids to train on; the digests prove that decoding gives the texts back."""
    return bpe.round_trip(docs, bpe.tokenizer_path(), keep_ids=True)


STAGES = [
    ("quality_filter", quality_filter),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data_masking", personal_data_masking),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, base), name)
    return docs
